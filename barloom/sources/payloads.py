"""Parse headerless CSV payload lines into bars, with a rejection reason for each malformed line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    min_by,
    split,
    substring,
    substring_index,
    timestamp_seconds,
    unix_seconds,
    when,
)

from barloom.functions.clock import (
    HOUR,
    has_clock_change,
    localize,
    utc_offset,
    wall_clock_seconds,
)
from barloom.functions.symbols import is_payload, payload_ticker
from barloom.functions.text import (
    DECIMAL,
    TIMESTAMP_PATTERN,
    WHOLE,
    is_blank,
    matches_fully,
    non_empty,
    parse_date,
    parse_timestamp,
    parse_timestamp_unchecked,
)
from barloom.model import BAR_TYPE_KEYS, PRICE_COLUMNS, VALUE_COLUMNS
from barloom.plans.joins import lookup_join
from barloom.plans.scratch import materialize
from barloom.sources._unzip import DEFAULT_WIDTH
from barloom.sources.archives import explode_blocks, unzip

LINE_KEY = ["delivery_id", "member", "line_no"]

_FIELD_COUNT = "octet_length(line) - octet_length(replace(line, ',')) + 1"
_LINE_PATTERNS = {
    width: TIMESTAMP_PATTERN + f",(?:{DECIMAL})?+" * 4 + f",(?:{WHOLE})?+" * (width - 5)
    for width in (5, 6, 7)
}
# Fast path for the most common line formats: RE2 validates a whole block at a fraction of the cost.
_PLAIN_TIMESTAMP = r"[1-9]\d{3}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?"
_PLAIN_LINE_PATTERNS = {
    width: _PLAIN_TIMESTAMP
    + r",(?:-?\d+(?:\.\d*)?)?" * 4
    + r",(?:-?\d{1,18})?" * (width - 5)
    for width in _LINE_PATTERNS
}


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Parse the non-blank payload lines of unzipped deliveries.

    Each row gets the bar columns and a ``reason``, which is null for a valid bar. A malformed line
    gets the first applicable reason: ``no_ticker``, ``field_count``, ``stamp`` or ``number``. Only
    malformed rows keep their ``line``. Every line's field count must match its delivery's width.
    """
    widths = detect_delivery_widths(lines)
    return parse_lines(
        lookup_join(_filter_data_lines(lines), widths, ["delivery_id"], "left")
    )


def detect_delivery_widths(lines: DataFrame) -> DataFrame:
    """Detect each delivery's ``width``: the field count of its first payload line with a ticker.

    Blank lines are skipped. A delivery with no such line gets the default width of six.
    """
    member = col("member")
    is_candidate = (
        is_payload(member) & payload_ticker(member).isNotNull() & ~is_blank(col("line"))
    )
    first_member_width = expr("min_by(width, nvl2(width, member, NULL))")
    return (
        lines.groupBy("delivery_id", "member")
        .agg(
            min_by(expr(_FIELD_COUNT), when(is_candidate, col("line_no"))).alias(
                "width"
            )
        )
        .groupBy("delivery_id")
        .agg(coalesce(first_member_width, lit(DEFAULT_WIDTH)).alias("width"))
    )


def parse_archives(archives: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unzip and parse archives in one pass, into rows like those of ``parse_deliveries``.

    Rows with null ``ts`` and ``line`` are placeholders for a payload that is empty or starts with a
    blank line, or for a corrupt zip, which has the reason ``unreadable``.
    Only malformed rows keep their ``member`` and ``line_no``.
    """
    return parse_blocks(read_payload_blocks(archives, keep))


def read_payload_blocks(archives: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Read the archives' payload text blocks, each with its ``ticker``, plus any ``error`` rows."""
    member = col("member")
    blocks = unzip(
        archives, [*keep, *BAR_TYPE_KEYS], plain_lines=_PLAIN_LINE_PATTERNS
    ).drop("bytes")
    blocks = blocks.filter(col("error").isNotNull() | is_payload(member))
    return blocks.withColumn("ticker", payload_ticker(member))


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """Parse some or all blocks from ``read_payload_blocks`` into the rows of ``parse_archives``."""
    line = col("line")
    lines = explode_blocks(blocks).withColumn("line", when(~is_blank(line), line))
    parsed = _parse(lines.filter("line_no = 1 OR line IS NOT NULL"), col("plain"))
    location_columns = {
        name: expr(f"nvl2(reason, {name}, NULL)") for name in ("member", "line_no")
    }
    reason = expr("nvl2(error, 'unreadable', reason)")
    return parsed.withColumns({**location_columns, "reason": reason}).drop(
        "error", "plain"
    )


def get_damaged_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines, each with its location, rejection reason and raw text."""
    return parsed.filter("line IS NOT NULL").select(*LINE_KEY, "reason", "line")


def find_dst_transition_lines(lines: DataFrame) -> DataFrame:
    """Find lines in an hour ``repeated`` or ``skipped`` by New York DST, with their resolved ``ts``.

    ``lines_at_instant`` counts the lines of the same delivery and ticker that resolve to the same
    instant: both 01:30s in autumn, or the nonexistent 02:30 and the regular 03:30 in spring.
    """
    member = col("member")
    timestamped = (
        lines.filter(is_payload(member) & (col("asset_type") != "crypto"))
        .withColumns(
            {"ticker": payload_ticker(member), "stamp": substring_index("line", ",", 1)}
        )
        .filter("ticker IS NOT NULL AND substring(stamp, 12, 2) IN ('01', '02', '03')")
        .filter(has_clock_change(parse_date(substring("stamp", 1, 10))))
        .withColumn("wall", parse_timestamp(col("stamp")))
        .withColumn("ts", localize(col("wall"), col("asset_type")))
    )
    # Repeated and skipped times, and any lines they collide with, fall in the hour after a transition.
    hour_before = timestamp_seconds(unix_seconds("ts") - HOUR)
    candidates = timestamped.withColumn(
        "shift", utc_offset("ts") - utc_offset(hour_before)
    )
    kind = when(col("shift") < 0, "repeated").when(
        wall_clock_seconds() != col("wall"), "skipped"
    )
    candidates = candidates.filter(F.abs("shift") == HOUR)
    candidates = materialize(
        candidates.select(*LINE_KEY, "ticker", "stamp", kind.alias("kind"), "ts")
    )

    join_keys = ["delivery_id", "ticker", "ts"]
    line_counts = candidates.groupBy(join_keys).agg(
        count("*").alias("lines_at_instant")
    )
    return lookup_join(candidates.filter("kind IS NOT NULL"), line_counts, join_keys)


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(is_payload(col("member")) & ~is_blank(col("line")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines that already have ``member``, ``asset_type`` and their expected ``width``.

    A valid line costs a single regex match; only malformed lines are checked field by field.
    """
    return _parse(lines.withColumn("ticker", payload_ticker(col("member"))), lit(False))


def _parse(lines: DataFrame, is_prevalidated: Column) -> DataFrame:
    """Parse lines that have a ``ticker``, skipping the format check where ``is_prevalidated``."""
    line = col("line")
    width = col("width")
    wall_time = col("wall")
    raw_timestamp = substring_index(line, ",", 1)
    well_formed = is_prevalidated | coalesce(
        *(
            when(width == num_fields, matches_fully(line, pattern))
            for num_fields, pattern in _LINE_PATTERNS.items()
        )
    )
    reason = (
        when(col("ticker").isNull(), "no_ticker")
        .when(wall_time.isNotNull() | line.isNull(), None)
        .when(
            (expr(_FIELD_COUNT) != width) | ~width.isin(*_LINE_PATTERNS), "field_count"
        )
        .when(parse_timestamp(raw_timestamp).isNull(), "stamp")
        .otherwise("number")
    )
    values = {
        name: non_empty(get("fields", index)).try_cast(
            "double" if name in PRICE_COLUMNS else "bigint"
        )
        for index, name in enumerate(VALUE_COLUMNS, start=1)
    }
    return (
        lines.withColumn(
            "wall", when(well_formed, parse_timestamp_unchecked(raw_timestamp))
        )
        .withColumn("fields", split(line, ","))
        .withColumns(
            {"reason": reason, "ts": localize(wall_time, col("asset_type")), **values}
        )
        .withColumn("line", expr("nvl2(reason, line, NULL)"))
        .drop("fields", "wall", "width")
    )
