"""Parallel parser for CSV files with an unknown delimiter and arbitrary text in quoted fields.

Spark's built-in reader parses a file with multiline fields in a single task. Here each file arrives
as line-aligned blocks, and a block can only start in one of two states: inside or outside quotes.
Each block is scanned under both assumptions, and one pass over the results (one row per block)
resolves the actual states. Blocks are then parsed independently, and only records that cross a
block boundary are shuffled.

Field parsing matches Python's ``csv`` module: a quote opens only at the start of a field, a doubled
quote inside a quoted field is an escaped quote, and a backslash is an ordinary character.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    contains,
    count_if,
    expr,
    lag,
    left,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from barloom.functions.text import is_blank
from barloom.plans.joins import lookup_join
from barloom.plans.scratch import materialize

# Candidate delimiters, most likely first.
DELIMITERS = (",", ";", "\t", "|")
UNCLOSED_QUOTE_ERROR = "the file ends inside a quoted field"

_SAMPLE_CHARS = 1 << 16

# D is a placeholder for the delimiter. Possessive quantifiers keep matching time linear.
_QUOTED = r'"((?:[^"]++|"")*+)'
_FIELD = rf'(?:{_QUOTED}"?+)?+[^D\r\n]*+'
_CLOSED_FIELD = rf'(?:{_QUOTED}"|(?!"))[^D\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:[D]{_FIELD})*+"
_ALL_CLOSED = rf"\A(?:{_CLOSED_FIELD}[D\r\n])*+{_CLOSED_FIELD}\z"


def parse_csv_records(blocks: DataFrame, file_keys: list[str]) -> DataFrame:
    """Parse CSV records from ``offset``/``text`` blocks of the files identified by ``file_keys``.

    Each record has its raw ``line``, a ``line_id`` that increases within the file, its ``fields``
    and a ``quoted`` flag per field. Blank lines are skipped. A file that ends inside quotes is
    treated as truncated and yields a single row with an ``error``. Reads ``blocks`` three times.
    """
    states = materialize(_compute_quote_states(blocks, file_keys))
    errors = (
        states.filter("cut_short")
        .groupBy(file_keys)
        .agg(lit(UNCLOSED_QUOTE_ERROR).alias("error"))
    )
    blocks = lookup_join(blocks, states.filter("NOT cut_short"), [*file_keys, "offset"])

    # Prepend a quote to a block that starts inside a quoted field to restore the parser state.
    matches = _extract_all(expr("if(starts_inside, '\"' || text, text)"), _RECORD)
    parts = blocks.select("*", matches.alias("parts")).drop("text")
    parts = parts.selectExpr("*", "size(parts) AS size").selectExpr(
        "*", "posexplode(parts)"
    )
    parts = parts.withColumn("goes_on", expr("starts_inside AND pos = 0")).selectExpr(
        *file_keys,
        "delimiter",
        "offset + pos AS line_id",
        "if(goes_on, substring(col, 2), col) AS line",
        "CASE WHEN goes_on THEN began WHEN ends_inside AND pos = size - 1 THEN offset END AS began",
    )
    parts = materialize(parts)
    cross_block_records = (
        parts.filter("began IS NOT NULL")
        .groupBy(*file_keys, "delimiter", "began")
        .agg(F.min("line_id").alias("line_id"), _concat_ordered("line_id", "line"))
    )
    records = parts.filter("began IS NULL").unionByName(cross_block_records)
    return (
        records.withColumn("written", _split_fields(col("line")))
        .filter(~is_blank(col("line")) | contains("line", "delimiter"))
        .select(
            *file_keys,
            "line_id",
            "line",
            transform("written", _unquote).alias("fields"),
            transform("written", lambda field: field.startswith('"')).alias("quoted"),
        )
        .unionByName(errors, allowMissingColumns=True)
    )


def detect_delimiters(blocks: DataFrame, file_keys: list[str]) -> DataFrame:
    """Detect each file's ``delimiter`` from a sample at the start of the file.

    Prefers the candidate that splits the header and gives the most consistent field count.
    """
    sample_blocks = blocks.filter(col("offset") < _SAMPLE_CHARS).groupBy(file_keys)
    candidates = sample_blocks.agg(_concat_ordered("offset", "text")).select(
        *file_keys,
        left("text", lit(_SAMPLE_CHARS)).alias("text"),
        posexplode(lit(list(DELIMITERS))).alias("place", "delimiter"),
    )
    records = F.filter(
        _extract_all(col("text"), _RECORD), lambda record: ~is_blank(record)
    )
    candidates = candidates.withColumn(
        "widths", transform(records, lambda record: size(_split_fields(record)))
    )
    score = """struct(
        get(widths, 0) > 1,
        try_divide(size(filter(widths, width -> width = get(widths, 0))), size(widths)),
        get(widths, 0),
        -place)"""
    return candidates.groupBy(file_keys).agg(
        expr(f"max_by(delimiter, {score}) AS delimiter")
    )


def _compute_quote_states(blocks: DataFrame, file_keys: list[str]) -> DataFrame:
    """Compute each block's start and end quote states, and where its first record ``began``."""
    text = col("text")
    quote_prefixed = concat(lit('"'), "text")
    scanned = lookup_join(
        blocks, detect_delimiters(blocks, file_keys), file_keys
    ).select(
        *file_keys,
        "offset",
        "delimiter",
        (~rlike(text, _substitute_delimiter(_ALL_CLOSED))).alias("opens"),
        rlike(quote_prefixed, _substitute_delimiter(_ALL_CLOSED)).alias("closes"),
        rlike(quote_prefixed, _substitute_delimiter(rf"\A{_RECORD}\z")).alias(
            "ends_no_record"
        ),
    )
    # A block preserves the quote state, flips it, or (with a stray quote) resets it regardless of
    # the previous state. The state is therefore the parity of the flips since the last reset.
    file_window = Window.partitionBy(*file_keys).orderBy("offset")
    reset_count = count_if(col("opens") != col("closes")).over(file_window)
    flip_count = count_if("opens").over(
        Window.partitionBy(*file_keys, "settings").orderBy("offset")
    )
    start_offset = expr("if(starts_inside AND ends_no_record, NULL, offset)")
    return (
        scanned.withColumn("settings", reset_count)
        .withColumn("ends_inside", flip_count % 2 == 1)
        .withColumn("starts_inside", lag("ends_inside", 1, False).over(file_window))
        .select(
            *file_keys,
            "offset",
            "delimiter",
            "starts_inside",
            "ends_inside",
            F.max(start_offset)
            .over(file_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("began"),
            max_by("ends_inside", "offset")
            .over(Window.partitionBy(*file_keys))
            .alias("cut_short"),
        )
    )


def _split_fields(record: Column) -> Column:
    return _extract_all(concat(record, col("delimiter")), f"({_FIELD})[D]", group=1)


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, rf"\A{_QUOTED}", 1), lit('""'), lit('"'))
    suffix = regexp_replace(field, rf'\A{_QUOTED}"', "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def _extract_all(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, _substitute_delimiter(pattern), group)


def _substitute_delimiter(pattern: str) -> Column:
    return replace(lit(pattern), lit("D"), col("delimiter"))


def _concat_ordered(order_col: str, text_col: str) -> Column:
    parts = sort_array(collect_list(struct(order_col, text_col)))[text_col]
    return array_join(parts, "").alias(text_col)
