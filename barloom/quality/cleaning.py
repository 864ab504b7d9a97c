"""Build a research store with one valid bar per series and timestamp, quarantining the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from barloom.model import BAR_COLUMNS, BAR_SCHEMA, SERIES_KEYS
from barloom.plans.joins import lookup_join
from barloom.plans.scratch import written
from barloom.quality.audits import FAULTS
from barloom.quality.outliers import detect_spikes
from barloom.store.bar_store import BarStore

_QUARANTINE = "quarantine"
_BAR_KEYS = [*SERIES_KEYS, "ts"]
_TIE_BREAK_COLUMNS = ["volume", "close", "open", "high", "low", "open_interest"]
_COPIES_PER_ROW = 1 << 16


def classify_bars(bars: DataFrame) -> DataFrame:
    """Return every bar unchanged, labelled with the first matching ``verdict``.

    1. A rule name from ``FAULTS``. Difference-adjusted futures may have non-positive prices.
    2. ``repeated``: all but one of a set of exact duplicates.
    3. ``superseded``: all remaining bars for a series and timestamp except the greatest by volume,
       close, open, high, low and open interest.
    4. ``spike``: the close is an outlier relative to the remaining neighbouring bars.
    5. ``kept``: none of the above.
    """
    rules = dict(FAULTS)
    rules["non_positive_price"] += " AND adjustment != 'contin_adj_absolute'"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in rules.items()
    )
    checked_bars = bars.selectExpr(*BAR_COLUMNS, f"CASE {when_clauses} END AS verdict")
    valid_bars = checked_bars.filter("verdict IS NULL").drop("verdict")
    best_per_key = valid_bars.groupBy(_BAR_KEYS).agg(
        F.max(struct(*_TIE_BREAK_COLUMNS)).alias("best"),
        (count("*") > 1).alias("contested"),
    )
    best_per_key = written(best_per_key)

    # The `best` struct contains every non-key column, so no join back to the input is needed.
    deduplicated = best_per_key.select(*_BAR_KEYS, "best.*")
    with_deviation = lookup_join(
        deduplicated,
        detect_spikes(deduplicated).select(*_BAR_KEYS, "deviation"),
        _BAR_KEYS,
        "left",
    )
    return (
        with_deviation.selectExpr(
            *BAR_COLUMNS, "nvl2(deviation, 'spike', 'kept') AS verdict"
        )
        .union(_get_rejected_duplicates(valid_bars, best_per_key.filter("contested")))
        .union(checked_bars.filter("verdict IS NOT NULL"))
    )


def publish_clean(bars: DataFrame, target: BarStore) -> None:
    """Write clean bars to a new store and rejected bars to its quarantine, in a single commit."""
    if target.catalog_table.exists():
        raise FileExistsError(f"there is a store at {target.root} already")
    classified = classify_bars(bars)
    is_clean = col("verdict") == "kept"
    target.import_bars(
        classified.filter(is_clean), {_QUARANTINE: classified.filter(~is_clean)}
    )


def quarantine(store: BarStore) -> DataFrame:
    """Return the bars rejected by ``publish_clean``, each with its ``verdict``."""
    return store.catalog_table.log(_QUARANTINE, f"{BAR_SCHEMA}, verdict string")


def _get_rejected_duplicates(
    valid_bars: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Return all bars for ``duplicate_keys`` except one copy of ``best``, with their verdicts."""
    # Hash the keys to keep the lookup small. A unique bar matched by a collision yields no output.
    key_hash = xxhash64(*_BAR_KEYS).alias("instant")
    candidates = lookup_join(
        valid_bars.select("*", key_hash),
        duplicate_keys.select(key_hash),
        ["instant"],
        "left_semi",
    )
    # Collapse exact duplicates so that they are classified once, then replicate them at the end.
    distinct_rows = written(
        candidates.groupBy(BAR_COLUMNS).agg(count("*").alias("copies"))
    )
    superseded = distinct_rows.join(duplicate_keys, _BAR_KEYS).filter(
        struct(*_TIE_BREAK_COLUMNS) != col("best")
    )
    duplicates = distinct_rows.selectExpr(
        *BAR_COLUMNS, "'repeated' AS verdict", "copies - 1 AS copies"
    )
    return superseded.selectExpr(*BAR_COLUMNS, "'superseded' AS verdict").union(
        _replicate_rows(duplicates)
    )


def _replicate_rows(rows: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, splitting large counts across tasks to avoid skew."""
    batches = rows.filter("copies > 0").selectExpr(
        "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_ROW})) AS made"
    )
    explode_expr = f"explode(sequence(1, least(copies - made, {_COPIES_PER_ROW})))"
    return (
        batches.hint("rebalance")
        .selectExpr("*", explode_expr)
        .select(rows.drop("copies").columns)
    )
