"""A hash tree over bars, with one leaf per series and New York month, and one node per series.

A digest is the sum of its bars' hashes, so it is independent of row order and file layout but
sensitive to duplicates. A node is therefore the sum of its leaves, and a leaf can be updated
incrementally with appended bars without rereading the existing ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from barloom.functions.aggregates import merged_span, span
from barloom.functions.clock import market_month
from barloom.model import SERIES_KEYS, SERIES_SCHEMA, SPAN_SCHEMA, VALUE_COLUMNS

MONTH_KEY = [*SERIES_KEYS, "month"]
NODE_SCHEMA = (
    f"{SERIES_SCHEMA}, {SPAN_SCHEMA}, delivery_id bigint, digest decimal(38, 0)"
)
LEAF_SCHEMA = f"{NODE_SCHEMA}, month date"


def month_digests(bars: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the leaves: the span, maximum ``delivery_id`` and ``digest`` per series and month."""
    hashed = bars.withColumn("_hash", _bar_hash())
    return hashed.groupBy(*SERIES_KEYS, market_month().alias("month"), *extra_keys).agg(
        *span(),
        F.max("delivery_id").alias("delivery_id"),
        _exact_sum("_hash").alias("digest"),
    )


def roll_up(leaves: DataFrame, group_keys: list[str]) -> DataFrame:
    """Aggregate leaves by ``group_keys`` into one node per group."""
    return leaves.groupBy(group_keys).agg(
        *merged_span(),
        F.max("delivery_id").alias("delivery_id"),
        F.sum("digest").alias("digest"),
    )


def diff_nodes(
    new_nodes: DataFrame, old_nodes: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the nodes that differ at one level of two trees, with ``rows_before`` and ``rows``.

    ``status`` is ``added`` or ``dropped`` for a node in only one tree, and ``changed`` otherwise.
    """
    before = old_nodes.selectExpr(
        *join_keys, "rows AS rows_before", "digest AS digest_before"
    )
    status = """CASE WHEN rows_before IS NULL THEN 'added'
                     WHEN rows IS NULL THEN 'dropped'
                     WHEN (rows, digest) != (rows_before, digest_before) THEN 'changed' END"""
    return (
        new_nodes.select(*join_keys, "rows", "digest")
        .join(before, join_keys, "full")
        .selectExpr(*join_keys, f"{status} AS status", "rows_before", "rows")
        .filter("status IS NOT NULL")
        .fillna(0, ["rows_before", "rows"])
    )


def _exact_sum(col_name: str) -> Column:
    """Sum 64-bit integers exactly. Summing three bit ranges as longs avoids a decimal per row."""
    mask = (1 << 21) - 1
    high, middle, low = (
        f"CAST(sum({part}) AS decimal(19, 0))"
        for part in (
            f"{col_name} >> 42",
            f"({col_name} >> 21) & {mask}",
            f"{col_name} & {mask}",
        )
    )
    return expr(f"{high} * {1 << 42}BD + {middle} * {1 << 21}BD + {low}").cast(
        "decimal(38, 0)"
    )


def _bar_hash() -> Column:
    # Spark's hashes skip nulls, so include a null mask to detect values shifted between columns.
    null_mask = " + ".join(
        f"nvl2({name}, 0, {1 << bit})" for bit, name in enumerate(VALUE_COLUMNS)
    )
    return xxhash64(expr(null_mask), "ts", *VALUE_COLUMNS)
