"""Ordered window operations that avoid shuffling an entire series to one task.

Partitioning a window by series alone would do that, so each series is split into time blocks.
Windows run within a block, and boundary values propagate through a table with one row per block.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    unix_seconds,
)

from barloom.functions.clock import timeframe_seconds
from barloom.model import SERIES_KEYS, TICKER_FIRST_KEYS

BARS_PER_BLOCK_SETTING = "spark.barloom.barsPerBlock"
_DEFAULT_BARS_PER_BLOCK = 16_384

BLOCK_KEYS = [*TICKER_FIRST_KEYS, "block"]


def with_block(bars: DataFrame) -> DataFrame:
    """Add a ``block`` index, with the block size set by ``spark.barloom.barsPerBlock``."""
    bars_per_block = bars.sparkSession.conf.get(
        BARS_PER_BLOCK_SETTING, str(_DEFAULT_BARS_PER_BLOCK)
    )
    block_index = floor(
        unix_seconds("ts") / (timeframe_seconds() * int(bars_per_block))
    )
    # A non-nullable key avoids a null filter on one side of a self-join, allowing shuffle reuse.
    return bars.withColumn("block", coalesce(block_index, lit(0)))


def within_block_window() -> WindowSpec:
    """Return a time-ordered window over one block. Deduplicate to one row per timestamp first."""
    return Window.partitionBy(*BLOCK_KEYS).orderBy("ts")


def cross_block_window() -> WindowSpec:
    """Return a time-ordered window over a series' blocks, for a table with one row per block."""
    return Window.partitionBy(*SERIES_KEYS).orderBy("block")


def with_lag_and_lead(df: DataFrame, column: str) -> DataFrame:
    """Add ``block``, ``previous_<column>`` and ``next_<column>``. Expects one row per timestamp."""
    df = with_block(df).repartition(*BLOCK_KEYS)
    boundary_values = df.groupBy(BLOCK_KEYS).agg(
        min_by(column, "ts").alias("_first"), max_by(column, "ts").alias("_last")
    )
    adjacent_values = boundary_values.select(
        *BLOCK_KEYS,
        lag("_last").over(cross_block_window()).alias("_before"),
        lead("_first").over(cross_block_window()).alias("_after"),
    )
    return df.join(adjacent_values, BLOCK_KEYS).select(
        *df.columns,
        coalesce(lag(column).over(within_block_window()), "_before").alias(
            f"previous_{column}"
        ),
        coalesce(lead(column).over(within_block_window()), "_after").alias(
            f"next_{column}"
        ),
    )
