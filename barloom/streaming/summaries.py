"""Incremental bar aggregations that a ``LiveTable`` can maintain. Late bars are always included."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, unix_micros

from barloom.functions.aggregates import merged_span, timestamped_value
from barloom.functions.clock import bucket_start
from barloom.model import (
    BAR_COLUMNS,
    SERIES_KEYS,
    SPAN_COLUMNS,
    TICKER_FIRST_KEYS,
    TIMEFRAME_SECONDS,
)
from barloom.operators.filters import select_bar_type
from barloom.plans.windows import ticker_window
from barloom.streaming.live_table import Summary

_ONE_BAR_SPAN = ["ts AS first_ts", "ts AS last_ts", "1L AS rows"]


def catalog() -> Summary:
    """Track each series' time span and ``last_close``, its latest non-null close by timestamp."""

    def prepare(bars: DataFrame) -> DataFrame:
        bars = bars.withColumn("last_close", timestamped_value("close"))
        return bars.selectExpr(*SERIES_KEYS, *_ONE_BAR_SPAN, "last_close")

    def combine(spans: DataFrame) -> DataFrame:
        by_series = spans.groupBy(TICKER_FIRST_KEYS)
        return by_series.agg(*merged_span(), F.max("last_close").alias("last_close"))

    def finalize(spans: DataFrame) -> DataFrame:
        return spans.selectExpr(
            *SERIES_KEYS, *SPAN_COLUMNS, "last_close.value AS last_close"
        )

    return Summary(prepare, combine, finalize)


def five_minute_bars() -> Summary:
    """Resample minute bars to five-minute bars, each with a ``source_bars`` count.

    Open, close and open interest are stored with their timestamps so a late bar can correct them.
    """
    timestamped_columns = ("open", "close", "open_interest")

    def prepare(bars: DataFrame) -> DataFrame:
        buckets = select_bar_type(bars, timeframe="1min").withColumns(
            {
                **{name: timestamped_value(name) for name in timestamped_columns},
                "ts": bucket_start(TIMEFRAME_SECONDS["5min"]),
                "timeframe": lit("5min"),
            }
        )
        return buckets.selectExpr(*BAR_COLUMNS, "1L AS source_bars")

    def combine(buckets: DataFrame) -> DataFrame:
        return buckets.groupBy("ts", *SERIES_KEYS).agg(
            *(F.min(name).alias(name) for name in ("open", "low")),
            *(F.max(name).alias(name) for name in ("high", "close", "open_interest")),
            *(F.sum(name).alias(name) for name in ("volume", "source_bars")),
        )

    def finalize(buckets: DataFrame) -> DataFrame:
        values = {name: col(f"{name}.value") for name in timestamped_columns}
        return buckets.withColumns(values).select(*BAR_COLUMNS, "source_bars")

    return Summary(prepare, combine, finalize)


def latest_versions() -> Summary:
    """Deduplicate bars by series and timestamp, keeping the row with the highest ``batch_id``.

    ``versions`` counts the rows received for each key.
    """
    precedence = ["batch_id", "volume", "close", "open", "high", "low", "open_interest"]

    def prepare(batches: DataFrame) -> DataFrame:
        return batches.selectExpr(*BAR_COLUMNS, "batch_id", "1L AS versions")

    def combine(bars: DataFrame) -> DataFrame:
        latest = bars.groupBy("ts", *SERIES_KEYS).agg(
            F.max(struct(*precedence)).alias("winner"),
            F.sum("versions").alias("versions"),
        )
        return latest.select("ts", *SERIES_KEYS, "winner.*", "versions")

    def finalize(bars: DataFrame) -> DataFrame:
        return bars.select(*BAR_COLUMNS, "batch_id", "versions")

    return Summary(prepare, combine, finalize)


def activity_runs(max_gap_minutes: int = 30) -> Summary:
    """Sessionize each series' minute bars into runs of activity. A late bar can merge two runs."""
    max_gap_seconds = max_gap_minutes * 60

    def prepare(bars: DataFrame) -> DataFrame:
        minute_bars = select_bar_type(bars, timeframe="1min")
        return minute_bars.selectExpr(*SERIES_KEYS, *_ONE_BAR_SPAN, "volume")

    def merge_runs(runs: DataFrame, group_key: Column) -> DataFrame:
        grouped = runs.withColumn("piece", group_key).groupBy(*SERIES_KEYS, "piece")
        return grouped.agg(*merged_span(), F.sum("volume").alias("volume")).drop(
            "piece"
        )

    def combine(runs: DataFrame) -> DataFrame:
        # Rows starting in the same gap-sized bucket belong to one run. Pre-aggregating them
        # map-side leaves the window a few dozen rows per series per day, regardless of bar count.
        partial_runs = merge_runs(runs, bucket_start(max_gap_seconds, "first_ts"))
        window = ticker_window(*SERIES_KEYS).orderBy("first_ts")
        prev_end = F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_run = (
            unix_micros("first_ts") - unix_micros(prev_end)
            > max_gap_seconds * 1_000_000
        )
        partial_runs = partial_runs.withColumn("follows_break", is_new_run)
        return merge_runs(partial_runs, count_if("follows_break").over(window))

    def finalize(runs: DataFrame) -> DataFrame:
        return runs.withColumnsRenamed({"first_ts": "run_start", "last_ts": "run_end"})

    return Summary(prepare, combine, finalize)
