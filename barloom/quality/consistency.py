"""Consistency checks across timeframes, incoming batches and price adjustments."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    struct,
    try_divide,
    when,
)

from barloom.functions.aggregates import latest_value
from barloom.functions.clock import market_day
from barloom.model import (
    BAR_COLUMNS,
    EQUITY_TYPES,
    INSTRUMENT_KEYS,
    SERIES_KEYS,
    SESSION_TYPES,
    VALUE_COLUMNS,
)
from barloom.operators.closes import with_events
from barloom.operators.filters import select_bar_type, select_session_minute_bars
from barloom.plans.joins import lookup_join
from barloom.plans.scratch import materialize
from barloom.plans.windows import daily_ticker_window, ticker_window


def reconcile_daily_and_minute_bars(
    bars: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Compare each session's minute bars with its daily bar, for tickers with both timeframes.

    ``status`` is no_daily_bar, close_differs (by more than ``tolerance`` relative to the daily
    close) or agrees.
    """
    join_keys = ["asset_type", "adjustment", "ticker"]
    valid_bars = bars.filter(col("asset_type").isin(*SESSION_TYPES)).filter("close > 0")
    day = market_day().alias("day")
    sessions = (
        select_session_minute_bars(valid_bars, SESSION_TYPES)
        .distinct()
        .groupBy(day, *join_keys)
        .agg(
            latest_value("close").alias("minute_close"),
            F.sum("volume").alias("minute_volume"),
        )
    )
    daily_bars = select_bar_type(valid_bars, timeframe="1day")
    latest_daily_bars = daily_bars.groupBy(day, *join_keys).agg(
        F.max(struct("ts", "close", "volume")).alias("daily")
    )
    daily_close = col("daily.close")
    status = (
        when(daily_close.isNull(), "no_daily_bar")
        .when(
            F.abs(col("minute_close") - daily_close) > tolerance * daily_close,
            "close_differs",
        )
        .otherwise("agrees")
    )
    return (
        sessions.join(latest_daily_bars, ["day", *join_keys], "left")
        .join(daily_bars.select(join_keys).distinct(), join_keys)
        .select(
            *join_keys,
            "day",
            "minute_close",
            daily_close.alias("daily_close"),
            "minute_volume",
            col("daily.volume").alias("daily_volume"),
            status.alias("status"),
        )
    )


def count_batch_differences(batches: DataFrame, bars: DataFrame) -> DataFrame:
    """Count the timestamps that each batch would add, drop, keep or change in an existing series.

    A timestamp is unchanged if both sides have the same set of distinct bars, determined from the
    sizes of the two sets and their intersection. Dropped timestamps are derived by subtraction to
    avoid replicating the existing series for each batch.
    """
    batch_keys = ["batch_id", *SERIES_KEYS]
    existing = lookup_join(
        bars, batches.select(SERIES_KEYS).distinct(), SERIES_KEYS, "left_semi"
    )
    combined = batches.unionByName(existing, allowMissingColumns=True).select(
        "batch_id", *BAR_COLUMNS
    )

    # Deduplicate first, so the window sees only each side's distinct bars per timestamp.
    is_existing = col("batch_id").isNull()
    ts_window = Window.partitionBy("ts", *SERIES_KEYS).orderBy(*VALUE_COLUMNS)
    all_bars_window = ts_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    equal_bars_window = ts_window.rangeBetween(Window.currentRow, Window.currentRow)
    timestamp_diffs = (
        combined.distinct()
        .select(
            *batch_keys,
            "ts",
            count_if(is_existing).over(all_bars_window).alias("held_bars"),
            bool_or(is_existing).over(equal_bars_window).alias("is_common"),
        )
        .groupBy(*batch_keys, "ts", "held_bars")
        .agg(count("*").alias("own_bars"), count_if("is_common").alias("common_bars"))
        .withColumn(
            "differs", expr("own_bars + nullif(held_bars, 0) > 2 * common_bars")
        )
    )
    diff_counts = timestamp_diffs.groupBy(batch_keys).agg(
        expr("count_if(held_bars = 0) AS added"),
        expr("count_if(NOT differs) AS unchanged"),
        expr("count_if(differs) AS changed"),
        expr("min(if(differs, ts, NULL)) AS first_changed_ts"),
        expr("max(if(differs, ts, NULL)) AS last_changed_ts"),
    )
    # The existing series is compared with itself, so its unchanged count is its timestamp count.
    existing_count = F.max(when(is_existing, col("unchanged"))).over(
        Window.partitionBy(*SERIES_KEYS)
    )
    diff_counts = diff_counts.withColumn("held_instants", existing_count)
    return diff_counts.filter(
        "batch_id IS NOT NULL AND held_instants IS NOT NULL"
    ).selectExpr(
        *batch_keys,
        "added",
        "held_instants - unchanged - changed AS dropped",
        "unchanged",
        "changed",
        "first_changed_ts",
        "last_changed_ts",
    )


def stale_series(
    catalog: DataFrame,
    splits: DataFrame,
    dividends: DataFrame,
    contract_dates: DataFrame,
) -> DataFrame:
    """Return the adjusted series that have a split, dividend or roll after their last bar."""
    series = materialize(
        catalog.select(*SERIES_KEYS, market_day("last_ts").alias("last_day"))
    )
    rolls = contract_dates.filter("contract IS NOT NULL").withColumnRenamed(
        "root", "ticker"
    )
    event_sources = [
        (splits.filter("ratio > 0"), INSTRUMENT_KEYS, ("adj_split", "adj_splitdiv")),
        (dividends.filter("amount > 0"), INSTRUMENT_KEYS, ("adj_splitdiv",)),
        (rolls, ["ticker"], ("contin_adj_ratio", "contin_adj_absolute")),
    ]
    affected_series = (
        series.filter(col("adjustment").isin(*adjustments)).join(
            events.select(*join_keys, "date").distinct(), join_keys
        )
        for events, join_keys, adjustments in event_sources
    )
    return (
        reduce(DataFrame.unionByName, affected_series)
        .filter("date > last_day")
        .groupBy(*SERIES_KEYS, "last_day")
        .agg(
            F.min("date").alias("first_event"),
            count_distinct("date").alias("event_days"),
        )
    )


def detect_adjustment_changes(
    bars: DataFrame, splits: DataFrame, dividends: DataFrame, threshold: float = 0.01
) -> DataFrame:
    """Find days when the ratio of adjusted to unadjusted close changes by more than ``threshold``.

    Each ``step`` implies a corporate action. If neither ``has_split`` nor ``has_dividend`` is set,
    the action is missing from the side tables or a price is incorrect.
    """
    daily_bars = select_bar_type(
        bars.filter(col("asset_type").isin(*EQUITY_TYPES)), timeframe="1day"
    )
    close_columns = {
        name: when(col("adjustment") == name, col("close"))
        for name in ("adj_splitdiv", "UNADJUSTED")
    }
    factors = (
        daily_bars.filter(col("adjustment").isin(*close_columns) & (col("close") > 0))
        .withColumns(close_columns)
        .groupBy(market_day().alias("day"), *INSTRUMENT_KEYS)
        .agg(
            (latest_value("adj_splitdiv") / latest_value("UNADJUSTED")).alias("factor")
        )
        .filter("factor IS NOT NULL")
    )

    events = splits.selectExpr(
        *INSTRUMENT_KEYS, "date AS day", "true AS is_split"
    ).union(dividends.selectExpr(*INSTRUMENT_KEYS, "date AS day", "false AS is_split"))
    event_flags = [
        expr("count_if(is_split) > 0 AS has_split"),
        expr("count_if(NOT is_split) > 0 AS has_dividend"),
    ]
    factors_with_events = with_events(
        factors, events.filter("day IS NOT NULL").distinct(), event_flags
    )
    step = try_divide(
        "factor", lag("factor").over(daily_ticker_window(*INSTRUMENT_KEYS))
    )
    steps = factors_with_events.select(
        *INSTRUMENT_KEYS,
        "day",
        "previous_day",
        step.alias("step"),
        "has_split",
        "has_dividend",
    )
    return steps.filter(F.abs(col("step") - 1) > threshold)


def monthly_adjustment_factors(bars: DataFrame) -> DataFrame:
    """Compute the monthly range of the vendor's adjustment factor for each adjusted equity series.

    The factor is the adjusted close divided by the unadjusted close. ``instants`` counts the
    timestamps that have both, and ``largest_step`` is the largest relative change between
    consecutive factors. ``bars`` must have a ``month`` column. Every operation is keyed on ticker
    and month to match the layout of a bucketed copy.
    """
    join_keys = ["ticker", "month", "asset_type", "timeframe", "ts"]
    valid_bars = bars.filter("close > 0")
    closes = valid_bars.groupBy(*join_keys, "adjustment").agg(
        F.max("close").alias("close")
    )
    unadjusted = closes.filter("adjustment = 'UNADJUSTED'").selectExpr(
        *join_keys, "close AS traded"
    )
    adjusted = closes.filter("adjustment IN ('adj_split', 'adj_splitdiv')")
    factor = col("close") / col("traded")
    step = (
        factor / lag(factor).over(ticker_window(*SERIES_KEYS, "month").orderBy("ts"))
        - 1
    )
    return (
        adjusted.join(unadjusted, join_keys)
        .withColumn("step", F.abs(step))
        .groupBy(*SERIES_KEYS, "month")
        .agg(
            count("*").alias("instants"),
            F.min(factor).alias("least_factor"),
            F.max(factor).alias("greatest_factor"),
            F.max("step").alias("largest_step"),
        )
    )
