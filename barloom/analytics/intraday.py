"""Intraday metrics: running VWAP, realised volatility and volume profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, dense_rank, expr, floor, lag, log

from barloom.analytics.kmeans import with_clusters
from barloom.functions.aggregates import latest_value
from barloom.functions.clock import (
    SESSION_CLOSE,
    SESSION_OPEN,
    bucket_start,
    market_day,
    second_of_day,
)
from barloom.model import EQUITY_TYPES, SERIES_KEYS, TIMEFRAME_SECONDS
from barloom.operators.filters import select_session_minute_bars
from barloom.plans.windows import daily_ticker_window, ticker_window

_HALF_HOUR = TIMEFRAME_SECONDS["30min"]


def running_vwap(bars: DataFrame) -> DataFrame:
    """Compute the session's running volume-weighted average price per stock and ETF minute bar.

    Uses the typical price, the mean of high, low and close. Exact duplicate rows are dropped.
    """
    totals_by_ts = (
        select_session_minute_bars(bars, EQUITY_TYPES)
        .filter("high > 0 AND low > 0 AND close > 0 AND volume > 0")
        .distinct()
        .groupBy(*SERIES_KEYS, "ts")
        .agg(
            F.sum("volume").alias("volume"),
            expr("sum((high + low + close) / 3 * volume) AS value"),
        )
    )
    running_window = ticker_window(*SERIES_KEYS, "day").orderBy("ts")
    cumulative_volume = F.sum("volume").over(running_window)
    return totals_by_ts.withColumn("day", market_day()).select(
        *SERIES_KEYS,
        "ts",
        cumulative_volume.alias("cumulative_volume"),
        (F.sum("value").over(running_window) / cumulative_volume).alias("vwap"),
    )


def daily_realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute daily volatility as the square root of the sum of squared five-minute log returns.

    Returns that cross midnight are excluded.
    """
    prices = (
        bars.filter("timeframe = '1min' AND close > 0")
        .groupBy(bucket_start(TIMEFRAME_SECONDS["5min"]).alias("start"), *SERIES_KEYS)
        .agg(latest_value("close").alias("price"))
        .withColumn("day", market_day("start"))
    )
    previous_price = lag("price").over(
        ticker_window(*SERIES_KEYS, "day").orderBy("start")
    )
    return (
        prices.withColumn("move", log(col("price") / previous_price))
        .filter("move IS NOT NULL")
        .groupBy(*SERIES_KEYS, "day")
        .agg(count("*").alias("returns"), expr("sqrt(sum(move * move)) AS volatility"))
    )


def volume_profiles(bars: DataFrame) -> DataFrame:
    """Compute total volume and mean share of daily volume per series and half-hour ``slot``.

    Exact duplicate rows are dropped. An empty slot counts as 0 for that day, so shares sum to 1.
    """
    slot = floor(second_of_day() / _HALF_HOUR).cast("int")
    daily_slot_volumes = (
        bars.filter("timeframe = '1min' AND volume > 0")
        .distinct()
        .groupBy(*SERIES_KEYS, market_day().alias("day"), slot.alias("slot"))
        .agg(F.sum("volume").alias("volume"))
    )
    # A series now has at most 48 rows per day, and stays in one partition for the remaining steps.
    window = daily_ticker_window(*SERIES_KEYS)
    day_volume = F.sum("volume").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    slot_totals = (
        daily_slot_volumes.withColumns(
            {
                "share": col("volume") / day_volume,
                "day_number": dense_rank().over(window),
            }
        )
        .groupBy(*SERIES_KEYS, "slot")
        .agg(
            F.sum("volume").alias("volume"),
            count("*").alias("days"),
            F.sum("share").alias("shares"),
            F.max("day_number").alias("day_number"),
        )
    )
    mean_share = col("shares") / F.max("day_number").over(ticker_window(*SERIES_KEYS))
    return slot_totals.select(
        *SERIES_KEYS, "slot", "volume", "days", mean_share.alias("mean_share")
    )


def cluster_session_profiles(bars: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster stocks and ETFs by their half-hourly volume profile over the regular session."""
    slots = range((SESSION_CLOSE - SESSION_OPEN) // _HALF_HOUR)
    slot_sums = [expr(f"sum(if(slot = {slot}, volume, 0))") for slot in slots]
    volumes = (
        select_session_minute_bars(bars, EQUITY_TYPES)
        .filter("volume > 0")
        .distinct()
        .withColumn("slot", floor((second_of_day() - SESSION_OPEN) / _HALF_HOUR))
        .groupBy(SERIES_KEYS)
        .agg(array(*slot_sums).alias("volumes"), F.sum("volume").alias("total"))
    )
    profiles = volumes.selectExpr(
        *SERIES_KEYS,
        "transform(volumes, volume -> volume / total) AS point",
        "int(array_position(volumes, array_max(volumes)) - 1) AS peak_slot",
    )
    return with_clusters(profiles, num_clusters).select(
        *SERIES_KEYS, "cluster", "distance", "peak_slot"
    )
