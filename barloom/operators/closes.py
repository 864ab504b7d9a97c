"""Closing prices deduplicated by day or timestamp, and the returns computed from them.

Stored bars may have any number of duplicate or conflicting rows, so window calculations start from
these aggregations, which combine map-side. A series then has at most one row per day, which bounds
its window size by the calendar, or one per timestamp, with windows split up by ``plans.blocks``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag

from barloom.functions.aggregates import latest_value
from barloom.functions.clock import market_day
from barloom.model import INSTRUMENT_KEYS, SERIES_KEYS
from barloom.operators.filters import select_bar_type
from barloom.plans.blocks import with_lag_and_lead
from barloom.plans.windows import daily_ticker_window, ticker_window


def get_daily_closes(bars: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest positive ``close`` of each New York ``day``, grouped by ``keys``."""
    by_day = bars.filter("close > 0").groupBy(market_day().alias("day"), *keys)
    return by_day.agg(latest_value("close").alias("close")).select(
        *keys, "day", "close"
    )


def get_closes_by_timestamp(bars: DataFrame) -> DataFrame:
    """Return the highest positive ``close`` per series and timestamp."""
    return (
        bars.filter("close > 0")
        .groupBy(*SERIES_KEYS, "ts")
        .agg(F.max("close").alias("close"))
    )


def compute_bar_returns(bars: DataFrame) -> DataFrame:
    """Compute the close-to-close ``bar_return`` per series and timestamp, along with its ``block``."""
    closes = with_lag_and_lead(get_closes_by_timestamp(bars), "close").filter(
        "previous_close IS NOT NULL"
    )
    return closes.selectExpr(
        *SERIES_KEYS, "block", "ts", "close / previous_close - 1 AS bar_return"
    )


def select_adjusted_daily_stocks(bars: DataFrame) -> DataFrame:
    """Select fully adjusted daily stocks, including delisted ones, for cross-sectional research."""
    return select_bar_type(bars, "stock", "adj_splitdiv", "1day")


def compute_stock_returns(bars: DataFrame) -> DataFrame:
    """Compute ``close`` and close-to-close ``daily_return`` per fully adjusted stock and day."""
    closes = get_daily_closes(select_adjusted_daily_stocks(bars), ["ticker"])
    previous_close = lag("close").over(daily_ticker_window("ticker"))
    returns = closes.withColumn("daily_return", col("close") / previous_close - 1)
    return returns.filter("daily_return IS NOT NULL")


def with_events(
    daily_df: DataFrame, events: DataFrame, aggregates: list[Column]
) -> DataFrame:
    """Add ``previous_day`` and ``aggregates`` of the events since then to each instrument's days.

    Both inputs must have a ``day`` column and few rows per day. An event on a holiday or in a data
    gap is assigned to the next available day.
    """
    timeline = daily_df.withColumn("own_day", col("day")).unionByName(
        events, allowMissingColumns=True
    )
    effective_day = F.min("own_day").over(
        ticker_window(*INSTRUMENT_KEYS).orderBy(desc("day"))
    )
    passthrough_columns = [
        F.max(name).alias(name)
        for name in daily_df.columns
        if name not in (*INSTRUMENT_KEYS, "day")
    ]
    return (
        timeline.withColumn("day", effective_day)
        .filter("day IS NOT NULL")
        .groupBy(*INSTRUMENT_KEYS, "day")
        .agg(*passthrough_columns, *aggregates)
        .withColumn(
            "previous_day", lag("day").over(daily_ticker_window(*INSTRUMENT_KEYS))
        )
    )
