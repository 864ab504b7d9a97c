"""Optional time partitioning within a series, so a commit can overwrite part of its history.

A period is a New York month for timeframes that fill a file in a month, and a year for the
others. The partition value is the first day of the period.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trunc, when

from barloom.functions.clock import market_day
from barloom.operators.filters import date_literal

PERIOD = "period"

_MONTHLY_TIMEFRAMES = ("1min", "5min")


def period_of(date_col: Column | str) -> Column:
    """Return the period containing ``date_col``, based on each row's ``timeframe``."""
    is_monthly = col("timeframe").isin(*_MONTHLY_TIMEFRAMES)
    return when(is_monthly, trunc(date_col, "month")).otherwise(trunc(date_col, "year"))


def with_period(df: DataFrame, date_col: str | None = None) -> DataFrame:
    """Add the period column, derived from ``date_col`` or, by default, each bar's market day."""
    return df.withColumn(PERIOD, period_of(date_col or market_day()))


def prune_periods(bars: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Filter to the periods that overlap a date range, using only partition columns."""
    if start is not None:
        bars = bars.filter(col(PERIOD) >= period_of(date_literal(start)))
    if end is not None:
        bars = bars.filter(col(PERIOD) <= date_literal(end))
    return bars
