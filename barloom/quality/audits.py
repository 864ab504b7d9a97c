"""Per-series data quality checks for invalid values, duplicates and missing days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lag,
    lead,
    row_number,
)

from barloom.functions.clock import market_day
from barloom.model import BAR_COLUMNS, SERIES_KEYS
from barloom.plans.joins import lookup_join
from barloom.plans.windows import daily_ticker_window

FAULTS = {
    "null_price": "open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL",
    "non_positive_price": "least(open, high, low, close) <= 0",
    "bad_range": "high < greatest(low, open, close) OR low > least(open, close)",
    "negative_volume": "volume < 0",
}


def count_faults(bars: DataFrame) -> DataFrame:
    """Count each ``FAULTS`` violation, duplicate rows and conflicting timestamps per series."""
    distinct_rows = bars.groupBy(BAR_COLUMNS).agg(count("*").alias("copies"))
    timestamp_counts = distinct_rows.groupBy(*SERIES_KEYS, "ts").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("variants"),
        *(
            expr(f"sum(if({condition}, copies, 0)) AS {name}")
            for name, condition in FAULTS.items()
        ),
    )
    return timestamp_counts.groupBy(SERIES_KEYS).agg(
        F.sum("copies").alias("rows"),
        *(F.sum(name).alias(name) for name in FAULTS),
        expr("sum(copies - variants) AS repeated_rows"),
        expr("count_if(variants > 1) AS clashing_instants"),
    )


def find_trading_day_gaps(bars: DataFrame) -> DataFrame:
    """Find runs of missing trading days between the first and last bar of each daily series.

    An asset type's trading days are those on which any of its series has a bar. Gaps are detected
    as jumps in the trading day number, which avoids a cross join of series and days.
    """
    series_days = bars.filter("timeframe = '1day'").select(
        *SERIES_KEYS, market_day().alias("day")
    )
    calendar_window = Window.partitionBy("asset_type").orderBy("day")
    calendar = (
        series_days.select("asset_type", "day")
        .distinct()
        .select(
            "*",
            row_number().over(calendar_window).cast("bigint").alias("number"),
            lag("day").over(calendar_window).alias("day_before"),
            lead("day").over(calendar_window).alias("day_after"),
        )
    )
    series_window = daily_ticker_window(*SERIES_KEYS)
    gaps = lookup_join(series_days.distinct(), calendar, ["asset_type", "day"]).select(
        *SERIES_KEYS,
        lag("day_after").over(series_window).alias("gap_start"),
        col("day_before").alias("gap_end"),
        (col("number") - lag("number").over(series_window) - 1).alias("missing_days"),
    )
    return gaps.filter("missing_days > 0")


def find_closed_weekdays(bars: DataFrame) -> DataFrame:
    """Find weekdays on which an asset type has no daily bars, indicating holidays or feed outages.

    ``find_trading_day_gaps`` cannot detect these. ``series_before`` and ``series_after`` count the
    series with a bar on the adjacent trading days, to show how significant the gap is.
    """
    trading_days = (
        bars.filter("timeframe = '1day'")
        .groupBy("asset_type", market_day().alias("traded"))
        .agg(count_distinct("adjustment", "ticker").alias("series_before"))
    )
    calendar_window = Window.partitionBy("asset_type").orderBy("traded")
    lead_columns = {
        "next_traded": lead("traded").over(calendar_window),
        "series_after": lead("series_before").over(calendar_window),
    }
    gap_days = expr(
        "explode(sequence(unix_date(traded) + 1, unix_date(next_traded) - 1))"
    )
    return (
        trading_days.withColumns(lead_columns)
        .filter("datediff(next_traded, traded) > 1")
        .withColumn("number", gap_days)
        .selectExpr(
            "asset_type",
            "date_from_unix_date(number) AS day",
            "series_before",
            "series_after",
        )
        .filter("weekday(day) < 5")
    )
