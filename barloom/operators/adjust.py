"""Back-adjust stock and ETF bars for splits and dividends.

Cumulative adjustment factors are computed per instrument and date interval on the small event table.
Dividends also need daily closes, which are aggregated map-side. Otherwise the bars are only joined
to the intervals, with no shuffle as long as the intervals are small enough to broadcast.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    date_sub,
    desc,
    expr,
    last,
    lead,
    lit,
    product,
    rint,
    signum,
    when,
)

from barloom.functions.aggregates import latest_value
from barloom.functions.clock import market_day
from barloom.model import BAR_COLUMNS, INSTRUMENT_KEYS, PRICE_COLUMNS
from barloom.operators.filters import select_unadjusted_equities
from barloom.plans.joins import interval_join
from barloom.plans.windows import ticker_window

_EQUITY_SERIES_KEYS = [*INSTRUMENT_KEYS, "timeframe"]


def adjust_for_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Derive ``adj_split`` bars from the unadjusted stock and ETF bars."""
    adjusted = apply_splits(select_unadjusted_equities(bars), splits, market_day())
    return adjusted.withColumn("adjustment", lit("adj_split"))


def apply_splits(bars: DataFrame, splits: DataFrame, day: Column) -> DataFrame:
    """Divide prices, and multiply volume, by the ratios of all splits dated after ``day``."""
    intervals = build_back_adjustment_intervals(
        aggregate_daily_splits(splits), INSTRUMENT_KEYS, {"shares": product("ratio")}
    )
    bars_with_factors = interval_join(bars, intervals, INSTRUMENT_KEYS, day, "left")
    return _apply_adjustment_factors(
        bars_with_factors.withColumn("discount", lit(1.0))
    ).select(bars.columns)


def adjust_for_splits_and_dividends(
    bars: DataFrame, splits: DataFrame, dividends: DataFrame
) -> DataFrame:
    """Derive ``adj_splitdiv`` bars from the unadjusted stock and ETF bars.

    In addition to splits, each later dividend multiplies prices by ``1 - amount / close``, using
    the series' last close before the ex-date. A dividend is ignored unless ``0 < amount < close``.
    """
    bars = select_unadjusted_equities(bars)
    closes = bars.groupBy(market_day().alias("day"), *_EQUITY_SERIES_KEYS).agg(
        latest_value("close").alias("close")
    )
    events = aggregate_daily_splits(splits).unionByName(
        aggregate_daily_dividends(dividends), allowMissingColumns=True
    )
    series_events = events.join(
        bars.select(_EQUITY_SERIES_KEYS).distinct(), INSTRUMENT_KEYS
    )

    # Events sort first within a day, so their forward-filled close comes from an earlier day.
    running_window = ticker_window(*_EQUITY_SERIES_KEYS).orderBy(
        "day", asc_nulls_first("close")
    )
    factors = (
        closes.unionByName(series_events, allowMissingColumns=True)
        .withColumn("basis", last("close", ignorenulls=True).over(running_window))
        .withColumn(
            "factor",
            expr("if(0 < amount AND amount < basis, 1 - amount / basis, NULL)"),
        )
        .filter("ratio IS NOT NULL OR factor IS NOT NULL")
    )
    aggregates = {"shares": product("ratio"), "discount": product("factor")}
    intervals = build_back_adjustment_intervals(
        factors, _EQUITY_SERIES_KEYS, aggregates
    )
    adjusted = _apply_adjustment_factors(
        interval_join(bars, intervals, _EQUITY_SERIES_KEYS, market_day(), "left")
    )
    return adjusted.withColumn("adjustment", lit("adj_splitdiv")).select(BAR_COLUMNS)


def aggregate_daily_splits(splits: DataFrame) -> DataFrame:
    """Return the combined ``ratio`` of valid splits per instrument and ``day``."""
    valid_splits = splits.filter("date IS NOT NULL AND ratio > 0")
    return valid_splits.groupBy(*INSTRUMENT_KEYS, col("date").alias("day")).agg(
        product("ratio").alias("ratio")
    )


def aggregate_daily_dividends(dividends: DataFrame) -> DataFrame:
    """Return the total dividend ``amount`` per instrument and ex-date (``day``)."""
    dated_dividends = dividends.filter("date IS NOT NULL")
    return dated_dividends.groupBy(*INSTRUMENT_KEYS, col("date").alias("day")).agg(
        F.sum("amount").alias("amount")
    )


def build_back_adjustment_intervals(
    events: DataFrame, keys: list[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Build the intervals between each key's event dates, with ``aggregates`` over all later events."""
    descending_window = ticker_window(*keys).orderBy(desc("day"))
    intervals = events.select(
        *keys,
        lead("day").over(descending_window).alias("valid_from"),
        date_sub("day", 1).alias("valid_to"),
        *(
            aggregate.over(descending_window).alias(name)
            for name, aggregate in aggregates.items()
        ),
    )
    return intervals.filter("valid_from IS NULL OR valid_from <= valid_to")


def _apply_adjustment_factors(bars: DataFrame) -> DataFrame:
    prices = {
        name: expr(f"try_divide({name} * coalesce(discount, 1), coalesce(shares, 1))")
        for name in PRICE_COLUMNS
    }
    scaled_volume = _round_half_away_from_zero(col("volume") * col("shares")).try_cast(
        "bigint"
    )
    volume = when(col("shares").isNull(), col("volume")).otherwise(scaled_volume)
    return bars.withColumns({**prices, "volume": volume})


def _round_half_away_from_zero(value: Column) -> Column:
    """Round like Spark's ``round``, but without allocating a decimal for every row."""
    nearest = rint(value)
    return when(F.abs(value - nearest) == 0.5, value + signum(value) / 2).otherwise(
        nearest
    )
