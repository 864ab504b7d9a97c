"""Return and risk metrics: total returns, drawdowns and tail quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    product,
    struct,
    unix_micros,
    year,
)

from barloom.functions.clock import market_day
from barloom.model import BAR_TYPE_KEYS, INSTRUMENT_KEYS, SERIES_KEYS
from barloom.operators.adjust import aggregate_daily_dividends, aggregate_daily_splits
from barloom.operators.closes import (
    compute_bar_returns,
    get_daily_closes,
    get_closes_by_timestamp,
    with_events,
)
from barloom.operators.filters import select_unadjusted_equities
from barloom.plans.blocks import (
    BLOCK_KEYS,
    cross_block_window,
    with_block,
    within_block_window,
)
from barloom.plans.scratch import materialize
from barloom.plans.windows import daily_ticker_window

_QUANTILE_ACCURACY = 5000


def total_returns(
    bars: DataFrame, splits: DataFrame, dividends: DataFrame
) -> DataFrame:
    """Compute daily price and total returns of stocks and ETFs from unadjusted closes.

    Each return is relative to the previous day with a close and is adjusted for splits since that
    day. The total return also includes dividends.
    """
    closes = get_daily_closes(
        select_unadjusted_equities(bars).filter("timeframe = '1day'"), INSTRUMENT_KEYS
    )
    daily_dividends = aggregate_daily_dividends(dividends.filter("amount > 0"))
    events = aggregate_daily_splits(splits).unionByName(
        daily_dividends, allowMissingColumns=True
    )
    event_aggs = [
        coalesce(product("ratio"), lit(1.0)).alias("shares"),
        coalesce(F.sum("amount"), lit(0.0)).alias("cash"),
    ]
    previous_close = lag("close").over(daily_ticker_window(*INSTRUMENT_KEYS))
    return (
        with_events(closes, events, event_aggs)
        .withColumn("previous_close", previous_close)
        .filter("previous_day IS NOT NULL")
        .selectExpr(
            *INSTRUMENT_KEYS,
            "day",
            "previous_day",
            "close",
            "close * shares / previous_close - 1 AS price_return",
            "(close * shares + cash) / previous_close - 1 AS total_return",
        )
    )


def max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown, with its peak, trough and recovery timestamps.

    Each block's running peak is seeded with the highest close of the preceding blocks. Blocks are
    then reduced to their worst trough and first timestamp at a peak, and aggregated per series.
    """
    closes = materialize(
        _filter_drawdown_candidates(with_block(get_closes_by_timestamp(bars)))
    )
    # Break ties in favour of the earlier close, so a peak keeps the timestamp it was first reached.
    peak_key = struct("close", (-unix_micros("ts")).alias("age"))
    preceding_window = cross_block_window().rowsBetween(Window.unboundedPreceding, -1)
    prior_peaks = (
        closes.groupBy(BLOCK_KEYS)
        .agg(F.max(peak_key).alias("high"))
        .select(*BLOCK_KEYS, F.max("high").over(preceding_window).alias("inherited"))
    )
    ts_at_peak = expr("if(close = peak.close, ts, NULL)")
    ts_desc_window = Window.partitionBy(*BLOCK_KEYS).orderBy(desc("ts"))
    trough = struct(
        expr("close / peak.close - 1 AS change"), "ts", "peak.age", "recovered_ts"
    )
    block_stats = (
        closes.join(prior_peaks, BLOCK_KEYS)
        .withColumn(
            "peak", greatest(F.max(peak_key).over(within_block_window()), "inherited")
        )
        .withColumn("recovered_ts", F.min(ts_at_peak).over(ts_desc_window))
        .groupBy(BLOCK_KEYS)
        .agg(F.min(trough).alias("trough"), F.min(ts_at_peak).alias("first_at_peak"))
    )

    block_desc_window = Window.partitionBy(*SERIES_KEYS).orderBy(desc("block"))
    later_recovery_ts = F.min("first_at_peak").over(
        block_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    recovery_ts = coalesce("trough.recovered_ts", later_recovery_ts)
    return (
        block_stats.withColumn(
            "trough", col("trough").withField("recovered_ts", recovery_ts)
        )
        .groupBy(SERIES_KEYS)
        .agg(expr("min(if(trough.change < 0, trough, NULL)) AS worst"))
        .selectExpr(
            *SERIES_KEYS,
            "coalesce(-worst.change, 0) AS max_drawdown",
            "timestamp_micros(-worst.age) AS peak_ts",
            "worst.ts AS trough_ts",
            "worst.recovered_ts",
        )
    )


def return_quantiles(
    bars: DataFrame, percents: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of pooled bar-to-bar returns per bar type and year.

    Uses mergeable quantile sketches. Each result is an observed return with a relative rank error
    of at most 0.02%.
    """
    probabilities = [percent / 100 for percent in percents]
    yearly_stats = (
        compute_bar_returns(bars)
        .groupBy(*BAR_TYPE_KEYS, year(market_day()).alias("year"))
        .agg(
            count("*").alias("returns"),
            percentile_approx("bar_return", probabilities, _QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    by_percent = map_from_arrays(lit(list(percents)), "values")
    quantiles = yearly_stats.select("*", explode(by_percent).alias("percent", "value"))
    return quantiles.select(*BAR_TYPE_KEYS, "year", "percent", "returns", "value")


def _filter_drawdown_candidates(closes: DataFrame) -> DataFrame:
    """Keep closes at their block's running high, running low or running maximum drawdown.

    Regardless of earlier blocks' peaks, no other close can be a peak, worst trough or recovery.
    """
    running_window = within_block_window().rowsBetween(Window.unboundedPreceding, 0)
    return (
        closes.withColumns(
            {
                "high": F.max("close").over(running_window),
                "low": F.min("close").over(running_window),
            }
        )
        .withColumn("deepest", F.min(expr("close / high")).over(running_window))
        .filter("close IN (high, low) OR close / high = deepest")
        .select(closes.columns)
    )
