"""Daily and monthly cross-sectional analytics over all stocks, including delisted companies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    desc,
    expr,
    struct,
    trunc,
    var_pop,
    year,
)

from barloom.functions.aggregates import latest_value
from barloom.functions.clock import market_day
from barloom.functions.symbols import base_symbol, is_delisted
from barloom.operators.closes import select_adjusted_daily_stocks
from barloom.operators.filters import select_bar_type
from barloom.operators.listings import to_listing_intervals
from barloom.plans.joins import interval_join
from barloom.plans.ranks import top_n_per_group, with_rank
from barloom.plans.scratch import materialize


def get_top_movers(returns: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` gainers and losers for each day."""
    movers = returns.filter("daily_return != 0")
    movers = movers.withColumn("side", expr("if(daily_return > 0, 'gainer', 'loser')"))
    ranked = top_n_per_group(
        movers, ["day", "side"], [F.abs("daily_return").desc(), col("ticker")], top_n
    )
    return ranked.select("day", "side", "rank", "ticker", "close", "daily_return")


def compute_yearly_betas(returns: DataFrame, least_days: int = 30) -> DataFrame:
    """Regress each stock's returns on the equal-weighted market return for each year.

    A ticker-year needs at least ``least_days`` returns. ``alpha`` is daily, and statistics that are
    undefined because of constant returns are null.
    """
    returns = materialize(returns.drop("close"))
    market = returns.groupBy("day").agg(avg("daily_return").alias("market"))
    # Safe to broadcast: the market has one row per day regardless of the number of stocks.
    yearly_stats = (
        returns.join(broadcast(market), "day")
        .groupBy("ticker", year("day").alias("year"))
        .agg(
            count("*").alias("days"),
            expr("max(market) > min(market) AS market_varies"),
            expr("max(daily_return) > min(daily_return) AS stock_varies"),
            avg("daily_return").alias("stock_mean"),
            avg("market").alias("market_mean"),
            var_pop("daily_return").alias("stock_variance"),
            var_pop("market").alias("market_variance"),
            covar_pop("daily_return", "market").alias("covariance"),
        )
        .filter(col("days") >= least_days)
        .withColumn(
            "beta",
            expr("if(market_varies, try_divide(covariance, market_variance), NULL)"),
        )
    )
    return yearly_stats.selectExpr(
        "ticker",
        "year",
        "days",
        "beta",
        "stock_mean - beta * market_mean AS alpha",
        "if(stock_varies, try_divide(beta * covariance, stock_variance), NULL) AS r_squared",
    )


def build_momentum_portfolios(bars: DataFrame, lookback_months: int = 3) -> DataFrame:
    """Rank stocks into monthly momentum quintiles and average each quintile's forward return.

    The signal is the return over the preceding ``lookback_months``, and the outcome is the return
    over the month itself. Quintile 5 has the highest past returns.
    """
    monthly_closes = (
        select_adjusted_daily_stocks(bars)
        .filter("close > 0")
        .groupBy(trunc(market_day(), "month").alias("month"), "ticker")
        .agg(latest_value("close").alias("close"))
        .withColumn("month_number", expr("year(month) * 12 + month(month)"))
    )

    def lag_close(months: int) -> Column:
        month_window = Window.partitionBy("ticker").orderBy("month_number")
        return F.max("close").over(month_window.rangeBetween(-months, -months))

    signals = monthly_closes.select(
        "month",
        "ticker",
        (lag_close(1) / lag_close(1 + lookback_months) - 1).alias("signal"),
        (col("close") / lag_close(1) - 1).alias("outcome"),
    ).filter("signal IS NOT NULL")
    return (
        with_rank(signals, ["month"], ["signal", "ticker"])
        .filter("group_size >= 5")
        .groupBy("month", expr("int(1 + 5 * (rank - 1) div group_size) AS quintile"))
        .agg(
            count("*").alias("stocks"),
            avg("signal").alias("mean_signal"),
            avg("outcome").alias("mean_outcome"),
        )
    )


def get_most_traded(bars: DataFrame, listings: DataFrame, top_n: int = 25) -> DataFrame:
    """Return each month's ``top_n`` stocks by dollar volume, counting only days they were listed.

    Companies that were later delisted are included to avoid survivorship bias in backtests.
    """
    ticker = col("ticker")
    daily_bars = (
        select_bar_type(bars, "stock", "UNADJUSTED", "1day")
        .filter("close > 0 AND volume > 0")
        .groupBy(market_day().alias("day"), "ticker")
        .agg(F.max(struct("ts", "close", "volume")).alias("bar"))
        .withColumns(
            {"symbol": base_symbol(ticker), "is_delisted": is_delisted(ticker)}
        )
    )
    join_keys = ["symbol", "is_delisted"]
    intervals = to_listing_intervals(listings.filter("asset_type = 'stock'"))
    intervals = intervals.select(*join_keys, "valid_from", "valid_to").distinct()
    monthly_volume = (
        interval_join(daily_bars, intervals, join_keys, col("day"), "left_semi")
        .groupBy(trunc("day", "month").alias("month"), "ticker")
        .agg(
            expr("sum(bar.close * bar.volume) AS dollar_volume"),
            count("*").alias("days"),
        )
    )
    ranked = top_n_per_group(
        monthly_volume, ["month"], [desc("dollar_volume"), ticker], top_n
    )
    return ranked.select("month", "ticker", "rank", "dollar_volume", "days")
