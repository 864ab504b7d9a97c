"""Backtests of simple trading strategies, using only point-in-time data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    nvl,
    product,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from barloom.functions.clock import SESSION_OPEN, market_day, second_of_day
from barloom.model import EQUITY_TYPES
from barloom.operators.filters import select_session_minute_bars
from barloom.operators.resample import deduplicate_valid_bars
from barloom.plans.joins import lookup_join
from barloom.plans.scratch import materialize
from barloom.plans.windows import ticker_window

_SERIES_DAY = ["asset_type", "adjustment", "ticker", "day"]


def equal_weight_portfolio(picks: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute the daily ``value`` of a portfolio holding each ``month``'s picks the next month.

    ``returns`` has a ``total_return`` per ticker and day. Capital starts at 1 and is rebalanced to
    equal weights only at the start of each month, so a halted or delisted stock keeps its last
    value. Months without picks or without returns are skipped.
    """
    holdings = materialize(
        picks.select(add_months("month", 1).alias("month"), "ticker")
    )
    returns = returns.select(
        trunc("day", "month").alias("month"), "ticker", "day", "total_return"
    )
    holding_returns = lookup_join(returns, holdings, ["month", "ticker"], "left_semi")
    holding_days = holdings.join(returns.select("month", "day").distinct(), "month")
    month_to_date = ticker_window("month").orderBy("day")
    daily_growth = (
        holding_days.join(holding_returns, ["month", "ticker", "day"], "left")
        .withColumn(
            "growth", product(1 + zeroifnull("total_return")).over(month_to_date)
        )
        .groupBy("month", "day")
        .agg(count("*").alias("holdings"), avg("growth").alias("growth"))
    )

    # An unpartitioned window is safe here: the data is already aggregated to one row per day.
    day_window = Window.orderBy("day")
    is_month_start = lag("month").over(day_window) != col("month")
    prior_growth = when(is_month_start, lag("growth").over(day_window))
    capital = product(nvl("carried", lit(1.0))).over(day_window)
    nav = daily_growth.withColumn("carried", prior_growth).withColumn(
        "value", capital * col("growth")
    )
    daily_return = try_divide("value", lag("value", 1, 1.0).over(day_window)) - 1
    return nav.select("day", "holdings", "value", daily_return.alias("daily_return"))


def opening_range_trades(bars: DataFrame, range_minutes: int = 30) -> DataFrame:
    """Backtest the first opening range breakout of each stock or ETF session.

    A close above the range goes ``long``, one below it ``short``. The trade exits at a ``stop`` if
    a close crosses the opposite side of the range, or at a ``target`` one range height beyond the
    entry. Orders fill at the next bar's open, except ``session_end`` exits, at the last close.
    """
    session_window = ticker_window(*_SERIES_DAY)
    in_opening_period = second_of_day() < SESSION_OPEN + 60 * range_minutes
    minute_bars = deduplicate_valid_bars(
        select_session_minute_bars(bars, EQUITY_TYPES)
    ).withColumn("day", market_day())
    post_range_bars = minute_bars.withColumns(
        {
            "top": F.max(when(in_opening_period, col("high"))).over(session_window),
            "bottom": F.min(when(in_opening_period, col("low"))).over(session_window),
            "fill": lead(expr("struct(ts, open AS price)")).over(
                session_window.orderBy("ts")
            ),
        }
    ).filter(~in_opening_period)

    signal_sql = "if(close > top OR close < bottom, struct(ts, close > top AS is_long, fill), NULL)"
    reason_sql = """CASE WHEN if(signal.is_long, close < bottom, close > top) THEN 'stop'
                     WHEN if(signal.is_long, close > signal.fill.price + (top - bottom),
                                             close < signal.fill.price - (top - bottom))
                     THEN 'target' END"""
    exit_sql = """CASE WHEN fill IS NULL
                      THEN struct(ts, 'session_end' AS reason, struct(ts, close AS price) AS fill)
                      WHEN reason IS NOT NULL THEN struct(ts, reason, fill) END"""
    trades = (
        post_range_bars.withColumn(
            "signal", F.min(expr(signal_sql)).over(session_window)
        )
        .filter("ts >= signal.fill.ts")
        .withColumn("reason", expr(reason_sql))
        .groupBy(_SERIES_DAY)
        .agg(F.min("signal").alias("signal"), F.min(expr(exit_sql)).alias("exit"))
    )
    return trades.selectExpr(
        *_SERIES_DAY,
        "if(signal.is_long, 'long', 'short') AS side",
        "signal.fill.ts AS entry_ts",
        "signal.fill.price AS entry_price",
        "exit.fill.ts AS exit_ts",
        "exit.fill.price AS exit_price",
        "exit.reason AS exit_reason",
        "(exit.fill.price / signal.fill.price - 1) * if(signal.is_long, 1, -1) AS trade_return",
    )
