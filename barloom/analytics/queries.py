"""Analytics jobs that run on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.analytics import (
    alignment,
    backtests,
    correlation,
    cross_section,
    event_study,
    forecasts,
    indicators,
    intraday,
    returns,
)
from barloom.operators.closes import compute_stock_returns
from barloom.sources.tables import read_table, read_tables

_TRAIN_BEFORE = date(2026, 9, 1)


def daily_total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily price and total returns from unadjusted closes, splits and dividends."""
    return returns.total_returns(
        *read_tables(spark, data_dir, "bars", "splits", "dividends")
    )


def corporate_action_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure stocks' abnormal returns around splits, reverse splits and ex-dividend dates."""
    tables = read_tables(spark, data_dir, "bars", "splits", "dividends")
    bars, *actions = (table.filter("asset_type = 'stock'") for table in tables)
    tagged_returns = event_study.with_action_kinds(
        returns.total_returns(bars, *actions), *actions
    )
    return event_study.summarize_abnormal_returns(
        event_study.compute_abnormal_returns(tagged_returns)
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' maximum drawdown and when it recovered."""
    return returns.max_drawdowns(read_table(spark, data_dir, "bars"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of bar-to-bar returns per bar type and year."""
    return returns.return_quantiles(read_table(spark, data_dir, "bars"))


def rolling_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, standard deviation and yearly high and low of daily series."""
    return indicators.rolling_stats(read_table(spark, data_dir, "bars"))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar EMAs and the MACD signal line for every series."""
    return indicators.macd(read_table(spark, data_dir, "bars"))


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running volume-weighted average price for each regular session."""
    return intraday.running_vwap(read_table(spark, data_dir, "bars"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each day's realised volatility from five-minute returns."""
    return intraday.daily_realized_volatility(read_table(spark, data_dir, "bars"))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average intraday volume profile in half-hour slots."""
    return intraday.volume_profiles(read_table(spark, data_dir, "bars"))


def volume_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks and ETFs by their session volume profile."""
    return intraday.cluster_session_profiles(read_table(spark, data_dir, "bars"))


def align_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join every stock minute bar to the latest level of the most active index."""
    return alignment.with_index_level(read_table(spark, data_dir, "bars"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all stocks for each day's five biggest gainers and losers."""
    return cross_section.get_top_movers(_stock_returns(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each stock's yearly beta and alpha against the equal-weighted market."""
    return cross_section.compute_yearly_betas(_stock_returns(spark, data_dir))


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stocks monthly by trailing three-month return and compare their forward returns."""
    return cross_section.build_momentum_portfolios(read_table(spark, data_dir, "bars"))


def point_in_time_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each month's 25 most traded stocks among those listed at the time."""
    return cross_section.get_most_traded(
        *read_tables(spark, data_dir, "bars", "listings")
    )


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest last month's most traded stocks, equally weighted with dividends reinvested."""
    stock_returns = daily_total_returns(spark, data_dir).filter("asset_type = 'stock'")
    return backtests.equal_weight_portfolio(
        point_in_time_universe(spark, data_dir), stock_returns
    )


def opening_range_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trades of a 30-minute opening range breakout with a stop loss and profit target."""
    return backtests.opening_range_trades(read_table(spark, data_dir, "bars"))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most correlated peers for every stock and year."""
    return correlation.find_top_peers(_stock_returns(spark, data_dir))


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all strongly correlated stock pairs by hashing, without an all-pairs join."""
    return correlation.find_correlated_pairs(_stock_returns(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks each year by connected components of strongly correlated pairs."""
    return correlation.cluster_by_correlation(_stock_returns(spark, data_dir))


def principal_market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each year's dominant common factor, with every stock's loading on it."""
    return correlation.compute_market_factor(_stock_returns(spark, data_dir))


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) to every adjusted daily stock series and forecast its next-day volatility."""
    return forecasts.fit_garch_models(_stock_returns(spark, data_dir))


def volatility_forecast(
    spark: SparkSession, data_dir: str, train_before: date = _TRAIN_BEFORE
) -> DataFrame:
    """Train a model of each daily series' next-day trading range and predict out of sample."""
    return forecasts.forecast_ranges(read_table(spark, data_dir, "bars"), train_before)


def next_day_direction(
    spark: SparkSession, data_dir: str, train_before: date = _TRAIN_BEFORE
) -> DataFrame:
    """Train a pooled classifier of next-day stock direction and predict out of sample."""
    return forecasts.predict_direction_probabilities(
        _stock_returns(spark, data_dir), train_before
    )


def _stock_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_stock_returns(read_table(spark, data_dir, "bars"))
