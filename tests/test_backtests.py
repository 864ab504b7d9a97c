"""Test the portfolio backtest on the sample tables against a day-by-day reference simulation."""

from collections import defaultdict
from datetime import timedelta

from barloom.analytics.queries import portfolio_backtest
from tests.compare import assert_same_rows, run_sql, get_queries_with_sql


def test_portfolio_backtest_matches_daily_simulation(spark, data_dir):
    tickers_by_month = defaultdict(list)
    returns = defaultdict(dict)
    for constituent in run_sql(
        get_queries_with_sql()["point_in_time_universe"][1], data_dir
    ).to_pylist():
        tickers_by_month[
            (constituent["month"] + timedelta(days=31)).replace(day=1)
        ].append(constituent["ticker"])
    for row in run_sql(
        get_queries_with_sql()["daily_total_returns"][1], data_dir
    ).to_pylist():
        if row["asset_type"] == "stock":
            returns[row["day"]][row["ticker"]] = row["total_return"]

    expected, value, current_month = [], 1.0, None
    for day in sorted(day for day in returns if day.replace(day=1) in tickers_by_month):
        if (month := day.replace(day=1)) != current_month:
            current_month, positions = month, dict.fromkeys(
                tickers_by_month[month], value / len(tickers_by_month[month])
            )
        positions = {
            ticker: amount * (1 + returns[day].get(ticker, 0))
            for ticker, amount in positions.items()
        }
        previous_value = value
        value = sum(positions.values())
        daily_return = value / previous_value - 1
        expected.append(
            {
                "day": day,
                "holdings": len(positions),
                "value": value,
                "daily_return": daily_return,
            }
        )
    assert_same_rows(portfolio_backtest(spark, data_dir), expected)
