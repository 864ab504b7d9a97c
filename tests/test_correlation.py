"""Test blockwise correlations and the market factor against full-matrix pandas and NumPy results."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from barloom.analytics import correlation
from barloom.analytics.queries import approx_correlated_pairs
from barloom.operators.closes import compute_stock_returns
from barloom.sources.tables import read_table
from tests.builders import returns_table, rows
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def universe() -> pd.DataFrame:
    """Generate sector returns with gaps, partial years, duplicates, an outlier and constant series."""
    rng = np.random.default_rng(0)
    sector_returns = rng.normal(0, 0.01, (250, 8))
    returns_pdf = pd.DataFrame(
        {
            f"T{i:02}": sector_returns[:, i % 8] + rng.normal(0, 0.008, 250)
            for i in range(60)
        }
    )
    returns_pdf = returns_pdf.mask(rng.random(returns_pdf.shape) < 0.05)
    returns_pdf.loc[:179, "T01"] = returns_pdf.loc[100:, "T09"] = returns_pdf.loc[
        59:, "T17"
    ] = np.nan
    returns_pdf.loc[10, "T25"] = 1e6
    returns_pdf["TWIN1"] = returns_pdf["TWIN2"] = returns_pdf["T00"]
    returns_pdf["FLAT"] = 0.003
    returns_pdf["HALTED"] = returns_pdf["T33"].where(returns_pdf.index < 170, 0.001)
    return returns_pdf


def pair_table(returns_pdf: pd.DataFrame) -> pd.DataFrame:
    not_null = returns_pdf.notna().astype(int)
    pairs_pdf = pd.DataFrame(
        {
            "correlation": returns_pdf.corr(min_periods=60).stack(),
            "days": (not_null.T @ not_null).stack(),
        }
    )
    return (
        pairs_pdf.dropna()
        .rename_axis(["ticker", "peer"])
        .reset_index()
        .query("ticker != peer")
    )


@pytest.mark.parametrize("block_tickers", [2048, 9])
def test_top_peers_match_pandas_reference(spark, universe, block_tickers):
    pairs_pdf = (
        pair_table(universe)
        .round(12)
        .sort_values(["correlation", "peer"], ascending=[False, True])
    )
    ranks = pairs_pdf.groupby("ticker").cumcount() + 1
    expected_pdf = pairs_pdf.assign(year=2024, rank=ranks).query("rank <= 5")
    actual_df = correlation.find_top_peers(
        returns_table(spark, universe), block_tickers=block_tickers
    )
    assert_same_rows(actual_df, expected_pdf.to_dict("records"))


@pytest.mark.parametrize("block_tickers", [2048, 1])
def test_high_recall_yields_no_false_negatives_or_false_positives(
    spark, universe, block_tickers
):
    expected_pdf = (
        pair_table(universe)
        .query("ticker < peer and correlation >= 0.6")
        .assign(year=2024)
    )
    expected_pdf = expected_pdf.rename(
        columns={"ticker": "ticker_a", "peer": "ticker_b"}
    )
    actual_df = correlation.find_correlated_pairs(
        returns_table(spark, universe),
        0.6,
        recall=1 - 1e-9,
        block_tickers=block_tickers,
    )
    assert len(expected_pdf) > 50
    assert_same_rows(actual_df, expected_pdf.to_dict("records"))


def test_lsh_collision_rate_decreases_with_ticker_count(spark):
    rng, bucket_stats = np.random.default_rng(2), []
    for num_tickers in (500, 4000):
        # The shared market factor gives every pair of stocks a correlation of 0.3.
        returns = np.sqrt(0.3) * rng.normal(size=250) + np.sqrt(0.7) * rng.normal(
            size=(num_tickers, 250)
        )
        days = np.linspace(0, 365, 250).astype(np.int16)
        columns = {
            "ticker": [f"T{n}" for n in range(num_tickers)],
            "days": [days] * num_tickers,
            "returns": [*returns],
        }
        vectors_df = spark.createDataFrame(pa.table(columns)).selectExpr(
            "2024 AS year", "*"
        )
        buckets_df = correlation.build_lsh_buckets(
            correlation.with_coverage_masks(vectors_df), 0.7, recall=0.9
        )
        bucket_sizes_df = buckets_df.groupBy(correlation.BUCKET_KEYS).count()
        collisions, largest_bucket = bucket_sizes_df.selectExpr(
            "sum(count * (count - 1))", "max(count)"
        ).first()
        bucket_stats.append(
            (
                collisions / (num_tickers * (num_tickers - 1)),
                largest_bucket / num_tickers,
            )
        )
    (small_market_rate, _), (large_market_rate, largest_bucket) = bucket_stats
    assert (
        large_market_rate < 0.09
        and large_market_rate < small_market_rate / 2
        and largest_bucket < 0.05
    )


def test_lsh_joins_far_fewer_rows_than_all_pairs_for_7000_tickers_with_partial_years(
    spark,
):
    rng, num_tickers = np.random.default_rng(3), 7000
    # Correlation is 0.72 within each adjacent pair and 0.3 otherwise; 10% of tickers have partial years.
    market_factor = rng.normal(size=250)
    noise = rng.normal(size=(num_tickers, 250))
    pair_factors = np.repeat(rng.normal(size=(num_tickers // 2, 250)), 2, axis=0)
    returns = (
        np.sqrt(0.3) * market_factor
        + np.sqrt(0.42) * pair_factors
        + np.sqrt(0.28) * noise
    )
    days = np.linspace(0, 365, 250).astype(np.int16)
    trading_periods = [
        slice(n % 150, n % 150 + 100) if n < 700 else slice(None)
        for n in range(num_tickers)
    ]
    columns = {
        "ticker": list(map(str, range(num_tickers))),
        "days": [days[period] for period in trading_periods],
        "returns": [row[period] for row, period in zip(returns, trading_periods)],
    }
    vectors_df = spark.createDataFrame(pa.table(columns)).selectExpr(
        "2024 AS year", "*"
    )
    buckets_df = correlation.build_lsh_buckets(
        correlation.with_coverage_masks(vectors_df), 0.7, correlation.RECALL
    )
    assert 2 * buckets_df.count() < num_tickers * (num_tickers - 1) / 2 / 4

    pair_counts_df = (
        buckets_df.selectExpr("key", "int(ticker) div 2 AS pair")
        .groupBy("key", "pair")
        .count()
    )
    expected_pairs = {
        n
        for n in range(350, 3500)
        if np.corrcoef(returns[2 * n : 2 * n + 2])[0, 1] >= 0.7
    }
    assert (
        len(expected_pairs & set(rows(pair_counts_df.where("count = 2"), "pair")))
        > 0.93 * len(expected_pairs)
        > 1500
    )


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "sf0.1"])
def test_lsh_recall_is_at_least_90_percent_on_sample_data(spark, data_dir, sample):
    sample_dir = str(Path(data_dir).with_name(sample))
    returns_df = compute_stock_returns(
        read_table(spark, sample_dir, "bars")
    ).selectExpr("*", "year(day) AS year")
    expected = {}
    for year, year_pdf in returns_df.toPandas().groupby("year"):
        pairs_pdf = pair_table(
            year_pdf.pivot(index="day", columns="ticker", values="daily_return")
        )
        for pair in pairs_pdf.query(
            "ticker < peer and correlation >= 0.7"
        ).itertuples():
            expected[year, pair.ticker, pair.peer, pair.days] = pytest.approx(
                pair.correlation
            )
    actual = rows(
        approx_correlated_pairs(spark, sample_dir),
        "year",
        "ticker_a",
        "ticker_b",
        "days",
        "correlation",
    )
    assert (
        all(expected[pair[:4]] == pair[4] for pair in actual)
        and len(actual) >= 0.9 * len(expected) > 0
    )


def test_lsh_recall_is_at_least_90_percent_near_threshold(spark):
    rng = np.random.default_rng(1)
    pair_factors = np.repeat(rng.normal(size=(365, 150)), 2, axis=1)
    returns_pdf = pd.DataFrame(
        pair_factors + rng.normal(0, 0.62, pair_factors.shape)
    ).add_prefix("T")
    returns_pdf.loc[returns_pdf.index % 7 > 4] = np.nan
    for ticker in returns_pdf.columns[::6]:
        returns_pdf.loc[: rng.integers(270), ticker] = np.nan
    expected = pair_table(returns_pdf).query("ticker < peer and correlation >= 0.7")
    expected = expected.set_index(["ticker", "peer"]).correlation

    actual = correlation.find_correlated_pairs(returns_table(spark, returns_pdf))
    actual = rows(actual, "ticker_a", "ticker_b", "correlation")
    assert len(expected) > 100
    assert len(actual) >= 0.9 * len(expected)
    assert all(expected[a, b] == pytest.approx(value) for a, b, value in actual)


@pytest.mark.parametrize("block_tickers", [2048, 5])
def test_clusters_match_connected_components(spark, universe, block_tickers):
    tickers = sorted(universe.columns[universe.count() >= 60])
    adjacency = universe[tickers].corr(min_periods=60).to_numpy() >= 0.62
    np.fill_diagonal(adjacency, True)
    reachability = np.linalg.matrix_power(adjacency, len(tickers))
    expected = [
        (ticker, tickers[row.argmax()], row.sum())
        for ticker, row in zip(tickers, reachability)
    ]
    assert (reachability != adjacency).any()
    actual_df = correlation.cluster_by_correlation(
        returns_table(spark, universe), 0.62, block_tickers=block_tickers
    )
    assert rows(actual_df, "ticker", "cluster", "cluster_size") == expected


def test_market_factor_matches_first_singular_vector(spark, universe):
    valid_pdf = universe.loc[:, (universe.count() >= 60) & (universe.nunique() > 1)]
    centered_pdf = (valid_pdf - valid_pdf.mean()).fillna(0)
    _, singular_values, components = np.linalg.svd(
        centered_pdf / np.linalg.norm(centered_pdf, axis=0)
    )
    explained_variance_ratio = singular_values[0] ** 2 / len(valid_pdf.columns)
    expected = [
        {
            "year": 2024,
            "ticker": ticker,
            "loading": loading,
            "explained_share": explained_variance_ratio,
        }
        for ticker, loading in zip(
            valid_pdf.columns, components[0] * np.sign(components[0].sum())
        )
    ]
    assert_same_rows(
        correlation.compute_market_factor(
            returns_table(spark, universe), block_tickers=9
        ),
        expected,
    )
