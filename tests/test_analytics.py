"""Tests comparing indicators, quantiles and clusters with pandas and NumPy reference results."""

import numpy as np
import pandas as pd
import pytest

from barloom.analytics import alignment, cross_section, indicators, queries, returns
from barloom.analytics.kmeans import with_clusters
from barloom.model import BAR_TYPE_KEYS, SERIES_KEYS
from barloom.plans.blocks import BARS_PER_BLOCK_SETTING
from barloom.plans.session import ROWS_PER_SORT_SETTING, session_settings
from tests.builders import NEW_YORK, bar, bars_table, daily, ny, returns_table, rows
from tests.compare import run_sql
from tests.naive import series_closes


def assert_recursive_averages(actual_pdf: pd.DataFrame, closes: pd.Series) -> None:
    fast_ema, slow_ema = (
        closes.ewm(span=span, adjust=False).mean() for span in (12, 26)
    )
    signal = (fast_ema - slow_ema).ewm(span=9, adjust=False).mean()
    actual_pdf = actual_pdf.sort_values("ts")
    np.testing.assert_allclose(
        actual_pdf[["close", "ema_12", "ema_26"]].T,
        [closes, fast_ema, slow_ema],
        rtol=1e-11,
    )
    assert (abs(actual_pdf.signal.to_numpy() - signal) <= 1e-11 * slow_ema).all()


@pytest.mark.parametrize("bars_per_block", ["16384", "5"])
def test_ema_matches_recursive_reference(spark, data_dir, bars_per_block):
    with session_settings(spark, {BARS_PER_BLOCK_SETTING: bars_per_block}):
        actual = (
            queries.exponential_averages(spark, data_dir)
            .toArrow()
            .to_pandas()
            .groupby(SERIES_KEYS)
        )
    expected = series_closes(data_dir)
    assert actual.ngroups == len(expected)
    for key, series_pdf in actual:
        assert_recursive_averages(series_pdf, expected[key])


def test_ema_propagates_extreme_outlier_through_long_dense_series(spark):
    closes = pd.Series(np.random.default_rng(0).uniform(1, 2, 30_000))
    closes[100] = 1e90
    timestamps = pd.date_range(
        ny("2024-01-02"), periods=len(closes), freq="s"
    ).to_pydatetime()
    actual_df = indicators.macd(
        bars_table(spark, [bar(*tick) for tick in zip(timestamps, closes)])
    )
    assert_recursive_averages(actual_df.toArrow().to_pandas(), closes)


def test_ema_sort_partitions_scale_with_row_count(spark):
    num_partitions = spark.sparkContext.defaultParallelism + 9
    bars = [bar("2024-01-02 10:00", ticker=f"T{i}") for i in range(2 * num_partitions)]
    with session_settings(spark, {ROWS_PER_SORT_SETTING: "2"}):
        actual_df = indicators.macd(bars_table(spark, bars))
    assert actual_df.rdd.getNumPartitions() == num_partitions
    assert rows(actual_df, "ema_26") == pytest.approx([10] * len(bars))


@pytest.mark.parametrize("bars_per_block", ["16384", "1", "3"])
def test_max_drawdown_uses_earliest_peak_and_trough(spark, bars_per_block):
    bars = [
        *daily("2020-01-01", [8, 10, 9, 10, 5, 0, 5, 10, 20, 10], ticker="BACK"),
        *daily("2020-01-01", [4, 1, 3], ticker="DOWN"),
        *daily("2020-01-01", [1, 1, 2], ticker="UP"),
    ]
    jan_1, jan_2, jan_5, jan_8 = (ny(f"2020-01-0{day} 16:00") for day in (1, 2, 5, 8))
    with session_settings(spark, {BARS_PER_BLOCK_SETTING: bars_per_block}):
        actual_df = returns.max_drawdowns(bars_table(spark, bars))
    assert rows(
        actual_df, "ticker", "max_drawdown", "peak_ts", "trough_ts", "recovered_ts"
    ) == [
        ("BACK", 0.5, jan_2, jan_5, jan_8),
        ("DOWN", 0.75, jan_1, jan_2, None),
        ("UP", 0, None, None, None),
    ]


def test_approx_return_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    returns_by_group = {}
    for key, closes in series_closes(data_dir).items():
        bar_returns = (closes / closes.shift() - 1).dropna()
        for year, values in bar_returns.groupby(
            bar_returns.index.tz_convert(NEW_YORK).year
        ):
            returns_by_group.setdefault((*key[:3], year), []).extend(values)

    with session_settings(spark, {BARS_PER_BLOCK_SETTING: "50"}):
        actual = rows(
            queries.approx_return_quantiles(spark, data_dir),
            *BAR_TYPE_KEYS,
            "year",
            "percent",
            "returns",
            "value",
        )
    assert len(actual) == 5 * len(returns_by_group)
    for *key, percent, count, value in actual:
        sorted_returns = np.sort(returns_by_group[tuple(key)])
        ranks = np.flatnonzero(sorted_returns == value) + 1
        assert count == len(sorted_returns)
        assert abs(ranks - count * percent / 100).min() <= 0.001 * count + 1


def test_return_quantiles_ignore_invalid_closes_and_duplicates(spark):
    bars = daily("2019-12-30", [1, None, 2, 0, -5, 1, 4]) * 2 + daily("2020-01-05", [3])
    bars += daily("2019-06-01", [7], ticker="LONE")
    quantiles_df = returns.return_quantiles(
        bars_table(spark, bars), percents=(1, 50, 99)
    )
    assert rows(quantiles_df, "year", "percent", "returns", "value") == [
        (2020, 1, 3, -0.5),
        (2020, 50, 3, 1),
        (2020, 99, 3, 3),
    ]


def test_index_join_preserves_stock_bars_without_benchmark(spark):
    aligned_df = alignment.with_index_level(
        bars_table(spark, [bar("2024-01-02 10:00")] * 2)
    )
    assert (
        rows(aligned_df, "ticker", "index_ts", "index_close")
        == [("AA", None, None)] * 2
    )


def test_betas_handle_constant_returns(spark):
    daily_returns = np.tile([0.25, -0.25], 20)
    flat_stock_df = cross_section.compute_yearly_betas(
        returns_table(spark, {"A": daily_returns, "FLAT": 0 * daily_returns})
    )
    assert rows(flat_stock_df, "ticker", "beta", "r_squared") == [
        ("A", 2, 1),
        ("FLAT", 0, None),
    ]
    flat_market_df = cross_section.compute_yearly_betas(
        returns_table(spark, {"A": daily_returns, "B": -daily_returns})
    )
    assert (
        rows(flat_market_df, "beta", "alpha", "r_squared") == [(None, None, None)] * 2
    )


def assert_converged(
    points: np.ndarray, labels: np.ndarray, distances: np.ndarray, num_clusters: int
) -> None:
    assert set(labels) == set(range(num_clusters))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(num_clusters)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(points)), labels], atol=1e-11
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.99


def test_volume_profile_clusters_converge(spark, data_dir):
    volume_query = """
        SELECT asset_type, adjustment, timeframe, ticker, slot, sum(volume)::BIGINT AS volume
        FROM (SELECT DISTINCT *, timezone('America/New_York', ts)::TIME AS clock,
                     epoch(clock)::INT // 1800 - 19 AS slot FROM bars)
        WHERE asset_type IN ('stock', 'etf') AND timeframe = '1min' AND volume > 0
          AND slot BETWEEN 0 AND 12
        GROUP BY ALL"""
    volumes_pdf = (
        run_sql(volume_query, data_dir)
        .to_pandas()
        .pivot(index=SERIES_KEYS, columns="slot", values="volume")
        .fillna(0)
    )
    actual_pdf = (
        queries.volume_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index(SERIES_KEYS)
        .sort_index()
    )
    assert actual_pdf.peak_slot.to_dict() == volumes_pdf.idxmax(axis=1).to_dict()
    profiles = volumes_pdf.div(volumes_pdf.sum(axis=1), axis=0).sort_index().to_numpy()
    assert_converged(
        profiles, actual_pdf.cluster.to_numpy(), actual_pdf.distance.to_numpy(), 4
    )


@pytest.mark.parametrize(
    ("distinct", "copies", "count"), [(600, 1, 4), (5, 40, 4), (2, 3, 2)]
)
def test_clusters_are_independent_of_partitioning(spark, distinct, copies, count):
    points = np.tile(np.random.default_rng(1).random((distinct, 3)), (copies, 1))
    points_df = spark.createDataFrame(
        list(enumerate(points.tolist())), "id int, point array<double>"
    )
    single_partition_pdf, multi_partition_pdf = (
        with_clusters(points_df.repartition(num_partitions), 4)
        .toPandas()
        .sort_values("id")
        for num_partitions in (1, 7)
    )
    assert single_partition_pdf.cluster.tolist() == multi_partition_pdf.cluster.tolist()
    assert_converged(
        points,
        single_partition_pdf.cluster.to_numpy(),
        single_partition_pdf.distance.to_numpy(),
        count,
    )
