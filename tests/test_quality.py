"""Tests for data quality checks, using NumPy reference results and injected synthetic errors."""

from datetime import timedelta

import numpy as np
import pytest

from barloom.model import DIVIDEND_SCHEMA, ROLL_SCHEMA, SERIES_KEYS, SPLIT_SCHEMA
from barloom.operators.catalog import compute_series_spans
from barloom.plans.blocks import BARS_PER_BLOCK_SETTING
from barloom.plans.session import session_settings
from barloom.quality import audits, cleaning, clipping, consistency, events, outliers
from barloom.sources.tables import read_table
from tests.builders import bar, bars_table, batches_table, daily, day, ny, rows
from tests.compare import assert_same_rows
from tests.naive import series_closes


@pytest.mark.parametrize(("tail", "bars_per_block"), [(512, "16384"), (2, "300")])
def test_sigma_clipping_matches_per_series_numpy_reference(
    spark, data_dir, tail, bars_per_block
):
    expected = []
    for key, closes in series_closes(data_dir).items():
        returns = inliers = closes.pct_change().dropna().to_numpy()
        if len(returns) < 30:
            continue
        iterations = 0
        while (
            is_outlier := abs(inliers - inliers.mean()) > 4 * inliers.std(ddof=1)
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        stats = {
            "kept": len(inliers),
            "rounds": iterations,
            "mean": inliers.mean(),
            "std": inliers.std(ddof=1),
        }
        expected.append(
            {**dict(zip(SERIES_KEYS, key)), "returns": len(returns), **stats}
        )

    with session_settings(spark, {BARS_PER_BLOCK_SETTING: bars_per_block}):
        assert_same_rows(
            clipping.compute_sigma_clipped_stats(
                read_table(spark, data_dir, "bars"), tail=tail
            ),
            expected,
        )


def test_sigma_clipping_handles_constant_series_short_series_and_invalid_prices(spark):
    bars = [
        *daily("2020-01-01", [5] * 40, ticker="FLAT"),
        *daily("2020-01-01", [5] * 40 + [None, 0, -1, 50], ticker="JUMP"),
        *daily("2020-01-01", range(1, 31), ticker="SHORT"),
    ]
    stats = clipping.compute_sigma_clipped_stats(bars_table(spark, bars))
    assert rows(stats, "ticker", "returns", "kept", "rounds", "std") == [
        ("FLAT", 39, 39, 0, 0),
        ("JUMP", 40, 39, 1, 0),
    ]


def test_anomaly_scores_flag_injected_errors_but_not_splits(spark):
    rng = np.random.default_rng(0)
    bars = []
    for ticker, volatility in (("CALM", 0.0005), ("WILD", 0.02)):
        closes = 100 * np.exp(rng.normal(0, volatility, 1001).cumsum())
        for minute, (open_price, close) in enumerate(zip(closes, closes[1:])):
            high_factor, low_factor = 1 + abs(rng.normal(0, volatility, 2))
            prices = {
                "open": open_price,
                "high": max(open_price, close) * high_factor,
                "low": min(open_price, close) / low_factor,
                "close": close,
            }
            split_ratio = 2 if minute >= 700 else 1
            bars.append(
                bar(
                    ny("2024-01-02") + timedelta(minutes=minute),
                    ticker=ticker,
                    volume=int(rng.lognormal(8, 0.5)),
                    **{
                        name: float(price / split_ratio)
                        for name, price in prices.items()
                    },
                )
            )
    # Each injected price error would be a normal move for the high-volatility series.
    bars[100].update(
        {name: bars[100][name] * 1.02 for name in ("open", "high", "low", "close")}
    )
    bars[200]["high"] *= 1.02
    bars[300]["volume"] *= 10_000
    bars += [
        bar("2024-01-03", None, ticker="CALM", volume=None),
        bar("2024-01-03", ticker="LONE"),
    ]

    scored = outliers.compute_anomaly_scores(bars_table(spark, bars))
    assert scored.filter("score >= 0 AND NOT isnan(score)").count() == len(bars)
    assert rows(scored.filter("is_anomaly"), "ts", "main_feature", "breaks_rule") == [
        (bars[100]["ts"], "spike", False),
        (bars[200]["ts"], "upper_wick", False),
        (bars[300]["ts"], "traded", False),
    ]


def test_gap_detection_ignores_non_trading_days(spark):
    def make_daily_bars(ticker, day_nums):
        return [
            bar(f"2024-01-{day_num:02}", ticker=ticker, timeframe="1day")
            for day_num in day_nums
        ]

    bars = bars_table(
        spark,
        make_daily_bars("FULL", [2, 3, 4, 5, 8, 9, 10])
        + make_daily_bars("GAPPY", [4, 4, 9]),
    )
    gaps = audits.find_trading_day_gaps(bars)
    assert rows(gaps, "ticker", "gap_start", "gap_end", "missing_days") == [
        ("GAPPY", day("2024-01-05"), day("2024-01-08"), 2)
    ]


def test_batch_differences_compare_distinct_bars_with_null_safe_equality(spark):
    existing = daily("2020-01-01", [None, 0.0, 3, 4, 5]) + daily("2020-01-03", [33])
    incoming = daily("2019-12-31", [1, None, -0.0, 3, 44], batch_id=1) * 2
    differences = consistency.count_batch_differences(
        batches_table(spark, incoming), bars_table(spark, existing)
    )
    assert rows(differences, "added", "dropped", "unchanged", "changed") == [
        (1, 1, 2, 2)
    ]


def test_corporate_action_issues_are_counted_per_ticker(spark):
    ratios = [("2020-01-02", 2.0)] * 2 + [
        ("2020-01-02", 3.0),
        ("2020-02-01", 0.0),
        (None, 2.0),
    ]
    splits = [("AA", date and day(date), ratio, "stock") for date, ratio in ratios]
    faults = events.count_event_faults(
        compute_series_spans(bars_table(spark, daily("2020-01-01", [1, 1, 1]))),
        spark.createDataFrame(splits, SPLIT_SCHEMA),
        spark.createDataFrame(
            [("AA", day("2020-01-02"), None, "etf")], DIVIDEND_SCHEMA
        ),
    )
    count_columns = (
        "rows",
        "unusable",
        "repeated_rows",
        "clashing_dates",
        "beyond_bars",
    )
    assert rows(faults, "side_table", *count_columns) == [
        ("dividends", 1, 1, 0, 0, None),
        ("splits", 5, 2, 1, 1, 1),
    ]


def test_splits_are_confirmed_by_price_jump_on_or_adjacent_to_split_date(spark):
    closes = {
        "confirmed": [10, 10, 10, 5.1, 5],
        "dated_early": [10, 10, 10, 10, 5],
        "dated_late": [10, 10, 5, 5, 5],
        "unconfirmed": [10, 10, 10, 9, 9],
        "ends_before_it": [10, 10],
    }
    bars = [
        bar for name in closes for bar in daily("2020-01-01", closes[name], ticker=name)
    ]
    splits = [(name, day("2020-01-04"), 2.0, "stock") for name in closes]
    results = events.confirm_splits(
        bars_table(spark, bars), spark.createDataFrame(splits, SPLIT_SCHEMA)
    )
    assert rows(results, "ticker", "status") == [
        (name, name) for name in list(closes)[:4]
    ]


def test_roll_audit_flags_coverage_gaps_and_missing_overlap(spark):
    rolls = [
        ("ESF20", "2020-01-01", "2020-01-01", 40, "ok"),
        ("ESG20", "2020-02-01", "2020-01-20", 40, "ok"),
        ("ESH20", "2020-03-01", "2020-03-01", 40, "no_overlap"),
        ("ESJ20", "2020-04-01", "2020-03-20", 20, "ends_early"),
        ("ESK20", "2020-05-01", "2020-05-02", 40, "starts_late"),
        ("ESM20", "2020-06-01", "2020-06-01", 0, "no_bars"),
    ]
    bars, contract_dates = [], []
    for contract, roll_date, first_day, num_days, _ in rolls:
        bars += daily(first_day, [1] * num_days, asset_type="futures", ticker=contract)
        contract_dates.append(("ES", day(roll_date), contract))
    audit = events.audit_rolls(
        bars_table(spark, bars), spark.createDataFrame(contract_dates, ROLL_SCHEMA)
    )
    assert rows(audit, "contract", "status") == [(roll[0], roll[-1]) for roll in rolls]


def test_publish_clean_materializes_non_duplicate_bars_only_once(
    spark, store, monkeypatch
):
    row_counts, materialize = [], cleaning.written

    def materialize_and_count(table):
        row_counts.append((materialized := materialize(table)).count())
        return materialized

    monkeypatch.setattr(cleaning, "written", materialize_and_count)
    bars = daily("2020-01-01", [10] * 50)
    cleaning.publish_clean(
        bars_table(spark, [*bars, bars[0], bars[0] | {"volume": 1}]), store
    )
    assert sum(row_counts) == len(bars) + 2
    assert_same_rows(store.bars(), bars)
    assert rows(cleaning.quarantine(store), "verdict", "volume") == [
        ("repeated", 100),
        ("superseded", 1),
    ]
