"""Example-based tests for the derived series, listing and read operators."""

from collections import Counter

import pytest

from barloom import model
from barloom.operators import (
    adjust,
    catalog,
    eras,
    filters,
    futures,
    listings,
    queries,
    reads,
    resample,
)
from tests.builders import bar, bars_table, daily, day, listing, ny, rows, utc
from tests.compare import assert_same_rows, run_sql


def events(spark, schema, dated_values):
    records = [
        ("AA", date and day(date), value, "stock") for date, value in dated_values
    ]
    return spark.createDataFrame(records, schema)


def collect_in_time_order(df, *columns):
    return [row[1:] if len(columns) > 1 else row[1] for row in rows(df, "ts", *columns)]


def test_split_adjustment_compounds_later_splits_and_ignores_invalid_ones(spark):
    ratios = [
        ("2020-01-02", 2.0),
        ("2020-01-03", 2.5),
        ("2020-01-03", 2.0),
        ("2020-01-03", 0.0),
        (None, 9.0),
    ]
    bars = bars_table(spark, daily("2020-01-01", [100, None, 100], volume=10))
    adjusted = adjust.adjust_for_splits(bars, events(spark, model.SPLIT_SCHEMA, ratios))
    assert collect_in_time_order(adjusted, "close", "volume") == [
        (10, 100),
        (None, 50),
        (100, 10),
    ]


def test_adjusted_volume_rounds_half_away_from_zero(spark):
    bars = bars_table(
        spark, [bar("2020-01-01 10:00", volume=volume) for volume in (-5, 5, None)]
    )
    adjusted = adjust.adjust_for_splits(
        bars, events(spark, model.SPLIT_SCHEMA, [("2030-01-01", 0.5)])
    )
    assert rows(adjusted, "volume") == [None, -3, 3]


def test_dividend_adjustment_uses_last_close_before_ex_date(spark):
    dividends = [
        ("2020-01-01", 1.0),
        ("2020-01-03", 0.5),
        ("2020-01-03", 0.5),
        ("2020-01-04", 99.0),
    ]
    adjusted = adjust.adjust_for_splits_and_dividends(
        bars_table(spark, daily("2020-01-01", [50, None, 24, 24])),
        events(spark, model.SPLIT_SCHEMA, [("2020-01-03", 2.0)]),
        events(spark, model.DIVIDEND_SCHEMA, dividends),
    )
    assert collect_in_time_order(adjusted, "close", "volume") == [
        (24.5, 200),
        (None, 200),
        (24, 100),
        (24, 100),
    ]


@pytest.mark.parametrize(
    ("build", "closes"),
    [
        (futures.stitched, [80, 100, 105, 120]),
        (futures.ratio_adjusted, [88, 110, 115.5, 120]),
        (futures.difference_adjusted, [90, 110, 115, 120]),
    ],
)
def test_roll_adjustment_uses_last_timestamp_both_contracts_traded(
    spark, build, closes
):
    front_bars = daily(
        "2024-03-01", [70, 80, 100, 105, 1], ticker="ESH24", asset_type="futures"
    )
    next_bars = daily(
        "2024-03-03", [110, None, 120], ticker="ESM24", asset_type="futures"
    )
    rolls = [
        ("2024-03-02", "ESH24"),
        ("2024-03-05", "ESH24"),
        ("2024-03-05", "ESM24"),
        ("2024-03-04", None),
    ]
    contract_dates = spark.createDataFrame(
        [("ES", day(date), contract) for date, contract in rolls * 2],
        "root string, date date, contract string",
    )
    series = build(bars_table(spark, front_bars + next_bars), contract_dates)
    assert collect_in_time_order(series, "close") == pytest.approx(closes)


def test_resampling_at_dst_end_keeps_repeated_hours_separate_within_one_day(spark):
    timestamps = ["2024-11-03 05:30", "2024-11-03 06:30", "2024-11-04 04:59"]
    bars = bars_table(spark, [bar(utc(ts)) for ts in timestamps])
    assert resample.resample(bars, "1hour").count() == 3
    assert rows(resample.resample(bars, "1day"), "ts", "volume") == [
        (ny("2024-11-03"), 300)
    ]


def test_resampling_skips_nulls_and_breaks_ties_by_value(spark):
    prices = [
        ("10:00", None),
        ("10:06", 3),
        ("10:06", 2),
        ("10:11", 5),
        ("10:11", 4),
        ("10:29", None),
    ]
    bars = bars_table(
        spark, [bar(f"2024-01-02 {time}", price, volume=None) for time, price in prices]
    )
    half_hour_bars = resample.resample_many(bars, ["30min", "5min"]).filter(
        "timeframe = '30min'"
    )
    assert rows(half_hour_bars, *model.VALUE_COLUMNS) == [(2, 5, 2, 5, None, None)]


@pytest.mark.parametrize(
    ("source", "target"), [("1min", "1min"), ("1day", "1hour"), ("1min", "2min")]
)
def test_resampling_requires_supported_higher_timeframe(spark, source, target):
    with pytest.raises(ValueError):
        resample.resample(bars_table(spark, []), target, source)


def test_session_grid_forward_fills_without_lookahead(spark):
    grid = resample.build_session_grid(
        bars_table(spark, [bar("2024-01-02 09:31:30", 7)])
    )
    expected = [(None, 0, True), (7, 100, False), *[(7, 0, True)] * 388]
    assert collect_in_time_order(grid, "close", "volume", "filled") == expected


def test_trailing_week_can_cross_month_boundary(spark):
    bars = bars_table(
        spark, daily("2024-01-25", [1] * 9) + daily("2024-01-25", [1] * 9, ticker="BB")
    )
    periods = filters.extract_trailing_periods(bars, model.PERIODS, letter="b")
    assert Counter(rows(periods, "period")) == {
        "full": 9,
        "week": 5,
        "month": 2,
        "day": 1,
    }


def test_read_requests_handle_filter_edge_cases(spark):
    bars = bars_table(
        spark,
        [*daily("2024-01-01", [1] * 5), *[bar("2024-01-02 10:00", ticker="BB")] * 2],
    )
    cases = [
        ({}, ("ok", 2, 7)),
        ({"tickers": []}, ("ok", 0, 0)),
        ({"tickers": [None]}, ("ok", 0, 0)),
        ({"tickers": ["AA", "AA", "aa", "B*", None]}, ("ok", 1, 5)),
        (
            {"start_date": day("2024-01-03"), "end_date": day("9999-12-31")},
            ("ok", 1, 3),
        ),
        (
            {"start_date": day("2024-01-04"), "end_date": day("2024-01-02")},
            ("ok", 0, 0),
        ),
        ({"hours": "regular", "asset_type": "stock"}, ("ok", 1, 2)),
        ({"hours": "regular"}, ("no_session", None, None)),
    ] * 2
    requests = [
        {"request_id": request_id, "hours": "all", **case[0]}
        for request_id, case in enumerate(cases)
    ]
    summaries = reads.summarise_reads(
        spark.createDataFrame(requests, model.TABLE_SCHEMAS["read_requests"]), bars
    )
    assert [
        row[1:] for row in rows(summaries, "request_id", "status", "series", "rows")
    ] == [case[1] for case in cases]


def test_duplicate_listings_are_reported_as_overlapping_pairs(spark):
    listing_rows = [
        *[listing("AA", "First", "2000-01-01", "2000-01-10")] * 3,
        listing("AA", "Touching", "2000-01-10", "2000-02-01"),
        listing("AA", "Later", "2000-02-02", "2001-01-01"),
        listing("AA", "Reversed", "2000-01-05", "2000-01-04"),
    ]
    overlaps = listings.find_overlapping_listings(
        spark.createDataFrame(listing_rows, model.LISTING_SCHEMA)
    )
    assert Counter(rows(overlaps, "name_a", "name_b", "overlap_days")) == {
        ("First", "First", 10): 3,
        ("First", "Touching", 1): 3,
    }


def test_overlapping_ticker_histories_are_split_by_company(spark):
    bars = [
        # The active ticker duplicates the delisted company's prices before its own history starts.
        *daily("2020-01-01", [10, 11, 12], ticker="COPY-DELISTED"),
        *daily("2020-01-02", [11, 12, 13, 50], ticker="COPY"),
        # Two companies trade concurrently, and the new one has bars before its listing starts.
        *daily("2020-01-01", [10, 11, 12], ticker="TWO-DELISTED") * 2,
        *daily("2020-01-02", [47, 48, 49, 50], ticker="TWO"),
        *daily("2020-01-01", [1], ticker="NONE-DELISTED"),
        *daily("2020-01-01", [2], ticker="NONE"),
        *daily("2020-01-01", [3], ticker="ALONE"),
    ]
    listing_rows = [
        row
        for symbol in ("COPY", "TWO")
        for row in (
            listing(symbol, "Old Co", "2020-01-01", "2020-01-04", is_delisted=True),
            *[listing(symbol, "New Co", "2020-01-05", "2021-01-01")] * 2,
        )
    ]
    resolved = eras.company_histories(
        bars_table(spark, bars),
        spark.createDataFrame(listing_rows, model.LISTING_SCHEMA),
    )
    assert rows(resolved, "company", "close", "basis") == [
        *(("COPY-DELISTED@2020-01-01", close, "listing") for close in (10, 11, 12)),
        ("COPY-DELISTED@2020-01-01", 13, "handed_over"),
        ("COPY@2020-01-05", 50, "listing"),
        ("NONE", 2, "unlisted"),
        ("NONE-DELISTED", 1, "unlisted"),
        *(("TWO-DELISTED@2020-01-01", close, "listing") for close in (10, 11, 12)),
        *(("TWO@2020-01-05", close, "same_era") for close in (47, 48, 49)),
        ("TWO@2020-01-05", 50, "listing"),
    ]


def test_activity_estimates_are_exact_at_low_cardinality(spark, data_dir):
    exact_sql = """
        SELECT asset_type, period, count(*) AS "rows", count(DISTINCT ticker) AS tickers,
               count(DISTINCT (adjustment, timeframe, ticker, ts)) AS distinct_bars
        FROM (SELECT *, strftime(timezone('America/New_York', ts), '%Y-%m') AS period FROM bars)
        GROUP BY ALL"""
    assert_same_rows(
        queries.approx_active_tickers(spark, data_dir).filter("period != 'all'"),
        run_sql(exact_sql, data_dir),
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    bars = spark.range(300_000).selectExpr(
        "'fx' AS asset_type",
        "'UNADJUSTED' AS adjustment",
        "'1min' AS timeframe",
        "string(id % 50000) AS ticker",
        "timestamp_seconds(id * 60) AS ts",
    )
    baseline, with_duplicates = (
        rows(catalog.estimate_activity(df), "period", "tickers", "distinct_bars")
        for df in (bars, bars.union(bars).repartition(5))
    )
    assert baseline == with_duplicates
    assert baseline[-1] == (
        "all",
        pytest.approx(50_000, rel=0.03),
        pytest.approx(300_000, rel=0.03),
    )
