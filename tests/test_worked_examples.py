"""Tests for built-in jobs against hand-computed results, covering ties, nulls and boundaries."""

from math import log, sqrt

import pytest
from pytest import approx

from barloom import ArchiveRequest
from barloom.sources.requests import request_verdict
from tests.builders import archive, bar, daily, day, listing, ny, rows
from tests.compare import assert_same_rows

ADJUSTED = {"adjustment": "adj_splitdiv"}
CONTRACT = {"asset_type": "futures"}


def event(
    date: str | None, value: float | None, ticker: str = "AA", asset_type: str = "stock"
):
    return ticker, date and day(date), value, asset_type


def test_last_bar(job):
    bars = [bar("2024-01-02 10:00", None), bar("2024-01-03 10:00", ticker="aa")]
    result = job("last_bar", bars=bars)
    assert rows(result, "initial", "last_ts") == [
        *[("*", ny("2024-01-03 10:00"))] * 8,
        *[("A", ny("2024-01-02 10:00"))] * 8,
    ]
    assert len(set(rows(result, "asset_type", "adjustment", "timeframe"))) == 8


def test_bar_census(job):
    bars = [
        *[bar("2024-01-02 10:00")] * 2,
        bar("2024-01-03", timeframe="1day", volume=None),
        bar("2024-01-04 10:00", open_interest=0, **CONTRACT),
    ]
    columns = (
        "asset_type",
        "timeframe",
        "series",
        "tickers",
        "rows",
        "with_volume",
        "with_open_interest",
    )
    assert rows(job("bar_census", bars=bars), *columns) == [
        ("*", "*", 3, 1, 4, 3, 1),
        *[("futures", "*", 1, 1, 1, 1, 1)] * 2,
        ("futures", "1min", 1, 1, 1, 1, 1),
        *[("stock", "*", 2, 1, 3, 2, 0)] * 2,
        ("stock", "1day", 1, 1, 1, 0, 0),
        ("stock", "1min", 1, 1, 2, 2, 0),
    ]


def test_session_breakdown(job):
    bars = [
        bar("2024-01-06 09:29:59", volume=None),
        bar("2024-01-06 09:30"),
        bar("2024-07-06 15:59:59", volume=-30),
        *[bar("2024-07-06 16:00")] * 2,
        bar("2024-01-06 10:00", asset_type="fx"),
        bar("2024-01-06 10:00", timeframe="1day"),
    ]
    assert rows(
        job("session_breakdown", bars=bars), "session", "rows", "days", "volume"
    ) == [
        ("post", 2, 1, 200),
        ("pre", 1, 1, None),
        ("regular", 2, 2, 70),
    ]


def test_lookup_listing(job):
    stock = listing("AA", "Stock", "2020-01-01", "2021-01-01")
    requests = [
        {"request_id": 1, "tickers": ["AA", "AA", None]},
        {"request_id": 2, "tickers": ["AA"], "asset_type": "etf"},
        {"request_id": 3, "tickers": ["aa", "AA-DELISTED"]},
        {"request_id": 4, "tickers": None},
    ]
    etf = ("AA", "Fund", *stock[2:5], "etf")
    result = job("lookup_listing", read_requests=requests, listings=[stock, stock, etf])
    assert rows(result, "request_id", "full_name") == [
        (1, "Fund"),
        *[(1, "Stock")] * 2,
        (2, "Fund"),
    ]


def test_attribute_listing(job):
    bars = [bar(f"2020-01-0{n} 23:59", n, ticker="AA-DELISTED") for n in (1, 2, 3, 5)]
    listings = [
        listing("AA", "", "2020-01-02", "2020-01-03"),
        listing("AA", "Next", "2020-01-03", "2020-01-04"),
    ]
    assert rows(
        job("attribute_listing", bars=bars, listings=listings), "close", "full_name"
    ) == [(1, None), (2, ""), (3, ""), (3, "Next"), (5, None)]


def test_listing_coverage(job):
    spans = {
        "complete": ("02", 3),
        "outside": ("03", 3),
        "partial": ("02", 2),
        "unlisted": ("02", 3),
    }
    bars = [
        b
        for name, (dd, n) in spans.items()
        for b in daily(f"2020-01-{dd}", [1] * n, ticker=name)
    ]
    bars += daily("2020-01-02", [1], ticker="ESH20", **CONTRACT)
    listed = ("complete", "no_bars", "outside", "partial")
    listings = [listing(name, "", "2020-01-02", "2020-01-04") for name in listed]
    result = job("listing_coverage", bars=bars, listings=listings)
    assert rows(result, "symbol", "status") == [
        (name, name) for name in (*listed, "unlisted")
    ]


def test_listing_changes(job):
    existing_listings = [
        listing(name, "Old", "2020-01-01", "2021-01-01", is_delisted=name == "relisted")
        for name in ("delisted", "relisted", "removed", "renamed", "same")
    ]
    incoming_listings = [
        "added,New",
        "delisted-DELISTED,New",
        "relisted,Old",
        "renamed,old",
        "same,Old",
        "same,A",
    ]
    lines = [
        (n, "stock", day("2024-01-01"), f"{line},2020-01-01,2024-01-01")
        for n, line in enumerate(incoming_listings)
    ]
    lines.append((9, "stock", day("2024-02-01"), "newer,but cut,2020-01-01"))
    result = job("listing_changes", listings=existing_listings, listing_lines=lines)
    changes = ("added", "delisted", "relisted", "removed", "renamed")
    assert rows(result, "ticker", "change") == [(name, name) for name in changes]


TWO_ERAS = [
    *daily("2020-01-01", [1, 2], ticker="APART-DELISTED"),
    *daily("2020-01-03", [3], ticker="APART") * 2,
    *daily("2020-01-01", [1, 2], ticker="TOUCH-DELISTED") * 2,
    *daily("2020-01-02", [None, 3], ticker="TOUCH"),
    *daily("2020-01-01", [1, 2], ticker="WEAVE-DELISTED"),
    bar("2020-01-02", ticker="WEAVE", timeframe="1day"),
    *daily("2020-01-01", [7], ticker="ONE-DELISTED"),
]


def test_listed_delisted_collisions(job):
    result = job("listed_delisted_collisions", bars=TWO_ERAS)
    assert rows(
        result, "symbol", "spans_overlap", "shared_instants", "first_shared_ts"
    ) == [
        ("APART", False, 0, None),
        ("TOUCH", True, 1, ny("2020-01-02 16:00")),
        ("WEAVE", True, 0, None),
    ]


def test_merge_symbol_eras_reports_excluded_symbols(spark, job, tmp_path):
    result = job("merge_symbol_eras", str(tmp_path / "out"), bars=TWO_ERAS)
    assert rows(result, "ticker", "close", "from_delisted") == [
        ("APART", 1, True),
        ("APART", 2, True),
        *[("APART", 3, False)] * 2,
        ("ONE", 7, True),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "out/withheld")), "symbol") == [
        "TOUCH",
        "WEAVE",
    ]


@pytest.mark.parametrize(
    ("old", "new_from", "new", "new_listed", "expected"),
    [
        ([10, 11], 3, [500, 501, 502, 503], 5, ([10, 11], [500, 501, 502, 503])),
        ([10, 11], 3, [12, 500, 502, 503], 5, ([10, 11, 12], [500, 502, 503])),
        ([10, 11, 12], 2, [11, 12, 500], 2, ([10, 11, 12], [500])),
        ([10, 11, 12], 1, [10, 11, 12, 500], 1, ([10, 11, 12], [500])),
        ([10, 11, 500, 501], 3, [500, 501, 502], 3, ([10, 11], [500, 501, 502])),
        ([10, 11, 12], 1, [12, 11, 10], 1, ([10, 11, 12], [12, 11, 10])),
    ],
    ids=[
        "no evidence",
        "continues",
        "copied head",
        "copied whole",
        "copied tail",
        "prices cross",
    ],
)
def test_resolve_overlapping_holders(job, old, new_from, new, new_listed, expected):
    bars = daily("2020-01-01", old, ticker="AA-DELISTED") + daily(
        f"2020-01-0{new_from}", new
    )
    listings = [
        listing("AA", "Old", "2020-01-01", "2020-01-04", is_delisted=True),
        listing("AA", "New", f"2020-01-0{new_listed}", "2021-01-01"),
    ]
    result = rows(
        job("resolve_overlapping_holders", bars=bars, listings=listings),
        "ts",
        "full_name",
        "close",
    )
    assert (
        tuple(
            [close for _, full_name, close in result if full_name == name]
            for name in ("Old", "New")
        )
        == expected
    )


def test_adjusted_session_days(job):
    bars = [
        bar("2024-01-02 09:29", 99),
        *[bar("2024-01-02 09:30", 3, volume=2)] * 2,
        bar("2024-01-02 09:30", 90, volume=None),
        bar("2024-01-02 12:00", 60, low=0),
        bar("2024-01-02 15:59", 6, high=9, volume=1),
    ]
    splits = [event("2024-01-02", 10), event("2024-01-03", 1.5), event("2024-01-03", 0)]
    result = job("adjusted_session_days", bars=bars, splits=splits)
    assert rows(result, "open", "high", "low", "close", "volume", "bars") == [
        (2, 6, 2, 4, 5, 2)
    ]


def test_futures_term_structure(job):
    closes = {"CLX24": 0, "CLZ24": 50, "CLH25": 100, "H25": 7}
    bars = [
        b
        for name, close in closes.items()
        for b in daily("2024-10-01", [close], ticker=name, **CONTRACT)
    ]
    assert rows(
        job("futures_term_structure", bars=bars),
        "position",
        "delivery",
        "spread",
        "carry",
    ) == [
        (1, day("2024-12-01"), 0, None),
        (2, day("2025-03-01"), 50, approx(4 * log(2))),
    ]


def test_open_interest_rolls(job):
    open_interest = {"ESZ24": [9, 5, 4, 8], "ESH25": [1, 5, 6, 2]}
    bars = [
        bar(
            f"2024-12-0{n}",
            ticker=name,
            timeframe="1day",
            open_interest=value,
            **CONTRACT,
        )
        for name, values in open_interest.items()
        for n, value in enumerate(values, start=1)
    ]
    dates = [("ES", day("2024-12-09"), "ESH25"), ("ES", day("2024-12-05"), "ESH25")]
    result = job("open_interest_rolls", bars=bars, contract_dates=dates)
    assert rows(result, "day", "contract", "previous_contract", "vendor_date") == [
        (day("2024-12-01"), "ESZ24", None, None),
        (day("2024-12-03"), "ESH25", "ESZ24", day("2024-12-05")),
    ]


def test_bar_quality_audit(job):
    bars = [
        *[bar("2024-01-02 10:00", high=None)] * 3,
        bar("2024-01-02 10:01", close=0, volume=-1),
        bar("2024-01-02 10:01", open=11, volume=0),
        bar("2024-01-02 10:00", ticker="CLEAN"),
    ]
    checks = (
        "null_price",
        "non_positive_price",
        "bad_range",
        "negative_volume",
        "repeated_rows",
    )
    result = rows(
        job("bar_quality_audit", bars=bars), "rows", *checks, "clashing_instants"
    )
    assert result == [(1, 0, 0, 0, 0, 0, 0), (5, 3, 1, 2, 1, 2, 1)]


def test_market_closures(job):
    # Daily bars fall on Friday and Tuesday, so Monday is the only missing weekday.
    bars = (
        daily("2024-01-12", [1])
        + daily("2024-01-16", [None], ticker="BB")
        + [bar("2024-01-15 10:00")]
    )
    assert rows(job("market_closures", bars=bars), "day") == [day("2024-01-15")]


def test_daily_minute_reconciliation(job):
    bars = [
        *daily("2024-01-02", [200, 200]),
        *[bar("2024-01-02 15:59", 201)] * 2,
        bar("2024-01-02 16:00", 300),
        bar("2024-01-03 15:59", 200),
        bar("2024-01-03 15:59", 201.5),
        bar("2024-01-04 10:00", 5, volume=None),
    ]
    assert rows(
        job("daily_minute_reconciliation", bars=bars),
        "status",
        "minute_close",
        "minute_volume",
    ) == [
        ("agrees", 201, 100),
        ("close_differs", 201.5, 200),
        ("no_daily_bar", 5, None),
    ]


def test_stale_adjusted_series(job):
    adjustments = ("UNADJUSTED", "adj_split", "adj_splitdiv")
    bars = [bar("2024-01-02 23:00", adjustment=name) for name in adjustments]
    bars.append(bar("2024-01-02 23:00", adjustment="contin_adj_ratio", **CONTRACT))
    result = job(
        "stale_adjusted_series",
        bars=bars,
        splits=[
            event("2024-01-02", 2),
            event("2024-01-03", 0),
            event("2024-01-05", 2),
            event(None, 2),
        ],
        dividends=[
            event("2024-01-04", 1),
            event("2024-01-05", 1),
            event("2024-01-03", 1, "AA", "etf"),
        ],
        contract_dates=[
            ("AA", day("2024-01-03"), "AAH24"),
            ("AA", day("2024-01-09"), None),
        ],
    )
    assert rows(result, "adjustment", "first_event", "event_days") == [
        ("adj_split", day("2024-01-05"), 1),
        ("adj_splitdiv", day("2024-01-04"), 2),
        ("contin_adj_ratio", day("2024-01-03"), 1),
    ]


def test_reload_plan_requests_only_available_archives(job):
    bars = daily("2024-01-01", [1] * 4, ticker="WHOLE") + daily(
        "2024-01-01", [1] * 4, **CONTRACT
    )
    bars += daily("2024-01-01", [1] * 4, ticker="ESH24", **CONTRACT)[::3]
    for ticker in ("AA", "ab", "3D", "X-DELISTED"):
        bars += daily("2024-01-01", [1] * 4, ticker=ticker, **ADJUSTED)[::3]
    plan = job("reload_plan", bars=bars, splits=[event("2024-02-01", 2)]).checkpoint()

    valid_df = plan.filter("verdict = 'ok'")
    assert rows(
        valid_df,
        "kind",
        "period",
        "ticker_range",
        "selector",
        "stale_series",
        "missing_days",
    ) == [
        ("bars", "full", "A", None, 1, 4),
        *(
            ("contracts", None, None, selector, 0, 2)
            for selector in ("archive", "update")
        ),
        *(("delisted", None, None, selector, 0, 2) for selector in "12345"),
    ]
    assert valid_df.filter(request_verdict() != "ok").isEmpty()
    for request in valid_df.select(*ArchiveRequest.__match_args__).collect():
        ArchiveRequest(*request)
    unreachable = rows(
        plan.filter("verdict != 'ok'"), "unreachable_ticker", "verdict", "kind"
    )
    assert unreachable == [("3D", "bad_letter", None)]


def test_roll_audit_flags_price_gap_left_unadjusted(job):
    tables = {
        "bars": daily("2024-01-01", [100, 100, None, None], ticker="ESH24", **CONTRACT)
        + daily("2024-01-03", [150] * 4, ticker="ESM24", **CONTRACT)
        + [
            bar("2024-01-03 10:00", 1, ticker=name, **CONTRACT)
            for name in ("ESH24", "ESM24")
        ],
        "contract_dates": [
            ("ES", day("2024-01-01"), "ESH24"),
            ("ES", day("2024-01-05"), "ESM24"),
        ],
    }
    adjusted = job("adjust_roll_ratio", **tables).filter("timeframe = '1day'")
    assert rows(adjusted, "close") == [None, None, 100, 100, 150, 150]
    audit = rows(
        job("roll_audit", **tables), "contract", "status", "unmeasured_timeframes"
    )
    assert audit == [("ESH24", "ok", None), ("ESM24", "no_overlap", "1day")]


def test_implied_adjustment_steps(job):
    result = job(
        "implied_adjustment_steps",
        bars=daily("2024-01-01", [100, 0, 50, 50])
        + daily("2024-01-01", [50, 50, 50, 50.4], **ADJUSTED),
        splits=[event("2024-01-02", None)],
        dividends=[event("2024-01-01", 1)],
    )
    assert rows(result, "day", "previous_day", "step", "has_split", "has_dividend") == [
        (day("2024-01-03"), day("2024-01-01"), 2, True, False)
    ]


def test_price_spikes(job):
    closes_by_day = {"02": [99, 100, 202, 102, 103, -5], "03": [100, 100, 500, 100]}
    bars = [
        bar(f"2024-01-{dd} 10:0{n}", close)
        for dd, closes in closes_by_day.items()
        for n, close in enumerate(closes)
    ]
    result = job("price_spikes", bars=[*bars, bar("2024-01-02 10:00", 1)])
    assert rows(result, "close", "neighbour_median", "deviation") == [(202, 101, 1)]


def test_daily_total_returns(job):
    result = job(
        "daily_total_returns",
        bars=daily("2024-01-01", [80, 0, 30]),
        splits=[event("2024-01-01", 7), *[event("2024-01-02", 2)] * 2],
        dividends=[
            event("2024-01-03", 20),
            event("2024-01-03", -1),
            event("2024-01-04", 9),
        ],
    )
    assert rows(result, "previous_day", "price_return", "total_return") == [
        (day("2024-01-01"), 0.5, 0.75)
    ]


def test_rolling_daily_stats(job):
    result = job(
        "rolling_daily_stats", bars=daily("2020-01-01", [1, None, *range(2, 254)]) * 2
    )
    stats = rows(result, "close", "mean_20", "std_20", "high_252", "low_252")
    assert stats[18:20] == [
        (19, None, None, 19, 1),
        (20, 10.5, approx(sqrt(35)), 20, 1),
    ]
    assert [row[-1] for row in stats[251:]] == [1, 2]


def test_session_vwap(job):
    bars = [
        *[bar("2024-01-02 09:30", 10, high=16, low=4)] * 2,
        bar("2024-01-02 09:30", 20),
        bar("2024-01-02 09:31", 99, volume=0),
        bar("2024-01-02 09:32", 45, volume=200),
        bar("2024-01-03 09:30", 7),
    ]
    assert rows(job("session_vwap", bars=bars), "cumulative_volume", "vwap") == [
        (100, 7),
        (200, 15),
        (400, 30),
    ]


def test_realized_volatility(job):
    closes = [
        ("02 23:40", 9),
        ("02 23:44", 1),
        ("02 23:45", 2),
        ("02 23:45", 1),
        ("02 23:59", 8),
        ("03 00:00", 5),
    ]
    result = job(
        "realized_volatility",
        bars=[bar(f"2024-01-{ts}", close) for ts, close in closes],
    )
    assert rows(result, "day", "returns", "volatility") == [
        (day("2024-01-02"), 2, approx(sqrt(5) * log(2)))
    ]


def test_intraday_volume_profile(job):
    volumes = [
        ("02 09:59", 100),
        ("02 09:59", 100),
        ("02 10:00", 300),
        ("03 09:30", 50),
        ("04 10:00", 0),
    ]
    result = job(
        "intraday_volume_profile",
        bars=[bar(f"2024-01-{ts}", volume=n) for ts, n in volumes],
    )
    assert rows(result, "slot", "volume", "days", "mean_share") == [
        (19, 150, 2, 0.625),
        (20, 300, 1, 0.375),
    ]


def test_top_movers(job):
    closes = dict(zip("ABCDEFGH", [3, 3, 3, 3, 3, 4, 2, 1]))
    bars = [
        b
        for name, close in closes.items()
        for b in daily("2024-01-01", [2, 0, close], ticker=name, **ADJUSTED)
    ]
    assert rows(
        job("top_movers", bars=bars), "side", "rank", "ticker", "daily_return"
    ) == [
        ("gainer", 1, "F", 1),
        *(("gainer", rank, name, 0.5) for rank, name in enumerate("ABCD", start=2)),
        ("loser", 1, "H", -0.5),
    ]


def test_momentum_quintiles(job):
    # Closing prices for January, April and May. B and C tie, and G has no January close.
    closes = {
        "A": (1, 1, 2),
        "B": (1, 2, 2),
        "C": (1, 2, 8),
        "D": (1, 3, 3),
        "E": (1, 4, 2),
        "F": (1, 5, 5),
    }
    bars = [
        bar(f"2024-{month}-15", close, ticker=name, timeframe="1day", **ADJUSTED)
        for name, monthly_closes in {**closes, "G": (None, 9, 9)}.items()
        for month, close in zip(("01", "04", "05"), monthly_closes)
    ]
    assert rows(
        job("momentum_quintiles", bars=bars),
        "quintile",
        "stocks",
        "mean_signal",
        "mean_outcome",
    ) == [(1, 2, 0.5, 0.5), (2, 1, 1, 3), (3, 1, 2, 0), (4, 1, 3, -0.5), (5, 1, 4, 0)]


def test_point_in_time_universe(job):
    tickers = [f"T{number:02}" for number in range(30)]
    bars = [b for name in tickers for b in daily("2024-01-02", [1], ticker=name)]
    bars += daily("2024-01-01", [9, 2, 3, 9], ticker="AA-DELISTED") * 2 + daily(
        "2024-01-02", [99]
    )
    listings = [
        listing(name, "", "2024-01-02", "2024-01-03", name == "AA")
        for name in ["AA", "AA", *tickers]
    ]
    result = job("point_in_time_universe", bars=bars, listings=listings)
    assert rows(result, "rank", "ticker", "dollar_volume", "days") == [
        (1, "AA-DELISTED", 500, 2),
        *((rank, name, 100, 1) for rank, name in enumerate(tickers[:24], start=2)),
    ]


def test_portfolio_backtest(job):
    closes = {
        "AA": {"01-31": 10, "02-01": 20, "02-02": 10, "03-01": 10},
        "BB": {"01-31": 10, "02-01": 5},
        "CC": {"02-01": 10, "02-02": 99},
    }
    bars = [
        b
        for name, closes_by_date in closes.items()
        for month_day, close in closes_by_date.items()
        for b in daily(f"2024-{month_day}", [close], ticker=name)
    ]
    listings = [listing(name, "", "2024-01-01", "2024-12-31") for name in ("AA", "BB")]
    result = job(
        "portfolio_backtest",
        bars=bars,
        listings=listings,
        dividends=[event("2024-03-01", 10)],
    )
    assert [
        row[1:] for row in rows(result, "day", "holdings", "value", "daily_return")
    ] == [(2, 1.25, 0.25), (2, 0.75, approx(-0.4)), (2, 1.125, 0.5)]


def test_opening_range_backtest(job):
    # The opening range is 8 to 12. Subsequent bars are given as (open, close) pairs.
    post_range_prices = {
        "target": [(10, 12), (12, 13), (14, 18), (18, 19), (21, 1)],
        "stop": [(10, 7), (8, 13), (10, 1)],
        "session_end": [(10, 13), (10, 11), (11, 5)],
        "no_entry": [(10, 13)],
    }
    bars = [
        bar("2024-01-02 09:59", high=12, low=8, ticker=name)
        for name in post_range_prices
    ]
    for name, prices in post_range_prices.items():
        bars += [
            bar(f"2024-01-02 10:0{n}", close, open=open_price, ticker=name)
            for n, (open_price, close) in enumerate(prices)
        ]
    assert rows(
        job("opening_range_backtest", bars=bars),
        "ticker",
        "exit_reason",
        "side",
        "trade_return",
    ) == [
        ("session_end", "session_end", "long", -0.5),
        ("stop", "stop", "short", -0.25),
        ("target", "target", "long", 0.5),
    ]


def test_timeframe_reconciliation(job):
    minute_bars = [
        bar(f"2024-01-02 10:{minute}", volume=None)
        for minute in ("04", "04", "05", "10", "15")
    ]
    vendor_bars = [
        bar("2024-01-02 10:00", volume=None, timeframe="5min"),
        bar("2024-01-02 10:05", high=None, timeframe="5min"),
        bar("2024-01-02 10:11", volume=0, timeframe="5min"),
        bar("2024-01-02 10:20", timeframe="5min"),
    ]
    result = job("timeframe_reconciliation", timeframe_bars=minute_bars + vendor_bars)
    assert [
        row[1:] for row in rows(result, "ts", "vendor_bars", "minute_bars", "status")
    ] == [
        (1, 1, "agrees"),
        (1, 1, "price_differs"),
        (1, 1, "volume_differs"),
        (0, 1, "no_vendor_bar"),
        (1, 0, "no_minute_bars"),
    ]


def test_continuous_reconciliation(job):
    bars = daily("2024-01-01", [10, 10], ticker="ESH24", **CONTRACT)
    bars += daily("2024-01-02", [20, 20, 20], ticker="ESM24", **CONTRACT)
    bars += daily(
        "2024-01-01",
        [20.002, 10, 20, None, 20],
        ticker="ES",
        adjustment="contin_adj_ratio",
        **CONTRACT,
    )
    rolls = [("ES", day("2024-01-01"), "ESH24"), ("ES", day("2024-01-03"), "ESM24")]
    result = job("continuous_reconciliation", futures_bars=bars, futures_rolls=rolls)
    assert [row[1:] for row in rows(result, "ts", "contract", "status")] == [
        ("ESH24", "agrees"),
        ("ESH24", "differs"),
        ("ESM24", "agrees"),
        ("ESM24", "no_vendor_bar"),
        (None, "no_stitched_bar"),
    ]


EXISTING_BARS = [
    b
    for name in ("end", "extended", "kept", "same", "start")
    for b in daily("2024-01-02", [1] * 3, ticker=name)
]
INCOMING_BARS = [
    *daily("2024-01-02", [5] * 3, ticker="same", batch_id=1)[::2],
    *daily("2024-01-02", [5] * 4, ticker="extended", batch_id=1),
    *daily("2024-01-02", [5], ticker="new", batch_id=1) * 2,
    *daily("2024-01-02", [5] * 2, ticker="end", batch_id=2),
    *daily("2024-01-01", [5] * 9, ticker="start", batch_id=2),
    *daily("2024-01-09", [5], ticker="new", batch_id=2),
]


def test_held_spans(job):
    assert rows(
        job("held_spans", bars=EXISTING_BARS * 2, arriving_bars=INCOMING_BARS),
        "ticker",
        "last_ts",
        "rows",
    ) == [
        (name, ny("2024-01-04 16:00"), 6)
        for name in ("end", "extended", "same", "start")
    ]


def test_span_conflicts(job):
    result = job("span_conflicts", bars=EXISTING_BARS, arriving_bars=INCOMING_BARS)
    assert rows(
        result, "batch_id", "ticker", "status", "rows", "held_rows", "batch_accepted"
    ) == [
        (1, "extended", "extended", 4, 3, True),
        (1, "new", "new", 2, None, True),
        (1, "same", "same", 2, 3, True),
        (2, "end", "conflict_end", 2, 3, False),
        (2, "new", "new", 1, None, False),
        (2, "start", "conflict_start", 9, 3, False),
    ]


def test_upsert_catalog(job):
    assert rows(
        job("upsert_catalog", bars=EXISTING_BARS, arriving_bars=INCOMING_BARS),
        "ticker",
        "rows",
        "action",
    ) == [
        ("end", 2, "replaced"),
        ("extended", 4, "replaced"),
        ("kept", 3, "kept"),
        ("new", 1, "inserted"),
        ("same", 2, "replaced"),
        ("start", 9, "replaced"),
    ]


def test_filter_metafile_members(job):
    members = [
        "AA.txt",
        "AA.txt",
        "A_B.txt",
        "._AA.txt",
        "_notes.txt",
        "old/AA.txt",
        None,
    ]
    lines = [
        (n, "stock", "splits", day("2024-01-01"), member, "")
        for n, member in enumerate(members)
    ]
    result = job("filter_metafile_members", metafile_lines=lines)
    assert rows(result, "member", "lines") == [("AA.txt", 2), ("A_B.txt", 1)]


# The truncated line is synthetic test data.
PAYLOAD_LINES = [
    (delivery_id, "index", "UNADJUSTED", "1day", member, line_no, line)
    for delivery_id, member, line_no, line in [
        (1, "AA_1.txt", 1, " \t"),
        (1, "AB_1.txt", 1, "2024-01-02,31,34,30,33"),
        (1, "AB_1.txt", 2, "2024-01-03,33,3"),
        (2, "AA_1.txt", 1, ""),
    ]
]


def test_payload_width_defaults_to_six_for_empty_payload(job):
    assert rows(
        job("payload_width", payload_lines=PAYLOAD_LINES), "delivery_id", "width"
    ) == [(1, 5), (2, 6)]


def test_parse_bar_payloads_quarantines_malformed_lines(spark, job, tmp_path):
    assert rows(
        job("parse_bar_payloads", str(tmp_path / "out"), payload_lines=PAYLOAD_LINES),
        "close",
    ) == [33]
    quarantine = spark.read.parquet(str(tmp_path / "out/table=quarantine"))
    assert rows(quarantine, "line_no", "reason", "line") == [
        (2, "field_count", "2024-01-03,33,3")
    ]


def test_archive_lines_reports_unreadable_archives(spark, job, tmp_path):
    archives = [archive(1, {"AA_1.txt": "a\r\rb"}), archive(2, b"made-up error page")]
    result = job("archive_lines", str(tmp_path / "out"), bar_archives=archives)
    assert rows(result, "archive_id", "line_no", "line") == [(1, 1, "a"), (1, 3, "b")]
    assert rows(spark.read.parquet(str(tmp_path / "out/unreadable")), "archive_id") == [
        2
    ]


def test_publish_clean_store_assigns_first_matching_verdict(job):
    valid = [bar(f"2024-01-02 10:0{minute}") for minute in range(5)]
    back_adjusted = {"asset_type": "futures", "adjustment": "contin_adj_absolute"}
    bars_by_verdict = {
        "null_price": [bar("2024-01-02 10:00", -1, high=None)] * 2,
        "non_positive_price": [bar("2024-01-02 10:00", 0, volume=999)],
        "bad_range": [bar("2024-01-02 10:01", low=11.0, volume=-1)],
        "negative_volume": [bar("2024-01-02 10:01", volume=-1)],
        "repeated": [valid[2], valid[2], bar("2024-01-02 10:03", 50, volume=None)],
        "superseded": [
            bar("2024-01-02 10:03", 50, volume=None),
            bar("2024-01-02 10:05"),
        ],
        "spike": [bar("2024-01-02 10:05", 12)],
        "kept": [*valid, bar("2024-01-02 10:00", -3, volume=None, **back_adjusted)],
    }
    expected = [
        b | {"verdict": verdict}
        for verdict, bars in bars_by_verdict.items()
        for b in bars
    ]
    assert_same_rows(job("publish_clean_store", bars=expected), expected)


def test_corporate_action_study_computes_abnormal_returns(job):
    # Both stocks have the same prices, but AA pays 20% of its price in dividends with no drop.
    closes = [10 + offset % 3 for offset in range(33)]
    bars = daily("2024-01-01", closes) + daily("2024-01-01", closes, ticker="BB")
    dividends = [("AA", day("2024-01-31"), 1.2, "stock")] * 2
    splits = [
        ("AA", day("2023-12-31"), 2.0, "stock"),
        ("BB", day("2024-02-01"), 1.0, "stock"),
    ]
    study = job("corporate_action_study", bars=bars, dividends=dividends, splits=splits)
    assert rows(study, *study.columns) == [
        (
            "dividend",
            k,
            1,
            pytest.approx(0.1 * (k == 0)),
            None,
            pytest.approx(0.1 * (k >= 0)),
        )
        for k in range(-5, 3)
    ]
