"""Tests for bundle load plans, freshness checks and sweeps. Corrupt archives are synthetic."""

import pytest

from barloom import (
    BarStore,
    Bundle,
    landed_metafiles,
    landed_zips,
    sweep_bundle,
    sweep_bundles,
)
from barloom.ingest import logs
from barloom.operators.bundles import build_load_plan
from tests.builders import (
    archive,
    archives_table,
    bars_table,
    daily,
    day,
    metafile_lines,
    payload,
    rows,
    build_zip,
)
from tests.compare import assert_same_rows

PUBLISHED = day("2026-01-30")
DAILY_STOCKS = Bundle(
    "stock", timeframes=["1day"], delisted_archives=["1"], include_splits=True
)


@pytest.fixture
def splits(spark):
    split_lines = [
        (asset_type, "2026-01-30", "AA.txt", "2020-01-01,2")
        for asset_type in ("stock", "etf")
    ]
    return metafile_lines(spark, "splits", split_lines)


def history(archive_id: int, ticker: str, **overrides) -> dict:
    members = {f"{ticker}_1.txt": payload("2026-01-28", 3)}
    return archive(
        archive_id, members, **{"ticker_range": ticker[0].lower(), **overrides}
    )


@pytest.mark.parametrize(
    ("bundle", "expected"),
    [
        (
            Bundle(
                "stock",
                timeframes=["1day", "1hour"],
                ticker_range="aBA",
                delisted_archives="2",
                include_splits=True,
            ),
            [
                ("bars", "UNADJUSTED", "A"),
                ("bars", "UNADJUSTED", "B"),
                ("delisted", "UNADJUSTED", "2"),
                ("splits", "", ""),
            ],
        ),
        (
            Bundle(
                "futures",
                "contin_UNadj",
                ["1day"],
                contract_timeframes=["1day", "1min"],
                include_contract_dates=True,
            ),
            [
                ("bars", "contin_UNadj", ""),
                ("contin_audit", "", ""),
                ("contracts", "UNADJUSTED", "archive"),
                ("contracts", "UNADJUSTED", "update"),
            ],
        ),
        (
            Bundle("crypto", ticker_range="A", include_dividends=True),
            [("bars", "UNADJUSTED", "")] * 5,
        ),
    ],
)
def test_build_load_plan(spark, bundle, expected):
    plan = build_load_plan(bundle.to_table(spark, PUBLISHED))
    assert rows(plan, "kind", "adjustment", "selector") == expected


@pytest.mark.parametrize(
    ("refresh", "first_outcome"), [(False, "skipped"), (True, "filed")]
)
def test_sweep_skips_only_up_to_date_slices(
    spark, store, splits, refresh, first_outcome
):
    store.import_bars(
        bars_table(
            spark, daily("2026-01-28", [1] * 3) + daily("2026-01-28", [1], ticker="BB")
        )
    )
    delisted = history(1, "AX-DELISTED", kind="delisted", selector="1")
    archives = [
        delisted,
        history(2, "CC"),
        history(3, "BB"),
        history(4, "AA"),
        history(5, "DD", timeframe="1min"),
    ]
    outcomes = sweep_bundle(
        store,
        DAILY_STOCKS,
        archives_table(spark, archives),
        PUBLISHED,
        refresh=refresh,
        served=splits,
    )
    assert rows(outcomes, "position", "archive_id", "outcome") == [
        (1, 4, first_outcome),
        (2, 3, "filed"),
        (3, 2, "filed"),
        (4, 1, "filed"),
    ]
    assert rows(store.splits(), "asset_type") == ["stock"]


def test_sweep_stops_at_first_rejected_archive_and_keeps_earlier_loads(spark, store):
    store.import_bars(bars_table(spark, daily("2026-01-28", [1] * 3, ticker="DD")))
    archives = [
        history(1, "AA"),
        archive(2, b"Server error", ticker_range="B"),
        history(3, "CC"),
        history(4, "DD"),
    ]
    outcomes = sweep_bundle(
        store, DAILY_STOCKS, archives_table(spark, archives), PUBLISHED
    )
    assert rows(outcomes, "position", "outcome", "rows") == [
        (1, "filed", 3),
        (2, "unreadable", None),
        (3, "not_reached", None),
        (4, "not_reached", None),
    ]
    assert rows(store.catalog(), "ticker") == ["AA", "DD"]


def test_resumed_sweep_matches_uninterrupted_run(spark, store, splits, tmp_path):
    # Archive 1 makes slice A look up to date, but archive 5 for that slice must still be loaded.
    archives = [
        history(1, "AA"),
        archive(2, b"Server error"),
        history(3, "BB"),
        archive(4, {"AA_1.txt": payload("2026-01-29", 2)}),
        history(5, "AB"),
    ]
    inputs = (
        DAILY_STOCKS.to_table(spark, PUBLISHED),
        archives_table(spark, archives),
        splits,
        "january",
    )
    finished = [
        bool(sweep_bundles(store, *inputs, stop_at_refusal=True)) for _ in range(3)
    ]
    assert finished == [False, False, True]

    single_run_store = BarStore(spark, str(tmp_path / "other"))
    assert sweep_bundles(single_run_store, *inputs)
    assert rows(store.catalog(), "ticker", "delivery_id") == [
        ("AA", 1),
        ("AB", 5),
        ("BB", 3),
    ]
    for read in (
        BarStore.bars,
        BarStore.catalog,
        BarStore.splits,
        logs.archive_outcomes,
    ):
        assert_same_rows(read(store), read(single_run_store))


def test_forced_refresh_reloads_archives_from_earlier_sweep(spark, store):
    bundles = Bundle("stock", timeframes=["1day"]).to_table(spark, PUBLISHED, True)
    archives = archives_table(spark, [history(1, "AA")])
    assert sweep_bundles(store, bundles, archives, None, "first")
    store.import_bars(bars_table(spark, daily("2026-01-28", [1])))
    assert (
        sweep_bundles(store, bundles, archives, None, "first")
        and store.bars().count() == 1
    )
    assert (
        sweep_bundles(store, bundles, archives, None, "second")
        and store.bars().count() == 3
    )


def test_sweep_loads_metafiles_and_reports_missing_side_tables(spark, store, tmp_path):
    landing_files = {
        "splits/asset_type=stock/2026-01-01.zip": build_zip(
            {"OLD.txt": "2020-01-01,2"}
        ),
        "splits/asset_type=stock/2026-01-02.zip": b"ticker,date,ratio\n004,2021-01-01,3\n004,,",
        "splits/asset_type=stock/2026-01-03.zip": build_zip(
            {"CUT.txt": "2020-01-01,2"}
        )[:-5],
        "dividends/asset_type=stock/2026-01-01": build_zip({}),
        "dividends/asset_type=stock/2026-01-02": b"Server error",
        "dividends/asset_type=etf/2026-01-01.zip": build_zip(
            {"UNASKED_divs.txt": "2020-01-01,2"}
        ),
    }
    for name, content in landing_files.items():
        path = tmp_path / f"landing/kind={name}"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    stocks = Bundle("stock", include_splits=True, include_dividends=True)
    etfs = Bundle("etf", include_splits=True)
    bundles = stocks.to_table(spark, PUBLISHED).union(etfs.to_table(spark, PUBLISHED))
    archives = landed_zips(spark.read, str(tmp_path / "landing"))

    result = sweep_bundles(
        store, bundles, archives, landed_metafiles(spark, tmp_path / "landing"), "all"
    )
    assert not result and result.lacking == (
        "etf splits (absent)",
        "stock dividends (refused)",
    )
    assert rows(
        result.side_tables, "outcome", "served_on", "refused_files", "rows", "tickers"
    ) == [
        ("absent", None, 0, 0, 0),
        ("filed", day("2026-01-02"), 1, 2, 1),
        ("refused", None, 2, 0, 0),
    ]
    assert rows(store.splits(), "ticker", "ratio") == [("004", None), ("004", 3)]
    with pytest.raises(FileNotFoundError, match="etf splits"):
        sweep_bundle(store, etfs, archives, PUBLISHED)
