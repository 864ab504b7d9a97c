"""Tests for period-partitioned stores and the digests that identify partitions to rewrite."""

import random
import shutil
from pathlib import Path

import pytest

import barloom
from barloom import BarStore, UnfinishedCommitWarning, file_batches, merge_increments
from barloom.store import bar_store, digests
from barloom.store.snapshots import SnapshotTable
from tests.builders import bar, bars_table, batches_table, daily, day, rows, utc
from tests.compare import assert_same_rows
from tests.stores import (
    assert_metadata_matches_bars,
    list_bar_files,
    die,
    find_rewritten_partitions,
)


@pytest.fixture
def periodic(spark, tmp_path) -> BarStore:
    BarStore(spark, str(tmp_path / "periodic"), by_period=True)
    return BarStore(spark, str(tmp_path / "periodic"))


def make_yearly_bars(close_by_year: dict[int, float], **overrides) -> list[dict]:
    return [
        row
        for year, close in close_by_year.items()
        for row in daily(f"{year}-06-01", [close], **overrides)
    ]


def test_merging_one_week_into_twenty_years_of_minute_bars_rewrites_one_partition(
    spark, periodic
):
    months = [
        f"{year}-{month:02}" for year in range(2005, 2025) for month in range(1, 13)
    ]
    periodic.import_bars(
        bars_table(
            spark,
            [
                bar(f"{month}-{day_num} 10:00")
                for month in months
                for day_num in ("03", "17")
            ],
        )
    )
    files_before = list_bar_files(periodic)
    week_bars = [
        bar(f"2024-12-{day_num} 10:00", 11, batch_id=1) for day_num in range(16, 21)
    ]
    merge_increments(periodic, batches_table(spark, week_bars))

    assert len(files_before) == 240
    assert find_rewritten_partitions(periodic, files_before) == {
        "ticker=AA/period=2024-12-01"
    }
    december_bars = periodic.bars(start=day("2024-12-02"))
    assert rows(december_bars, "close") == [10] + [11] * 5
    plan = december_bars._jdf.queryExecution().executedPlan().toString()
    assert (
        "period" in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )
    assert_metadata_matches_bars(periodic)


def test_full_history_load_rewrites_only_changed_partitions(spark, periodic):
    periodic.import_bars(
        bars_table(spark, make_yearly_bars({2020: 1, 2021: 2, 2022: 3, 2023: 4}))
    )
    files_before = list_bar_files(periodic)
    file_batches(
        periodic,
        batches_table(
            spark, make_yearly_bars({2020: 1, 2022: 9, 2023: 4, 2024: 5}, batch_id=7)
        ),
    )

    assert find_rewritten_partitions(periodic, files_before) == {
        f"ticker=AA/period={year}-01-01" for year in (2021, 2022, 2024)
    }
    assert rows(periodic.bars(), "close") == [1, 4, 5, 9]
    assert rows(periodic.catalog(), "rows", "delivery_id") == [(4, 7)]
    assert_metadata_matches_bars(periodic)


def test_both_partition_layouts_store_same_bars_after_same_batches(
    spark, store, periodic
):
    rng = random.Random(0)
    # These month and year boundaries fall at 05:00 UTC, which is midnight in New York.
    timestamps = [
        utc(f"{month}-01 0{hour}:00")
        for month in ("2023-12", "2024-01")
        for hour in (4, 5)
    ]

    def make_batch(batch_id):
        return [
            bar(ts, batch_id, ticker=ticker, timeframe=timeframe, batch_id=batch_id)
            for ticker in rng.sample(["007", "", "A/B", "aa"], 3)
            for timeframe in ("1min", "1hour")
            for ts in rng.choices(timestamps, k=3)
        ]

    first, second, third = (
        batches_table(spark, make_batch(batch_id)) for batch_id in range(3)
    )
    for target_store in (store, periodic):
        target_store.import_bars(first)
        merge_increments(target_store, second)
        target_store.import_bars(third)
    assert_same_rows(periodic.bars(), store.bars())
    assert_same_rows(
        periodic.bars(end=day("2023-12-31")), store.bars(end=day("2023-12-31"))
    )
    assert barloom.changed_months(store, periodic).isEmpty()
    with pytest.raises(ValueError, match="has no periods"):
        BarStore(spark, store.root, by_period=True)


@pytest.mark.parametrize("remedy", ["recover", "next commit"])
def test_commit_interrupted_after_dropping_partition_warns_and_is_recovered(
    spark, periodic, monkeypatch, remedy, recwarn
):
    def drop_partition_and_fail(bars, path, *args):
        shutil.rmtree(*Path(path).rglob("period=2021-01-01"))
        die()

    periodic.import_bars(
        bars_table(spark, make_yearly_bars({2020: 1, 2021: 2, 2022: 3}))
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(bar_store, "write_partitions", drop_partition_and_fail)
        periodic.import_bars(bars_table(spark, make_yearly_bars({2020: 1, 2021: 8})))
    with pytest.warns(UnfinishedCommitWarning):
        assert rows(periodic.bars(), "close") == [1, 8]

    if remedy == "recover":
        assert rows(barloom.recover(periodic), "rows_found", "rows", "repaired") == [
            (2, 2, True)
        ]
    else:
        periodic.import_bars(
            bars_table(spark, make_yearly_bars({2020: 5}, ticker="BB"))
        )
    assert rows(periodic.bars(ticker="AA"), "close") == [1, 8]
    assert UnfinishedCommitWarning not in [warning.category for warning in recwarn]
    assert_metadata_matches_bars(periodic)


def test_read_during_commit_warns(spark, store, monkeypatch):
    def read_and_publish(table, version, original_publish=SnapshotTable.publish):
        store.bars()
        original_publish(table, version)

    store.import_bars(bars_table(spark, make_yearly_bars({2020: 1})))
    monkeypatch.setattr(SnapshotTable, "publish", read_and_publish)
    with pytest.warns(UnfinishedCommitWarning):
        store.import_bars(bars_table(spark, make_yearly_bars({2020: 2})))


def test_digests_depend_on_values_nulls_and_duplicates_but_not_row_order(spark):
    bar_a = bar("2024-01-02 10:00")
    bar_b = bar("2024-01-02 10:01", 11)
    variants = {
        "plain": [bar_a, bar_b],
        "reordered": [bar_b, bar_a],
        "first twice": [bar_a, bar_a, bar_b],
        "second twice": [bar_a, bar_b, bar_b],
        "prices swapped": [bar_a | {"ts": bar_b["ts"]}, bar_b | {"ts": bar_a["ts"]}],
        "no open": [bar_a | {"open": None}, bar_b],
        "no high": [bar_a | {"high": None}, bar_b],
        "volume moved": [bar_a | {"volume": None, "open_interest": 100}, bar_b],
    }
    records = [
        row | {"ticker": name} for name, bars in variants.items() for row in bars
    ]
    df = batches_table(spark, records).withColumnRenamed("batch_id", "delivery_id")
    digest_map = dict(rows(digests.month_digests(df), "ticker", "digest"))
    assert digest_map.pop("reordered") == digest_map["plain"] and len(
        set(digest_map.values())
    ) == len(digest_map)


@pytest.mark.parametrize("layout", ["store", "periodic"])
def test_commit_writes_month_digests_only_for_affected_series(spark, request, layout):
    def get_latest_digest_tickers() -> list[str]:
        table = store.catalog_table
        return rows(
            table.details(digests.LEAF_SCHEMA, [table.current_version()]), "ticker"
        )

    store = request.getfixturevalue(layout)
    existing = [
        row
        for name in ("AA", "BB", "CC")
        for row in make_yearly_bars({2020: 1, 2021: 2}, ticker=name)
    ]
    store.import_bars(bars_table(spark, existing))
    store.import_bars(bars_table(spark, make_yearly_bars({2022: 3})))
    assert get_latest_digest_tickers() == ["AA"]
    merge_increments(
        store, batches_table(spark, daily("2021-07-01", [4], ticker="BB", batch_id=1))
    )
    assert get_latest_digest_tickers() == ["BB"] * 3 and store.digest_versions() == {
        1,
        2,
        3,
    }
    series_digests = store.month_digests(store.catalog().filter("ticker = 'AA'"))
    assert {Path(file).parts[-3] for file in series_digests.inputFiles()} == {
        "v0000000002"
    }

    for superseded in barloom.superseded_copies(store).collect():
        shutil.rmtree(superseded.path.removeprefix("file:"))
    assert_metadata_matches_bars(store)
    barloom.compact(store)
    assert store.digest_versions() == {4}
    assert_metadata_matches_bars(store)


def test_missing_catalog_digests_are_backfilled_and_detect_tampering(
    spark, store, tmp_path
):
    store.import_bars(
        bars_table(
            spark,
            make_yearly_bars({2020: 1}) + make_yearly_bars({2020: 2}, ticker="BB"),
        )
    )
    store.catalog_table.replace(store.catalog())
    store.import_bars(bars_table(spark, make_yearly_bars({2021: 3}, ticker="CC")))
    assert_metadata_matches_bars(store)

    aa_file, bb_file = (
        next(Path(store.bars_path).rglob(f"ticker={name}/*")) for name in ("AA", "BB")
    )
    shutil.copyfile(bb_file, aa_file)
    assert rows(barloom.catalog_faults(store), "ticker", "fault") == [
        ("AA", "content_differs")
    ]


def test_refresh_adjusted_applies_merged_correction_with_lower_batch_id(
    spark, store, periodic
):
    file_batches(
        store, batches_table(spark, daily("2020-01-01", [10, 11, 12], batch_id=100))
    )
    barloom.refresh_adjusted(store, periodic)
    merge_increments(store, batches_table(spark, daily("2020-01-02", [99], batch_id=7)))
    assert rows(barloom.refresh_adjusted(store, periodic), "cause") == ["bars"]
    assert rows(periodic.bars(), "close") == [10, 12, 99]


def test_digest_is_exact_sum_of_row_hashes_aggregated_as_longs(spark):
    records = [bar("2024-01-02 10:00", close, batch_id=1) for close in range(50)] * 20
    df = batches_table(spark, records).withColumnRenamed("batch_id", "delivery_id")
    digests_df = digests.month_digests(df)
    hashes = rows(df.select(digests._bar_hash().alias("hash")), "hash")
    assert rows(digests_df, "digest") == [sum(hashes)] and abs(sum(hashes)) > 1 << 63
    assert dict(digests_df.dtypes)["digest"] == "decimal(38,0)"
    assert (
        "sum(cast(" not in digests_df._jdf.queryExecution().optimizedPlan().toString()
    )
