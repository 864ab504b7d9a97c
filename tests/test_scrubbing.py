"""Tests for detecting out-of-band corruption and restoring from a backup, using synthetic data."""

import shutil
from pathlib import Path

import pytest

from barloom import (
    BarStore,
    compact,
    damaged_months,
    restore,
    sync_replica,
    sync_side_tables,
)
from barloom.cli import main
from barloom.model import SERIES_KEYS, SPLIT_SCHEMA
from barloom.sources.tables import create_small_table
from tests.builders import bar, bars_table, day, rows
from tests.stores import (
    assert_metadata_matches_bars,
    list_bar_files,
    find_rewritten_partitions,
)

HISTORY = [
    bar(f"{year}-06-01 16:00", year - 2019, ticker=ticker, timeframe="1day")
    for ticker in ("AA", "BB", "CC", "DD")
    for year in (2020, 2021)
]


def create_store(spark, path: Path, bars: list[dict], by_period: bool) -> BarStore:
    store = BarStore(spark, str(path), by_period=by_period)
    store.import_bars(bars_table(spark, bars))
    return store


def get_partition_file(store: BarStore, folder: str) -> Path:
    [file] = Path(store.bars_path).rglob(f"{folder}/*.parquet")
    return file


def test_restore_repairs_missing_corrupt_duplicate_and_orphan_files(spark, tmp_path):
    store = create_store(spark, tmp_path / "store", HISTORY, by_period=True)
    backup = create_store(spark, tmp_path / "backup", HISTORY, by_period=False)
    missing, truncated, duplicated = (
        get_partition_file(store, f"ticker={ticker}/period=2020-01-01")
        for ticker in ("AA", "BB", "CC")
    )
    shutil.copytree(
        missing.parent, missing.parents[2] / "ticker=ZZ" / missing.parent.name
    )
    missing.unlink()
    truncated.write_bytes(truncated.read_bytes()[:100])
    shutil.copyfile(duplicated, duplicated.with_name("again.parquet"))
    before = list_bar_files(store)

    assert rows(
        restore(store, backup), "ticker", "fault", "rows", "rows_found", "restored"
    ) == [
        ("AA", "lost", 1, 0, True),
        ("BB", "lost", 1, 0, True),
        ("CC", "altered", 1, 2, True),
        ("ZZ", "stray", 0, 1, True),
    ]
    assert find_rewritten_partitions(store, before) == {
        f"ticker={ticker}/period=2020-01-01" for ticker in ("AA", "BB", "CC", "ZZ")
    }
    assert rows(store.bars(), "ticker", "close") == [
        (b["ticker"], b["close"]) for b in HISTORY
    ]
    assert_metadata_matches_bars(store)
    assert restore(store, backup).isEmpty()


def test_stale_backup_restores_only_matching_months(spark, tmp_path, capsys):
    newer = [
        bar("2022-06-01 16:00", 3, ticker=ticker, timeframe="1day")
        for ticker in ("AA", "BB")
    ]
    tail = [row | {"ticker": "TAIL"} for row in (HISTORY[1], newer[0])]
    store = create_store(
        spark, tmp_path / "store", HISTORY + newer + tail, by_period=False
    )
    backup = create_store(spark, tmp_path / "backup", HISTORY, by_period=True)
    shutil.copyfile(
        get_partition_file(store, "ticker=TAIL"), get_partition_file(store, "ticker=AA")
    )
    shutil.copyfile(
        get_partition_file(store, "ticker=CC"), get_partition_file(store, "ticker=BB")
    )

    assert rows(restore(store, backup), "ticker", "month", "restored") == [
        ("AA", day("2020-06-01"), True),
        ("BB", day("2022-06-01"), False),
    ]
    assert rows(store.bars(ticker="AA"), "close") == [1, 2, 3]
    main(["scrub", store.root])
    stdout = capsys.readouterr().out
    assert "BB" in stdout and "AA" not in stdout


def test_replication_and_compaction_reject_corrupt_data(spark, tmp_path):
    store = create_store(spark, tmp_path / "store", HISTORY, by_period=False)
    backup = create_store(spark, tmp_path / "backup", HISTORY[1:], by_period=False)
    bars_table(spark, HISTORY[:1]).write.parquet(store.bars_path, "append", SERIES_KEYS)
    before = list_bar_files(store) | list_bar_files(backup)
    with pytest.raises(RuntimeError, match="1day/AA .* are damaged"):
        sync_replica(store, backup)
    with pytest.raises(RuntimeError, match="1day/AA .* are damaged"):
        compact(store)
    assert (
        list_bar_files(store) | list_bar_files(backup) == before
        and not store.failed_commits()
    )


def test_integrity_check_raises_without_store_or_digests(store):
    with pytest.raises(FileNotFoundError, match="no store"):
        damaged_months(store)
    store.catalog_table.replace(store.catalog())
    with pytest.raises(FileNotFoundError, match="no digests"):
        damaged_months(store)


def test_sync_copies_only_changed_side_tables(spark, store, tmp_path):
    def create_splits_df(ratio: float | None):
        split = {
            "ticker": "AA",
            "date": day("2020-01-02"),
            "ratio": ratio,
            "asset_type": "stock",
        }
        return create_small_table(spark, SPLIT_SCHEMA, [split])

    replica = BarStore(spark, str(tmp_path / "replica"))
    store.side_table("splits").replace(create_splits_df(2.0))
    store.metafile_table("etf", "company_profiles").replace(
        spark.sql("SELECT 'x' AS `a.b`")
    )
    profiles_path = "metafiles/asset_type=etf/kind=company_profiles"
    assert sync_side_tables(store, replica) == ["splits", profiles_path]
    assert replica.metafile_table("etf", "company_profiles").read().collect() == [
        ("x",)
    ]

    store.side_table("splits").replace(create_splits_df(None))
    assert sync_side_tables(store, replica) == ["splits"]
    assert rows(replica.splits(), "ratio") == [None]
