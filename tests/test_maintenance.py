"""Tests for compaction, replica sync and listing superseded copies."""

import shutil
from collections import Counter, defaultdict
from pathlib import Path

import pytest

import barloom
from barloom import BarStore, compact, merge_increments, superseded_copies, sync_replica
from barloom.ingest import logs
from barloom.maintenance.queries import sync_store_replica
from barloom.model import BAR_COLUMNS, RAW_ADJUSTMENTS, SERIES_KEYS, SPLIT_SCHEMA
from barloom.store import bar_store
from barloom.store.digests import MONTH_KEY
from tests.builders import NEW_YORK, bar, bars_table, batches_table, daily, day, rows
from tests.compare import assert_same_rows
from tests.naive import NaiveStore, read_table_rows
from tests.stores import (
    assert_metadata_matches_bars,
    list_bar_files,
    die,
    find_rewritten_partitions,
)


def append_days(spark, store: BarStore, start: str, days: int) -> None:
    """Simulate daily incremental appends by writing one file per day in a single job."""
    new_bars = bars_table(spark, daily(start, range(days))).selectExpr(
        "*",
        "bigint(close) AS delivery_id",
        "bigint(NULL) AS version",
        "trunc(ts, 'year') AS period",
    )
    output_df = new_bars if store.by_period else new_bars.drop("period")
    writer = output_df.write.option("maxRecordsPerFile", 1)
    writer.parquet(store.bars_path, "append", store.folder_levels)
    store.remeasure()


@pytest.mark.parametrize("by_period", [False, True])
def test_compaction_merges_small_files_and_preserves_data(spark, tmp_path, by_period):
    store = BarStore(spark, str(tmp_path), by_period=by_period)
    existing_bars = daily("2019-12-31", [None, 1]) * 2 + daily(
        "2020-01-01", [5], ticker="004"
    )
    store.import_bars(bars_table(spark, existing_bars))
    append_days(spark, store, "2020-01-02", 29)
    merge_increments(store, batches_table(spark, daily("2020-02-01", [7], batch_id=40)))
    files_before = list_bar_files(store)
    bars = store.bars_with_origin().drop("version").toArrow()
    catalog = store.series_digests().toArrow()

    assert not any(rows(compact(store, small_bytes=100), "compacted"))
    report = compact(store)
    assert rows(report, "ticker", "files_before", "files", "compacted") == [
        ("004", 1, 1, False),
        ("AA", 31 + by_period, 1 + by_period, True),
    ]
    assert sum(rows(report, "bytes")) == sum(
        file.stat().st_size for file in list_bar_files(store)
    )
    assert find_rewritten_partitions(store, files_before) == {
        "ticker=AA" + "/period=2020-01-01" * by_period
    }
    assert_same_rows(store.bars_with_origin().drop("version"), bars)
    assert_same_rows(store.series_digests(), catalog)

    files_after = list_bar_files(store)
    compact(store)
    assert list_bar_files(store) == files_after


def test_superseded_copies_are_safe_to_delete_after_failed_compaction(
    spark, store, monkeypatch
):
    def delete_series_and_fail(bars, path, *args):
        shutil.rmtree(*Path(path).rglob("ticker=AA"))
        die()

    def remove_superseded() -> set[str]:
        copies = superseded_copies(store).collect()
        for copy in copies:
            shutil.rmtree(copy.path.removeprefix("file:"))
        return {copy.table for copy in copies}

    assert compact(store).isEmpty() and not remove_superseded()
    barloom.file_batches(
        store, batches_table(spark, daily("2020-01-01", [9], batch_id=1))
    )
    append_days(spark, store, "2020-01-02", 2)
    for ratio in (2.0, 3.0):
        splits = spark.createDataFrame(
            [("AA", day("2020-01-01"), ratio, "stock")], SPLIT_SCHEMA
        )
        store.import_side_table("splits", splits)
    with (
        monkeypatch.context() as patch,
        pytest.raises(OSError, match="lost the cluster"),
    ):
        patch.setattr(bar_store, "write_partitions", delete_series_and_fail)
        compact(store)
    with pytest.raises(RuntimeError, match="running or has failed"):
        sync_replica(store, BarStore(spark, f"{store.root}-replica"))

    assert remove_superseded() == {"catalog", "splits"}
    barloom.recover(store)
    assert remove_superseded() == {"catalog", "bars"}
    assert rows(store.bars(), "close") == [0, 1, 9] and rows(
        store.splits(), "ratio"
    ) == [3]
    assert rows(logs.series_verdicts(store), "status") == ["new"]
    assert_metadata_matches_bars(store)


@pytest.mark.parametrize("by_period", [False, True])
def test_replica_sync_applies_updates_and_deletes_and_preserves_other_files(
    spark, store, tmp_path, by_period
):
    def make_bars(closes: dict[int, float], ticker: str = "AA") -> list[dict]:
        return [
            bar(f"2024-0{m}-02 10:00", close, ticker=ticker)
            for m, close in closes.items()
        ]

    replica = BarStore(spark, str(tmp_path / "replica"), by_period=by_period)
    unchanged = make_bars({1: 1}, "SAME")
    replica.import_bars(
        bars_table(
            spark, make_bars({1: 1, 2: 2, 3: 3}) + make_bars({1: 1}, "GONE") + unchanged
        )
    )
    with pytest.raises(FileNotFoundError):
        sync_replica(store, replica)
    store.import_bars(bars_table(spark, make_bars({1: 1, 2: 9, 4: 4}) + unchanged))
    files_before = list_bar_files(replica)

    assert not any(
        "/bars/" in file for file in barloom.changed_months(store, replica).inputFiles()
    )
    synced = sync_replica(store, replica)
    assert rows(synced, "ticker", "month", "status", "rows_before", "rows") == [
        ("AA", day("2024-02-01"), "changed", 1, 1),
        ("AA", day("2024-03-01"), "dropped", 1, 0),
        ("AA", day("2024-04-01"), "added", 0, 1),
        ("GONE", day("2024-01-01"), "dropped", 1, 0),
    ]
    assert len(files_before & list_bar_files(replica)) == 1 + by_period
    assert_same_rows(replica.bars(), store.bars())
    assert_metadata_matches_bars(replica)
    files_after = list_bar_files(replica)
    assert (
        sync_replica(store, replica).isEmpty()
        and list_bar_files(replica) == files_after
    )


def test_sync_store_replica(spark, data_dir):
    def group_by_month(bars: list[dict]) -> dict[tuple, list[dict]]:
        grouped = defaultdict(list)
        for row in bars:
            month = row["ts"].astimezone(NEW_YORK).date().replace(day=1)
            grouped[*(row[column] for column in SERIES_KEYS), month].append(row)
        return grouped

    existing_bars = read_table_rows(data_dir, "bars")
    batches = defaultdict(list)
    for row in read_table_rows(data_dir, "arriving_bars"):
        batches[row["batch_id"]].append(row)
    raw_bars_by_key, adjusted = {}, NaiveStore()
    for batch_id, batch in [(None, existing_bars), *sorted(batches.items())]:
        upserts = defaultdict(list)
        for row in batch:
            if row["adjustment"] in RAW_ADJUSTMENTS:
                upserts[*(row[column] for column in SERIES_KEYS), row["ts"]].append(row)
        raw_bars_by_key |= upserts
        adjusted.file_bars(
            batch_id, [b for b in batch if b["adjustment"] not in RAW_ADJUSTMENTS]
        )

    merged = [row for group in raw_bars_by_key.values() for row in group]
    old = group_by_month(existing_bars)
    new = group_by_month(merged + adjusted.bars())
    expected = []
    for key in old.keys() | new.keys():
        before, after = (
            Counter(tuple(map(b.get, BAR_COLUMNS)) for b in s[key]) for s in (old, new)
        )
        closes = [(b["ts"], b["close"]) for b in new[key] if b["close"] is not None]
        volumes = [b["volume"] for b in new[key] if b["volume"] is not None]
        change_type = "changed" if before and after else "added" if after else "dropped"
        expected.append(
            dict(zip(MONTH_KEY, key))
            | {"status": "same" if before == after else change_type}
            | {"rows_before": len(old[key]), "rows": len(new[key])}
            | {"close": max(closes)[1] if closes else None}
            | {"volume": sum(volumes) if volumes else None}
        )
    assert_same_rows(sync_store_replica(spark, data_dir), expected)
