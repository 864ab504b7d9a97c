"""Tests for executor-side file I/O on many small partitions. All corruption is synthetic."""

import shutil
import stat
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import barloom
from barloom import BarStore
from barloom.maintenance.compaction import file_census
from barloom.plans.parquet import write_parquet
from barloom.plans.scratch import written
from barloom.plans.session import session_settings
from barloom.store import _small_files
from barloom.store.partitions import read_partitions, write_partitions
from barloom.store.periods import with_period
from barloom.store.small_files import MANY_FILES_SETTING
from tests.builders import bar, bars_table, batches_table, rows
from tests.compare import assert_same_rows
from tests.stores import assert_metadata_matches_bars, list_bar_files
from tests.test_store import EDGE_CASE_TICKERS

HISTORY = [
    bar(f"2024-0{month}-02 10:0{minute}", close, ticker=ticker)
    for ticker in EDGE_CASE_TICKERS
    for month in (1, 2)
    for minute, close in ((2, 1), (0, None), (1, 3), (1, 3))
]


@pytest.fixture
def crowded(spark, tmp_path):
    store = BarStore(spark, str(tmp_path / "crowded"), by_period=True)
    store.import_bars(bars_table(spark, HISTORY))
    with session_settings(spark, {MANY_FILES_SETTING: "2"}):
        yield store


def get_january_file(store: BarStore, ticker: str) -> Path:
    [file] = Path(store.bars_path).rglob(f"ticker={ticker}/period=2024-01-01/*.parquet")
    return file


def by_arrow(file: Path) -> bool:
    return "arrow" in pq.read_metadata(file).created_by


def test_arrow_writer_matches_spark_partition_layout(spark, tmp_path):
    def list_partition_dirs(root: Path) -> list[Path]:
        return sorted(file.parent.relative_to(root) for file in root.rglob("*.parquet"))

    df = with_period(bars_table(spark, HISTORY))
    partition_columns = ["ticker", "period"]
    arrow_path = tmp_path / "own table"
    spark_path = tmp_path / "plain"
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        write_partitions(
            df, str(arrow_path), partition_columns, ["ts"], "errorifexists"
        )
    write_parquet(df.coalesce(1), str(spark_path), partition_columns)

    assert list_partition_dirs(arrow_path) == list_partition_dirs(spark_path)
    assert_same_rows(read_partitions(spark, str(arrow_path), df.schema).fillna(""), df)
    for file in arrow_path.rglob("*.parquet"):
        timestamps = pq.ParquetFile(file).read()["ts"].to_pylist()
        assert by_arrow(file) and timestamps == sorted(timestamps)
    with pytest.raises(Exception, match="already exists"):
        write_partitions(
            df, str(arrow_path), partition_columns, ["ts"], "errorifexists"
        )


def test_invalid_partition_value_fails_write_and_stores_no_bars(spark, store):
    with pytest.raises(Exception, match="ValueError"):
        store.import_bars(bars_table(spark, [bar("2024-01-02 10:00", ticker="A\0B")]))
    assert store.bars().isEmpty()


def test_task_retries_are_idempotent_and_respect_umask(tmp_path):
    def run_attempt() -> list[pa.RecordBatch]:
        batches = [
            pa.record_batch({"id": [row_id], "key": ["a"]}) for row_id in range(120)
        ]
        return list(_small_files.write_drafts(batches, str(tmp_path), ["key"], 0o027))

    _, retry_output = run_attempt(), run_attempt()
    for _ in range(2):
        list(_small_files.place_drafts(retry_output, str(tmp_path / "table"), 0o027))
    [file] = tmp_path.glob("table/key=a/*")
    assert pq.ParquetFile(file).read()["id"].to_pylist() == list(range(120))
    assert [stat.S_IMODE(path.stat().st_mode) for path in (file, file.parent)] == [
        0o640,
        0o750,
    ]


def test_failed_initial_load_exposes_no_bars_and_reports_staged_files(
    spark, store, monkeypatch
):
    def stage_and_fail(*args):
        written(*args)
        raise OSError("lost the cluster")

    df = bars_table(spark, HISTORY).filter(
        "ticker != 'AA' OR raise_error('disk full') IS NULL"
    )
    with pytest.raises(Exception, match="disk full"):
        store.import_bars(df)
    assert not list_bar_files(store)

    monkeypatch.setattr("barloom.store.small_files.written", stage_and_fail)
    with pytest.raises(OSError, match="lost the cluster"):
        store.import_bars(bars_table(spark, HISTORY))
    assert list_bar_files(store) and store.bars().isEmpty()
    assert rows(barloom.superseded_copies(store), "table") == ["bars"]


def test_full_scan_lists_files_in_tasks_and_has_large_size_estimate(crowded):
    bars = crowded.bars()
    assert bars.inputFiles() == []
    assert (
        int(str(bars._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        > 1 << 40
    )
    assert_same_rows(bars, HISTORY)
    assert len(crowded.bars(ticker="AA").inputFiles()) == 2

    get_january_file(crowded, "AA").unlink()
    with pytest.raises(Exception, match="FileNotFoundError"):
        bars.count()


def test_full_scan_detects_corrupt_truncated_duplicate_and_untracked_files(
    spark, crowded
):
    corrupt, truncated, duplicated = (
        get_january_file(crowded, t) for t in ("AA", "007", "7")
    )
    column = pq.read_metadata(corrupt).row_group(0).column(0)
    content = corrupt.read_bytes()
    offset = column.data_page_offset + column.total_compressed_size - 6
    corrupt.write_bytes(
        content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
    )
    with pytest.raises(Exception, match="CRC checksum"):
        crowded.bars().collect()

    truncated.write_bytes(truncated.read_bytes()[:100])
    shutil.copyfile(duplicated, duplicated.with_name("again.parquet"))
    untracked_df = with_period(
        bars_table(spark, [bar("2024-01-02 10:00", ticker="ZZ")])
    )
    untracked_df.write.parquet(crowded.bars_path, "append", crowded.folder_levels)
    assert rows(barloom.damaged_months(crowded), "ticker", "fault", "rows_found") == [
        ("007", "lost", 0),
        ("7", "altered", 8),
        ("AA", "lost", 0),
        ("ZZ", "stray", 1),
    ]


def test_merge_lists_and_reads_only_affected_partitions(spark, crowded):
    updates = [
        bar("2024-02-02 10:01", 9, ticker=ticker, batch_id=1)
        for ticker in EDGE_CASE_TICKERS
    ]
    updates = batches_table(spark, updates)
    get_january_file(crowded, "AA").write_bytes(b"no parquet")
    barloom.merge_increments(crowded, updates)

    affected_partitions = crowded.folders_of(updates)
    february_bars = crowded.bars_with_origin(
        affected_partitions.union(affected_partitions)
    )
    assert february_bars.inputFiles() == []
    assert rows(february_bars.fillna(0), "ticker", "close") == sorted(
        (ticker, close) for ticker in EDGE_CASE_TICKERS for close in (0, 1, 9)
    )
    assert crowded.bars_with_origin(
        affected_partitions.filter("ticker = 'none'")
    ).isEmpty()


def test_arrow_write_batches_are_sized_by_row_count(spark, store):
    max_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with session_settings(spark, {max_bytes_key: "1"}):
        store.import_bars(bars_table(spark, HISTORY[:4] * 50))
        assert spark.conf.get(max_bytes_key) == "1"
    [file] = list_bar_files(store)
    assert by_arrow(file) and pq.read_metadata(file).num_row_groups == 1


@pytest.mark.parametrize("by_period", [False, True])
def test_commit_uses_spark_writer_only_for_existing_partitions(
    spark, tmp_path, by_period
):
    store = BarStore(spark, str(tmp_path), by_period=by_period)
    store.import_bars(bars_table(spark, HISTORY))
    incoming_bars = [
        bar("2024-01-02 10:00", 7, ticker=ticker) for ticker in ("", "N1", "N2")
    ]
    batch = [row | {"batch_id": 1} for row in incoming_bars]
    files_before = list_bar_files(store)
    with session_settings(spark, {MANY_FILES_SETTING: "2"}):
        barloom.file_batches(store, batches_table(spark, batch), on_conflict="replace")

    arrow_files = [
        file for file in list_bar_files(store) - files_before if by_arrow(file)
    ]
    partition_dirs = sorted(
        file.relative_to(store.bars_path).parts[3] for file in arrow_files
    )
    assert partition_dirs == ["ticker=N1", "ticker=N2"]
    assert_same_rows(
        store.bars(), [row for row in HISTORY if row["ticker"]] + incoming_bars
    )
    assert_metadata_matches_bars(store)


def test_recovery_keeps_latest_of_two_arrow_written_versions(spark, store):
    store.import_bars(bars_table(spark, HISTORY))
    duplicates = bars_table(spark, HISTORY).filter("ticker = 'A/B'")
    duplicates = duplicates.selectExpr(
        "*", f"{store.catalog_table.reserve_version()}L AS version"
    )
    write_partitions(duplicates, store.bars_path, store.folder_levels, ["ts"], "append")
    assert all(map(by_arrow, list_bar_files(store)))

    with session_settings(spark, {MANY_FILES_SETTING: "2"}):
        repaired = barloom.recover(store).filter("repaired")
    assert rows(repaired, "ticker", "rows_found", "rows") == [("A/B", 16, 8)]
    assert_same_rows(store.bars(), HISTORY)


def test_file_stats_from_tasks_match_spark_listing(crowded):
    file = get_january_file(crowded, "AA")
    shutil.copyfile(file, file.with_name("again.parquet"))
    shutil.copyfile(file, file.with_name("_hidden.parquet"))
    task_stats = file_census(crowded)
    with session_settings(crowded.spark, {MANY_FILES_SETTING: "1000"}):
        spark_stats = file_census(crowded)
    assert spark_stats.inputFiles() and not task_stats.inputFiles()
    assert task_stats.dtypes == spark_stats.dtypes
    assert_same_rows(task_stats, spark_stats)
