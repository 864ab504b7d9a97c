"""Tests that streaming matches batch results under any row order, batching, restart or crash."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barloom import landed_zips
from barloom.ingest import logs
from barloom.model import BATCH_SCHEMA
from barloom.sources import files
from barloom.streaming import landing, live_table, summaries
from barloom.streaming.live_table import LiveTable
from tests.builders import bar, batches_table, daily, ny, payload, rows, build_zip


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends bars to the source and restarts a live table to catch up."""

    def append_and_process(summary, bars):
        landing_dir = str(tmp_path / "landing")
        if bars:
            batches_table(spark, bars).coalesce(1).write.parquet(
                landing_dir, mode="append"
            )
        stream = spark.readStream.schema(BATCH_SCHEMA).parquet(landing_dir)
        return LiveTable(stream, summary, str(tmp_path / "live")).catch_up()

    return append_and_process


def test_late_bar_merges_two_runs(feed):
    summary = summaries.activity_runs()
    initial_df = feed(
        summary,
        [bar("2024-01-02 23:30"), bar("2024-01-03 00:00"), bar("2024-01-03 00:30:01")],
    )
    assert rows(initial_df, "rows") == [1, 2]
    merged_df = feed(summary, [bar("2024-01-03 00:15", volume=None)])
    assert rows(merged_df, "run_start", "run_end", "rows", "volume") == [
        (ny("2024-01-02 23:30"), ny("2024-01-03 00:30:01"), 4, 300)
    ]


def test_multi_hour_run_merges_with_preceding_run(feed):
    summary = summaries.activity_runs()
    feed(summary, [bar("2001-01-02 10:00"), bar("2024-01-02 09:50")])
    long_run = [
        bar(f"2024-01-02 {hour}:{minute}")
        for hour in range(10, 15)
        for minute in (10, 40)
    ]
    expected = [(ny("2001-01-02 10:00"), 1), (ny("2024-01-02 09:50"), 11)]
    assert rows(feed(summary, long_run), "run_start", "rows") == expected
    assert (
        rows(feed(summary, daily("2024-01-02", [1])), "run_start", "rows") == expected
    )


def test_late_bar_updates_its_bucket(feed):
    summary = summaries.five_minute_bars()
    feed(summary, [bar("2001-01-02 10:02", 2), bar("2024-01-02 10:00", 9)])
    updated_df = feed(
        summary, [bar("2001-01-02 10:01", 1), bar("2001-01-02 10:04", None)]
    )
    assert rows(updated_df, "open", "close", "source_bars") == [(1, 2, 3), (9, 9, 1)]


@pytest.mark.parametrize(
    "name", ["latest_versions", "activity_runs", "five_minute_bars"]
)
def test_micro_batch_write_amplification_is_bounded(feed, tmp_path, name):
    summary = getattr(summaries, name)()
    tickers = [f"T{i}" for i in range(40)]
    rng = np.random.default_rng(0)
    history = [
        bar(
            ny("2020-01-01") + timedelta(minutes=int(minute)),
            ticker=ticker,
            volume=int(minute),
        )
        for ticker in tickers
        for minute in rng.integers(2_000_000, size=600)
    ]
    batches = [
        daily("2024-01-02", [1], ticker="T0"),
        [bar("2020-01-02 10:00", ticker="T0")],
        *(
            [bar(f"2024-01-02 10:0{minute}", ticker=ticker) for ticker in tickers]
            for minute in range(2)
        ),
    ]
    initial_files = previous_files = set(feed(summary, history).inputFiles())
    for count, batch in enumerate(batches, start=1):
        current_files = set(feed(summary, batch).inputFiles())
        rows_written = sum(
            pq.read_metadata(urlparse(file).path).num_rows
            for file in current_files - previous_files
        )
        assert initial_files < current_files and rows_written <= sum(
            map(len, batches[:count])
        )
        previous_files = current_files
    assert len({Path(file).parent for file in previous_files}) == 2


def test_compaction_merges_segments_and_deletes_only_those_from_current_run(
    spark, feed, tmp_path
):
    catalog = summaries.catalog()
    feed(catalog, [bar("2024-01-02 10:00")])
    batches_table(spark, [bar("2024-01-02 10:01", 5)]).write.parquet(
        str(tmp_path / "landing"), "append"
    )
    stream = spark.readStream.schema(BATCH_SCHEMA).parquet(str(tmp_path / "landing"))
    table = LiveTable(stream, catalog, str(tmp_path / "live"))
    table.catch_up()
    table.compact()
    assert rows(table.read(), "rows", "last_close") == [(2, 5)]
    assert sorted(path.name[:3] for path in (tmp_path / "live/segments").iterdir()) == [
        "0-0",
        "0-1",
    ]


@pytest.mark.parametrize(
    "step", [(live_table, "write_parquet"), (files, "create_marker")]
)
@pytest.mark.parametrize("earlier_batches", [0, 1])
def test_crash_after_write_does_not_duplicate_rows(
    feed, monkeypatch, earlier_batches, step
):
    catalog = summaries.catalog()
    original_write = getattr(*step)
    for _ in range(earlier_batches):
        feed(catalog, [bar("2024-01-02 10:00")])

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(*step, write_then_fail)
        feed(catalog, [bar("2024-01-02 10:01", 5)])
    assert rows(feed(catalog, []), "rows", "last_close") == [(earlier_batches + 1, 5)]


def test_archives_are_ingested_exactly_once_after_crash(
    spark, store, tmp_path, monkeypatch
):
    partition_path = (
        "kind=bars/asset_type=fx/adjustment=UNADJUSTED/timeframe=1day/period=full"
    )
    landing_dir = tmp_path / "landing" / partition_path
    landing_dir.mkdir(parents=True)
    original_ingest = landing.file_archives

    def run_ingest():
        stream = landed_zips(spark.readStream, str(tmp_path / "landing"))
        landing.start_archive_ingest(
            store, stream, availableNow=True
        ).awaitTermination()

    def ingest_then_fail(*args):
        original_ingest(*args)
        raise OSError("lost the cluster")

    (landing_dir / "1.zip").write_bytes(
        build_zip({"EURUSD_1.txt": payload("2020-01-01", 2)})
    )
    (landing_dir / "2.zip").write_bytes(
        build_zip({"EURUSD_1.txt": payload("2020-01-01", 3)})
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(landing, "file_archives", ingest_then_fail)
        run_ingest()

    # Simulate an error response saved in place of a zip archive.
    (landing_dir / "3.zip").write_bytes(b"Too many requests")
    (landing_dir / "10.zip").write_bytes(
        build_zip({"EURUSD_1.txt": payload("2020-01-01", 4)})
    )
    run_ingest()
    assert rows(logs.archive_outcomes(store), "archive_id", "outcome") == [
        (1, "filed"),
        (2, "filed"),
        (3, "unreadable"),
        (10, "filed"),
    ]
    assert rows(store.catalog(), "rows", "delivery_id") == [(4, 10)]
    assert store.bars().count() == 4
    assert not list(Path(store.root).glob("_staging*"))
