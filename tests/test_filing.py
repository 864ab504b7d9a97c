"""Tests for archive and batch ingestion. All corrupt inputs are synthetic."""

import random
import shutil
from pathlib import Path

import pytest

import barloom
from barloom import ArchiveRequest, Filed, file_archive, file_archives, file_batches
from barloom.ingest import logs
from barloom.model import SERIES_KEYS, SPAN_COLUMNS, SPLIT_SCHEMA
from barloom.operators.catalog import compute_series_spans
from barloom.store import bar_store
from barloom.store.snapshots import SnapshotTable
from tests.builders import (
    archive,
    archives_table,
    bars_table,
    batches_table,
    daily,
    day,
    ny,
    payload,
    rows,
    build_zip,
)
from tests.compare import assert_same_rows
from tests.naive import NaiveStore
from tests.stores import assert_metadata_matches_bars, list_bar_files, die

REQUEST = ArchiveRequest("stock", "1day", "adj_split", ticker_range="A")


@pytest.fixture
def file_zip(store, tmp_path):
    def ingest(
        content: dict | bytes, request: ArchiveRequest = REQUEST, **options
    ) -> Filed:
        path = tmp_path / "landed.zip"
        path.write_bytes(build_zip(content) if isinstance(content, dict) else content)
        try:
            return file_archive(store, str(path), request, **options)
        finally:
            assert path.exists()
            assert not list(Path(store.root).glob("_staging*"))

    return ingest


def drop_a_folder_and_die(bars, path, *arguments):
    [partition_dir] = Path(path).rglob("ticker=AA")
    shutil.rmtree(partition_dir)
    die()


def test_archive_ingestion_is_idempotent_and_extends_history(store, file_zip):
    members = {
        "AA_1.txt": payload("2020-01-01", 2),
        "AA_2.txt": payload("2020-01-03", 1),
        "AB_1.txt": "",
    }
    result = file_zip(members)
    assert (result.tickers, result.rows) == (2, 3)
    assert rows(store.catalog(), "delivery_id") == [result.archive_id]
    file_zip(members)
    assert store.bars().count() == 3

    file_zip(
        {
            "AA_1.txt": payload("2020-01-01", 8),
            "AA-DELISTED_1.txt": payload("2010-06-01", 3),
        }
    )
    assert rows(store.catalog(), "ticker", *SPAN_COLUMNS) == [
        ("AA", ny("2020-01-01 16:00"), ny("2020-01-08 16:00"), 8),
        ("AA-DELISTED", ny("2010-06-01 16:00"), ny("2010-06-03 16:00"), 3),
    ]
    assert_metadata_matches_bars(store)


def test_single_conflict_rejects_entire_archive_unless_overridden(store, file_zip):
    file_zip({"AA_1.txt": payload("2020-01-01", 8)})
    files_before = list_bar_files(store)
    conflicting = {
        "AA_1.txt": payload("2020-01-03", 20),
        "AB_1.txt": payload("2020-01-01", 1),
    }
    with pytest.raises(
        barloom.ConflictingBarsError,
        match="AA is held from 2020-01-01.*arrives from 2020-01-03",
    ):
        file_zip(conflicting)
    assert list_bar_files(store) == files_before
    assert rows(store.catalog(), "ticker", "rows") == [("AA", 8)]
    assert rows(logs.conflicts(store), "ticker", "status", "held_rows", "rows") == [
        ("AA", "conflict_start", 8, 20)
    ]

    file_zip(conflicting, on_conflict="replace")
    assert rows(store.catalog(), "ticker", "rows") == [("AA", 20), ("AB", 1)]
    assert_metadata_matches_bars(store)


def test_conflict_error_includes_all_conflicts(store, file_zip):
    tickers = [f"A{letter}" for letter in "ABCDEFG"]
    file_zip({f"{ticker}_1.txt": payload("2020-01-01", 3) for ticker in tickers})
    with pytest.raises(barloom.ConflictingBarsError, match="in 7 series") as exc_info:
        file_zip({f"{ticker}_1.txt": payload("2020-01-01", 2) for ticker in tickers})
    error = exc_info.value
    assert (
        error.count == 7
        and rows(logs.conflicts(store), "delivery_id") == [error.archive_id] * 7
    )
    assert rows(error.conflicts, "ticker", "held_rows", "rows") == [
        (ticker, 3, 2) for ticker in tickers
    ]


def test_rejected_archives_raise_and_write_no_bars(store, file_zip):
    malformed = (
        payload("2020-01-01", 1) + "2020-01-02 12020-01-09 16:00:00,7,9,.25,8.5,340\n"
    )
    with pytest.raises(barloom.DamagedPayloadError, match="AA_1.txt line 2: stamp"):
        file_zip({"AA_1.txt": malformed, "AB_1.txt": payload("2020-01-01", 1)})
    with pytest.raises(barloom.UnreadableArchiveError):
        file_zip(b"Invalid request")
    with pytest.raises(barloom.NotOfferedError, match="restated_increment"):
        file_zip({}, ArchiveRequest("stock", "1day", "adj_split", period="week"))
    assert store.bars().count() == store.catalog().count() == 0


def test_extracted_archive_extends_series_ingested_from_zip(
    spark, store, file_zip, tmp_path
):
    file_zip({"AA_1.txt": payload("2020-01-01", 2)})
    folder = tmp_path / "unpacked"
    folder.mkdir()
    (folder / "AA_1.txt").write_text(payload("2020-01-01", 5))
    outcomes = barloom.file_unzipped(
        store, barloom.read_payload_folder(spark, folder, REQUEST)
    )
    assert rows(outcomes, "outcome", "tickers", "rows") == [("filed", 1, 5)]
    assert rows(logs.series_verdicts(store), "status") == ["extended", "new"]
    assert_metadata_matches_bars(store)


def test_all_archive_outcomes_in_single_run(spark, store):
    archives = [
        archive(1, {"AA_1.txt": payload("2020-01-01", 5)}),
        archive(2, {"AA_1.txt": payload("2020-01-01", 4)}),
        archive(3, {"AA_1.txt": payload("2020-01-01", 1) + payload("2020-01-05", 1)}),
        archive(4, {"AA_1.txt": "\n \n"}),
        archive(5, {"notes.md": "nothing here"}),
        archive(6, {"AB.txt": ""}),
        archive(
            7, {"AB_1.txt": payload("2020-01-01", 1), "AC_1.txt": "2020-01-01,1,1,1,1"}
        ),
        archive(8, b"PK"),
        archive(9, b"PK", adjustment="adj_split", period="week"),
        archive(10, {}),
    ]
    reference = NaiveStore()
    expected = reference.file_archives(archives)
    assert len({row["outcome"] for row in expected}) == 5
    assert_same_rows(
        file_archives(store, archives_table(spark, archives)).drop("position"), expected
    )
    assert_same_rows(logs.archive_outcomes(store), expected)
    assert_same_rows(store.bars(), reference.bars())
    assert rows(logs.damaged_lines(store), "delivery_id", "member", "reason") == [
        (7, "AC_1.txt", "field_count")
    ]


def test_chained_conflicts_are_resolved_in_batch_order(spark, store):
    # Each batch conflicts with the previous one, so it is accepted only if that one was rejected.
    chained_bars = [
        bar
        for batch_id in range(1, 10)
        for ticker, start in (
            (f"T{batch_id}", "2020-01-01"),
            (f"T{batch_id + 1}", "2020-02-01"),
        )
        for bar in daily(start, [1], ticker=ticker, batch_id=batch_id)
    ]
    results = file_batches(store, batches_table(spark, chained_bars))
    assert set(rows(results.filter("accepted"), "delivery_id")) == {1, 3, 5, 7, 9}


@pytest.mark.parametrize("seed", range(3))
def test_random_batches_match_sequential_ingestion(spark, store, seed):
    rng = random.Random(seed)
    existing_bars = [
        bar
        for ticker in "ABC"
        for bar in daily("2020-01-01", [1] * 3, ticker=ticker, batch_id=None)
    ]
    reference = NaiveStore(existing_bars)
    incoming_bars = []
    for batch_id in range(40):
        batch = []
        for ticker in rng.sample("ABCDEFGH", rng.randint(1, 3)):
            start = rng.choices(["2020-01-01", "2020-01-02"], [6, 1])[0]
            batch += daily(
                start,
                [batch_id] * rng.randint(1, 4 + batch_id // 4),
                ticker=ticker,
                batch_id=batch_id,
            )
        reference.file_bars(batch_id, batch)
        incoming_bars += batch

    store.import_bars(bars_table(spark, existing_bars))
    file_batches(store, batches_table(spark, incoming_bars))
    stored = (
        store.bars_with_origin()
        .drop("version")
        .withColumnRenamed("delivery_id", "batch_id")
    )
    assert_same_rows(stored, reference.bars())
    assert dict(rows(logs.count_accepted_deliveries(store), "ticker", "filings")) == {
        key[3]: n for key, n in reference.filings.items()
    }
    assert_metadata_matches_bars(store)


def test_unaffected_series_are_not_rewritten(spark, store):
    store.import_bars(
        bars_table(
            spark,
            daily("2020-01-01", [1], ticker="AA")
            + daily("2020-01-01", [1], ticker="BB"),
        )
    )
    files_before = list_bar_files(store)
    file_batches(
        store,
        batches_table(spark, daily("2020-01-01", [1, 2], ticker="AA", batch_id=1)),
    )
    assert [file.parent.name for file in files_before & list_bar_files(store)] == [
        "ticker=BB"
    ]


def test_merge_upserts_by_timestamp_and_rejects_adjusted_series(spark, store):
    adjusted_bars = daily("2020-01-01", [1], adjustment="adj_split")
    store.import_bars(bars_table(spark, daily("2020-01-01", [1, 1, 1]) + adjusted_bars))
    increments = [
        *daily("2020-01-02", [2, 2], batch_id=1),
        *daily("2020-01-03", [None, 3], batch_id=2) * 2,
        *daily("2020-01-02", [9], adjustment="adj_split", batch_id=3),
    ]
    for _ in range(2):
        barloom.merge_increments(store, batches_table(spark, increments))
        merged = rows(store.bars(adjustment="UNADJUSTED"), "ts", "close")
        assert [close for _, close in merged] == [1, 2, None, None, 3, 3]
    assert_same_rows(store.bars(adjustment="adj_split"), adjusted_bars)
    assert set(rows(logs.refused_increments(store), "batch_id")) == {3}
    assert_metadata_matches_bars(store)


@pytest.mark.filterwarnings("ignore::barloom.UnfinishedCommitWarning")
@pytest.mark.parametrize("remedy", ["run again", "recover"])
def test_commit_failure_before_catalog_publish_is_recoverable(
    spark, store, monkeypatch, remedy
):
    store.import_bars(bars_table(spark, daily("2020-01-01", [1])))
    batch = batches_table(spark, daily("2020-01-01", [1, 2], batch_id=1))

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(SnapshotTable, "publish", die)
        file_batches(store, batch)
    assert rows(store.catalog(), "rows") == [1]

    if remedy == "recover":
        assert rows(barloom.recover(store), "rows_found", "rows", "repaired") == [
            (2, 2, True)
        ]
    else:
        file_batches(store, batch)
    assert rows(store.catalog(), "rows") == [2]
    assert_metadata_matches_bars(store)


def test_recovery_keeps_latest_complete_version(spark, store):
    existing_bars = [
        bar
        for ticker in ("DOUBLED", "CUT", "FINE")
        for bar in daily("2020-01-01", [1, 1], ticker=ticker)
    ]
    store.import_bars(bars_table(spark, existing_bars))
    uncommitted_bars = [
        *daily("2020-01-01", [2, 2, 2], ticker="DOUBLED") * 2,
        *daily("2020-01-01", [2], ticker="CUT"),
        *daily("2020-01-01", [2], ticker="NEW"),
    ]
    version = store.catalog_table.reserve_version()
    uncommitted_df = bars_table(spark, uncommitted_bars).selectExpr(
        "*", "1L AS delivery_id", f"{version}L AS version"
    )
    uncommitted_df.write.parquet(
        store.bars_path, mode="append", partitionBy=SERIES_KEYS
    )

    assert rows(barloom.catalog_faults(store), "ticker", "fault") == [
        ("CUT", "span_differs"),
        ("DOUBLED", "span_differs"),
        ("NEW", "not_in_catalog"),
    ]
    assert rows(barloom.recover(store), "ticker", "rows_found", "rows", "repaired") == [
        ("CUT", 3, 2, False),
        ("DOUBLED", 8, 6, True),
        ("FINE", 2, 2, False),
        ("NEW", 1, 1, True),
    ]
    assert_metadata_matches_bars(store)
    files_after = list_bar_files(store)
    assert not any(rows(barloom.recover(store), "repaired"))
    assert list_bar_files(store) == files_after
    assert barloom.catalog_faults(store).isEmpty()


def test_orphaned_catalog_entry_is_reported_and_removed(spark, store):
    spans = compute_series_spans(bars_table(spark, daily("2020-01-01", [1])))
    store.catalog_table.replace(spans)
    assert rows(barloom.catalog_faults(store), "ticker", "fault") == [
        ("AA", "bars_missing")
    ]
    assert rows(barloom.recover(store), "ticker", "rows", "repaired") == [
        ("AA", 0, False)
    ]
    assert store.catalog().isEmpty()


@pytest.mark.parametrize("delivery", ["archive", "increment"])
def test_commit_failure_after_partition_delete_loses_no_series(
    spark, store, monkeypatch, delivery
):
    existing = [
        b
        for name in ("AA", "AB", "AC")
        for b in daily("2020-01-01", [1, 1], ticker=name)
    ]
    store.import_bars(bars_table(spark, existing))

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(bar_store, "write_partitions", drop_a_folder_and_die)
        if delivery == "archive":
            valid = {f"{name}_1.txt": payload("2020-01-01", 3) for name in ("AA", "AB")}
            rejected = {"AA_1.txt": payload("2020-01-02", 9)}
            file_archives(
                store, archives_table(spark, [archive(1, valid), archive(2, rejected)])
            )
        else:
            bars = [
                b
                for name in ("AA", "AB")
                for b in daily("2020-01-02", [2, 2], ticker=name, batch_id=1)
            ]
            barloom.merge_increments(store, batches_table(spark, bars))
    assert rows(barloom.recover(store), "ticker", "rows_found", "rows", "repaired") == [
        ("AA", 0, 3, True),
        ("AB", 2, 3, True),
        ("AC", 2, 2, False),
    ]
    assert_metadata_matches_bars(store)


def test_merge_retry_after_crash_preserves_history(spark, store, monkeypatch):
    store.import_bars(bars_table(spark, daily("2020-01-01", [1, 2])))
    increment = batches_table(spark, daily("2020-01-02", [3, 4], batch_id=1))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(bar_store, "write_partitions", drop_a_folder_and_die)
        barloom.merge_increments(store, increment)
    barloom.merge_increments(store, increment)
    assert rows(store.bars(), "close") == [1, 3, 4] and not store.failed_commits()
    assert_metadata_matches_bars(store)


def test_new_day_is_appended_exactly_once_despite_crash(spark, store, monkeypatch):
    store.import_bars(bars_table(spark, daily("2020-01-01", [1, 2])))
    files_before = list_bar_files(store)
    new_day = daily("2020-01-03", [3], batch_id=1) + daily(
        "2020-01-03", [9], ticker="AB", batch_id=1
    )
    barloom.merge_increments(store, batches_table(spark, new_day))
    assert_metadata_matches_bars(store)
    assert rows(barloom.recover(store), "ticker", "rows", "repaired") == [
        ("AA", 3, False),
        ("AB", 1, False),
    ]
    assert files_before < list_bar_files(store)

    next_day = batches_table(spark, daily("2020-01-04", [4], batch_id=2))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(SnapshotTable, "publish", die)
        barloom.merge_increments(store, next_day)
    barloom.merge_increments(store, next_day)
    assert rows(store.bars(), "close") == [1, 2, 3, 4, 9]
    assert_metadata_matches_bars(store)


def test_refresh_adjusted_detects_corrections_with_same_span_and_delivery(
    spark, store, tmp_path
):
    adjusted = barloom.BarStore(spark, str(tmp_path / "adjusted"))
    for close in (8, 9):
        store.import_bars(bars_table(spark, daily("2020-01-01", [close], ticker="A")))
        barloom.refresh_adjusted(store, adjusted)
        assert rows(adjusted.bars(), "ticker", "close") == [("A", close)]
    for close in (10, 11):
        batch = daily("2020-01-01", [close], ticker="A", batch_id=1)
        file_batches(store, batches_table(spark, batch))
        barloom.refresh_adjusted(store, adjusted)
        assert rows(adjusted.bars(), "ticker", "close") == [("A", close)]


def test_refresh_adjusted_recomputes_only_changed_series(spark, store, tmp_path):
    def import_splits(*tickers):
        splits = [(ticker, day("2020-01-02"), 2.0, "stock") for ticker in tickers]
        store.import_side_table("splits", spark.createDataFrame(splits, SPLIT_SCHEMA))

    names = ("bars", "events", "untouched")
    store.import_bars(
        bars_table(
            spark, [b for name in names for b in daily("2020-01-01", [8], ticker=name)]
        )
    )
    import_splits("events", "untouched")
    adjusted = barloom.BarStore(spark, str(tmp_path / "adjusted"))
    assert barloom.refresh_adjusted(store, adjusted).count() == 3
    files_before = list_bar_files(adjusted)

    file_batches(
        store, batches_table(spark, daily("2020-01-01", [6], ticker="bars", batch_id=1))
    )
    import_splits("untouched", "events", "events", "bars")
    assert rows(barloom.refresh_adjusted(store, adjusted), "ticker", "cause") == [
        (n, n) for n in names[:2]
    ]
    assert rows(adjusted.bars(adjustment="adj_splitdiv"), "ticker", "close") == list(
        zip(names, (3, 2, 4))
    )
    assert [f.parent.name for f in files_before & list_bar_files(adjusted)] == [
        "ticker=untouched"
    ]
    assert_metadata_matches_bars(adjusted)
    assert barloom.refresh_adjusted(store, adjusted).isEmpty()
