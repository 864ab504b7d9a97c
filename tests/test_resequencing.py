"""Tests that archives arriving out of order are ingested in their planned order."""

import os
import time
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from barloom.streaming import resequencing
from barloom.streaming.resequencing import Resequencer, read_planned_zips
from tests.builders import archive, payload, rows
from tests.compare import assert_same_rows
from tests.naive import NaiveStore
from tests.stores import die

REQUEST = "kind=bars/asset_type=stock/adjustment=UNADJUSTED/timeframe=1day/period=full"
PLAN = {
    1: archive(2**62 + 1, {"AA_1.txt": payload("2020-01-01", 2)}),
    2: archive(20, b"no zip"),
    3: archive(30, {"AA_1.txt": payload("2020-01-05", 9)}),
    4: archive(40, {"AA_1.txt": payload("2020-01-01", 3)}),
    5: archive(5, {"AA_1.txt": payload("2020-01-01", 5)}),
}


@pytest.fixture
def land(tmp_path):
    mtimes = count(int(time.time()))

    def write_archive(position: int, archive_row: dict, plan: str = "nightly") -> None:
        folder = tmp_path / f"landing/plan={plan}/position={position}/{REQUEST}"
        folder.mkdir(parents=True, exist_ok=True)
        (download_path := tmp_path / "download").write_bytes(archive_row["content"])
        os.utime(download_path, (0, next(mtimes)))
        download_path.rename(folder / f"{archive_row['archive_id']}.zip")

    return write_archive


def test_early_archives_stay_buffered_across_restarts_and_crash(
    spark, store, tmp_path, land, monkeypatch
):
    def process_available() -> Resequencer:
        stream = read_planned_zips(spark.readStream, str(tmp_path / "landing"))
        Resequencer(store).start(stream, availableNow=True).awaitTermination()
        return Resequencer(store)

    def ingest_and_fail(
        *args, original_file_archives=resequencing.file_archives, **kwargs
    ):
        original_file_archives(*args, **kwargs)
        die()

    for position in (5, 3):
        land(position, PLAN[position])
    assert rows(process_available().waiting(), "position", "waits_for") == [
        (3, 1),
        (5, 1),
    ]
    assert store.catalog().isEmpty()

    weekly_archive = archive(77, {"AB_1.txt": payload("2020-01-01", 1)})
    land(2, PLAN[2]), land(1, PLAN[1]), land(1, weekly_archive, plan="weekly")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(resequencing, "file_archives", ingest_and_fail)
        process_available()
    assert rows(Resequencer(store).waiting(), "position", "waits_for") == [(5, 4)]

    land(4, PLAN[4])
    resequencer = process_available()
    first_id = PLAN[1]["archive_id"]
    releases = resequencer.releases()
    assert rows(
        releases, "plan", "position", "released_by", "waited", "outcome", "rows"
    ) == [
        ("nightly", 1, first_id, False, "filed", 2),
        ("nightly", 2, first_id, True, "unreadable", None),
        ("nightly", 3, first_id, True, "conflict", None),
        ("nightly", 4, 40, False, "filed", 3),
        ("nightly", 5, 40, True, "filed", 5),
        ("weekly", 1, 77, False, "filed", 1),
    ]
    reference_store = NaiveStore()
    for archive_row in (*PLAN.values(), weekly_archive):
        reference_store.file_archive(archive_row)
    assert_same_rows(
        store.catalog().withColumnRenamed("delivery_id", "archive_id"),
        reference_store.catalog(),
    )
    assert resequencer.waiting().isEmpty()


def test_timeout_releases_buffered_archive_and_late_archive_is_still_ingested(
    spark, store, tmp_path, land
):
    def wait_for_version(version: int) -> None:
        deadline = time.monotonic() + 120
        while store.catalog_table.current_version() < version:
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline

    land(2, PLAN[4])
    stream = read_planned_zips(spark.readStream, str(tmp_path / "landing"))
    query = Resequencer(store).start(stream, patience=timedelta(seconds=1))
    try:
        wait_for_version(1)
        land(1, PLAN[5])
        wait_for_version(2)
    finally:
        query.stop()
    assert rows(
        Resequencer(store).releases(), "position", "released_by", "waited", "outcome"
    ) == [
        (1, 5, False, "filed"),
        (2, None, True, "filed"),
    ]
