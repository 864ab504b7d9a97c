"""Tests for per-partition read and write overhead."""

import stat
from contextlib import contextmanager

import pytest

from barloom.plans.parquet import write_parquet
from barloom.plans.session import session_settings
from barloom.store.partitions import read_partitions, write_partitions
from tests.builders import rows

PROCESS_START = "jdk.ProcessStart"


@contextmanager
def jvm_events(spark, folder, name):
    """Record JVM events of type ``name``, populating the yielded list when the block exits."""
    jvm, events = spark._jvm, []
    recording = jvm.jdk.jfr.Recording()
    recording.enable(name)
    recording.start()
    try:
        yield events
        path = jvm.java.io.File(str(folder / "events.jfr")).toPath()
        recording.dump(path)
        events.extend(jvm.jdk.jfr.consumer.RecordingFile.readAllEvents(path))
    finally:
        recording.close()


def numbers_table(spark, start, end):
    return spark.range(start, end).selectExpr("id", "id % 3 AS folder")


@pytest.mark.parametrize(
    ("mode", "left"), [("append", [0, 1, 2, 3]), ("overwrite", [1, 2, 3])]
)
def test_partitioned_write_spawns_no_subprocesses(spark, tmp_path, mode, left):
    path = str(tmp_path / "table")
    with jvm_events(spark, tmp_path, PROCESS_START) as events:
        write_partitions(
            numbers_table(spark, 0, 3), path, ["folder"], ["id"], "errorifexists"
        )
        write_partitions(numbers_table(spark, 3, 4), path, ["folder"], ["id"], mode)
    assert [
        command for event in events if path in (command := event.getString("command"))
    ] == []
    assert rows(read_partitions(spark, path, "id bigint, folder bigint"), "id") == left


def test_write_applies_hadoop_umask_and_preserves_directory_setgid(spark, tmp_path):
    tmp_path.chmod(0o2770)
    with session_settings(spark, {"fs.permissions.umask-mode": "027"}):
        write_parquet(numbers_table(spark, 0, 1), str(tmp_path / "table"), ["folder"])
    [file] = tmp_path.glob("table/folder=0/*")
    assert [stat.S_IMODE(path.stat().st_mode) for path in (file, file.parent)] == [
        0o640,
        0o2750,
    ]


def test_overwrite_avoids_one_megabyte_allocation_per_partition(spark, tmp_path):
    df = spark.range(60).selectExpr("id", "id AS folder").coalesce(1)
    with jvm_events(spark, tmp_path, "jdk.ObjectAllocationOutsideTLAB") as allocations:
        write_parquet(df, str(tmp_path / "table"), ["folder"], mode="overwrite")
    assert (
        sum(event.getLong("allocationSize") >> 10 == 1024 for event in allocations) < 30
    )


def test_overwrite_failing_in_last_task_leaves_table_unchanged(spark, tmp_path):
    path = str(tmp_path / "table")
    write_parquet(numbers_table(spark, 0, 3), path, ["folder"])
    failing_df = spark.range(10, 40, numPartitions=30).selectExpr(
        "if(id < 39, id, raise_error('disk full')) AS id", "id % 3 AS folder"
    )
    with pytest.raises(Exception, match="disk full"):
        write_parquet(failing_df, path, ["folder"], mode="overwrite")
    assert rows(read_partitions(spark, path, "id bigint, folder bigint"), "id") == [
        0,
        1,
        2,
    ]
