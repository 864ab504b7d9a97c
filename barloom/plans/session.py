"""Temporary config overrides and parallelism helpers for the caller's Spark session."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

ROWS_PER_SORT_SETTING = "spark.barloom.rowsPerSort"
_DEFAULT_ROWS_PER_SORT = 500_000

# Maps each (session, key, value) override to its reference count and the previous value.
_active_overrides: dict[tuple[SparkSession, str, str], tuple[int, str | None]] = {}
_active_overrides_lock = threading.Lock()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings that have no reader or writer option.

    Threads may request the same value concurrently. The original is restored when the last exits.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_setting(spark, key, value))
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle.

    Waits for all actions to finish, then raises the first error, if any.
    """
    first_action, *other_actions = actions
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        first_action()
    for future in futures:
        future.result()


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all cores for a stage that is expensive relative to its input size.

    Spark would otherwise coalesce such a small shuffle into a few partitions.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(spark.sparkContext.defaultParallelism, shuffle_partitions)
    return df.repartition(num_partitions, xxhash64(*columns))


def compute_sort_partition_count(df: DataFrame) -> int:
    """Return a partition count that uses all cores and respects ``spark.barloom.rowsPerSort``.

    This runs a count, because Spark sizes partitions by compressed bytes, which are only a fraction
    of the in-memory size.
    """
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_SORT_SETTING, str(_DEFAULT_ROWS_PER_SORT))
    )
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_task)
    )


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    override = (spark, key, value)
    with _active_overrides_lock:
        ref_count, previous_value = _active_overrides.get(override) or (
            0,
            spark.conf.get(key, None),
        )
        spark.conf.set(key, value)
        _active_overrides[override] = (ref_count + 1, previous_value)
    try:
        yield
    finally:
        with _active_overrides_lock:
            ref_count, previous_value = _active_overrides.pop(override)
            if ref_count > 1:
                _active_overrides[override] = (ref_count - 1, previous_value)
            elif previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)
