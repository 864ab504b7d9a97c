"""Compact the small files created by appends, which write one file per series and increment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from barloom.ingest.recovery import recover_if_needed
from barloom.maintenance.guards import require_consistent_partitions
from barloom.model import SERIES_KEYS, SERIES_SCHEMA
from barloom.plans.scratch import materialize
from barloom.sources import files
from barloom.sources.archives import BINARY_FILE_SCHEMA
from barloom.sources.tables import create_empty_table
from barloom.store import small_files
from barloom.store.bar_store import BarStore
from barloom.store.partitions import limit_listing_parallelism
from barloom.store.periods import PERIOD


def file_census(store: BarStore) -> DataFrame:
    """Count the ``files`` and ``bytes`` in each bar partition. Files are listed but not opened."""
    partition_schema = (
        f"{SERIES_SCHEMA}, {PERIOD} date" if store.by_period else SERIES_SCHEMA
    )
    if not files.glob_exists(store.spark, f"{store.bars_path}/asset_type=*"):
        return create_empty_table(
            store.spark, f"{partition_schema}, files bigint, bytes bigint"
        )
    if root := small_files.get_root_if_many_files(store.spark, store.bars_path):
        series_paths = small_files.list_paths_at_depth(
            store.spark, root, len(SERIES_KEYS)
        )
        file_sizes = small_files.list_file_sizes(
            series_paths, root, partition_schema
        ).withColumnRenamed("size", "file_size")
    else:
        reader = store.spark.read.format("binaryFile").schema(
            f"{BINARY_FILE_SCHEMA}, {partition_schema}"
        )
        with limit_listing_parallelism(store.spark):
            file_sizes = reader.load(store.bars_path)
        file_sizes = file_sizes.select(*store.folder_levels, "_metadata.file_size")
    return (
        file_sizes.fillna("", SERIES_KEYS)
        .groupBy(store.folder_levels)
        .agg(count("*").alias("files"), F.sum("file_size").alias("bytes"))
    )


def compact(store: BarStore, small_bytes: int = 16 << 20) -> DataFrame:
    """Rewrite partitions that have appended data and an average file size under ``small_bytes``.

    Using the average bounds the bytes rewritten per file eliminated: a long history is compacted
    only once enough small files accumulate. A typical partition becomes one file, and a very large
    one is split across tasks. Bars, delivery ids and digests are unchanged, so replicas and
    adjusted stores need no resync, and a second run rewrites nothing. Monthly digests stored with
    earlier commits are consolidated into this commit.

    Returns ``files_before``, ``bytes_before``, ``files``, ``bytes`` and a ``compacted`` flag for
    each series. A failed run is completed by ``recover``, like any other commit.
    Raises ``RuntimeError`` before replacing any file if the bars do not match their digests.
    """
    recover_if_needed(store)
    stats_before = materialize(file_census(store))
    candidates = stats_before.filter(f"files > 1 AND bytes < files * {small_bytes}")
    # Only appended bars have a null version, so for all other files only the footer is read.
    appended_bars = store.bars_with_origin(candidates).filter("version IS NULL")
    fragmented = materialize(store.folders_of(appended_bars))
    if not fragmented.isEmpty():
        with store.staging() as staging:
            staged_bars = staging.hold(
                store.bars_with_origin(staging.limit_to(fragmented))
            )
            require_consistent_partitions(store, staged_bars, fragmented)
            store.commit(staging, gather_digests=True)

    compacted_series = fragmented.selectExpr(
        *SERIES_KEYS, "true AS compacted"
    ).distinct()
    return materialize(
        _aggregate_by_series(stats_before, "_before")
        .join(_aggregate_by_series(file_census(store)), SERIES_KEYS)
        .join(compacted_series, SERIES_KEYS, "left")
        .fillna(False, ["compacted"])
    )


def _aggregate_by_series(file_stats: DataFrame, suffix: str = "") -> DataFrame:
    totals = (F.sum(name).alias(name + suffix) for name in ("files", "bytes"))
    return file_stats.groupBy(SERIES_KEYS).agg(*totals)
