"""Read and overwrite the partitions of a Parquet table."""

import os
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from barloom.model import BAR_COLUMNS, BAR_SCHEMA
from barloom.plans.joins import lookup_join
from barloom.plans.parquet import VERIFY_PAGE_CHECKSUMS, write_parquet
from barloom.plans.scratch import materialize_with_metrics
from barloom.plans.session import run_concurrently, session_settings
from barloom.sources import files
from barloom.sources.tables import create_empty_table
from barloom.store import small_files

# Each output partition adds write overhead, so small shuffles must not coalesce into one task.
_SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_MIN_NEW_PARTITION_RATIO = 0.3


def write_partitions(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    sort_cols: list[str],
    mode: str = "overwrite",
    expected_partitions: DataFrame | None = None,
) -> None:
    """Overwrite or ``append`` to the partitions present in ``df``, as ZSTD Parquet.

    Rebalancing produces one file for a typical partition and splits a very large one across tasks.
    Each task writes its partitions sequentially, so memory does not grow with the partition count.
    Passing ``expected_partitions`` speeds up an overwrite in which many of them are new.
    """
    spark = df.sparkSession
    root = files.get_mounted_path(spark, path)
    with session_settings(spark, _SMALL_PARTITIONS_CONF):
        if root and (mode == "append" or not os.path.exists(root)):
            small_files.add_files(df, root, partition_cols, sort_cols)
        elif (
            mode == "overwrite"
            and (
                new_partitions := _find_new_partitions_if_many(
                    expected_partitions, path, partition_cols
                )
            )
            is not None
        ):
            # Only Spark's writer may delete existing files. New partitions have none, so bypass it.
            overwrite_df = lookup_join(df, new_partitions, partition_cols, "left_anti")
            append_df = lookup_join(df, new_partitions, partition_cols, "left_semi")
            run_concurrently(
                spark,
                lambda: _write_through_hadoop(
                    overwrite_df, path, partition_cols, sort_cols, mode
                ),
                lambda: small_files.add_files(
                    append_df, root, partition_cols, sort_cols
                ),
            )
        else:
            _write_through_hadoop(df, path, partition_cols, sort_cols, mode)


def read_partitions(
    spark: SparkSession, path: str, schema: StructType | str, pattern: str = ""
) -> DataFrame:
    """Read the partitions under ``path`` that match a glob. The result is empty if none match.

    Spark lists every file under its input paths before partition pruning, so narrowing the paths
    keeps a selective read of a large table fast.
    """
    path_glob = f"{path}/{pattern}" if pattern else path
    if not files.glob_exists(spark, path_glob):
        return create_empty_table(spark, schema)
    reader = spark.read.schema(schema).options(basePath=path, **VERIFY_PAGE_CHECKSUMS)
    with limit_listing_parallelism(spark):
        return reader.parquet(path_glob)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core, which is faster than Spark's one per directory."""
    return session_settings(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    )


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read bars from a plain or Hive-partitioned Parquet table outside a store.

    Other tables located alongside the ``asset_type`` partitions are ignored.
    """
    partition_glob = "asset_type=*/adjustment=*"
    if files.glob_exists(spark, f"{path}/{partition_glob}"):
        df = read_partitions(spark, path, BAR_SCHEMA, partition_glob)
        return df.filter("ts IS NOT NULL").select(BAR_COLUMNS)
    return spark.read.schema(BAR_SCHEMA).parquet(path)


def _find_new_partitions_if_many(
    expected_partitions: DataFrame | None, path: str, partition_cols: list[str]
) -> DataFrame | None:
    """Return a mounted table's missing partitions if there are enough to justify a second pass."""
    if expected_partitions is None or not (
        root := small_files.get_mounted_root(expected_partitions.sparkSession, path)
    ):
        return None
    threshold = small_files.many_files(expected_partitions.sparkSession)
    total = expected_partitions.count()
    if total < threshold:
        return None
    missing = small_files.find_missing_partitions(
        expected_partitions.select(partition_cols), root
    )
    new_partitions, [new_count] = materialize_with_metrics(missing, count("*"))
    return new_partitions if new_count >= total * _MIN_NEW_PARTITION_RATIO else None


def _write_through_hadoop(
    df: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str], mode: str
) -> None:
    sorted_df = df.hint("rebalance", *partition_cols).sortWithinPartitions(
        *partition_cols, *sort_cols
    )
    write_parquet(sorted_df, path, partition_cols, mode=mode)
