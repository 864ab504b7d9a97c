"""I/O for tables with many small Parquet files on a mounted filesystem.

Spark creates a Hadoop reader or writer for every file and visits directories sequentially on the
driver. For files of a few hundred bars, that overhead far exceeds the cost of the data itself.
Here Spark still partitions and sorts the data, but tasks access the files directly through Arrow.
The layout matches Spark's, so either implementation can read and append to the other's output.
"""

import math
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from barloom.plans.scratch import has_scratch_space, materialize_with_metrics, written
from barloom.plans.session import session_settings
from barloom.plans.shipping import register_pickle_by_value
from barloom.sources import _folders, files
from barloom.sources.tables import create_small_table
from barloom.store import _small_files

register_pickle_by_value(_folders)
register_pickle_by_value(_small_files)

DRAFTS_DIR = "_drafts"
MANY_FILES_SETTING = "spark.barloom.manyFiles"
_DEFAULT_MANY_FILES = 1000
_SMALL_FILE_BYTES = 256 << 10
_BYTES_PER_TASK = 32 << 20
_OPEN_COST_BYTES = 8 << 10
# With any lower limit, Spark recomputes the batch size after each row. The row limit still applies.
_ROW_LIMITED_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str((1 << 31) - 1)
}


def add_files(
    df: DataFrame, root: str, levels: list[str], sort_cols: list[str]
) -> None:
    """Append one ZSTD file to each partition present in ``df``, or several to a very large one.

    Files are staged in a hidden directory and moved into place once all are complete. Only files
    reported by task attempts that Spark accepts are moved, so retries cannot duplicate rows.
    """
    spark = df.sparkSession
    umask = files.get_umask(spark)
    cores = spark.sparkContext.defaultParallelism
    df, keys = _pack_partition_keys(df, levels)
    # One hash sorts faster than the partition columns, whose leading columns have low cardinality.
    rebalanced_df = df.hint("rebalance", *keys).withColumn("_folder", xxhash64(*keys))
    sorted_df = rebalanced_df.sortWithinPartitions("_folder", *sort_cols).drop(
        "_folder"
    )
    with files.TempFolder(
        spark, f"file:{root}/{DRAFTS_DIR}", lazily=True
    ) as staging_dir:
        local_dir = staging_dir.removeprefix("file:")
        write_fn = partial(
            _small_files.write_drafts, drafts=local_dir, levels=levels, umask=umask
        )
        staged_files = sorted_df.mapInArrow(write_fn, "path string, folder string")
        with session_settings(spark, _ROW_LIMITED_BATCH_CONF):
            staged_files = written(staged_files, f"{staging_dir}/list")
        commit_fn = partial(_small_files.place_drafts, root=root, umask=umask)
        committed_files = staged_files.coalesce(cores).mapInArrow(
            commit_fn, staged_files.schema
        )
        committed_files.write.format("noop").mode("append").save()


def many_files(spark: SparkSession) -> int:
    """Return the file count at which per-file overhead outweighs the cost of a few extra jobs."""
    return int(spark.conf.get(MANY_FILES_SETTING, str(_DEFAULT_MANY_FILES)))


def get_mounted_root(spark: SparkSession, path: str) -> str | None:
    """Return a table's mounted path, if it has one and there is scratch space for file listings."""
    return files.get_mounted_path(spark, path) if has_scratch_space(spark) else None


def get_root_if_many_files(spark: SparkSession, path: str) -> str | None:
    """Return a table's mounted path if it has at least ``spark.barloom.manyFiles`` small files.

    Only that many files are sampled, since the result affects the read strategy, not the data.
    Returns None for few or large files: Spark's reader suits them, as it skips columns and row groups.
    """
    if (root := get_mounted_root(spark, path)) is None:
        return None
    threshold = many_files(spark)
    sizes = [size for _, size in islice(_small_files.walk_files(root), threshold)]
    return (
        root
        if len(sizes) == threshold and sum(sizes) < threshold * _SMALL_FILE_BYTES
        else None
    )


def list_paths_at_depth(spark: SparkSession, root: str, depth: int) -> DataFrame:
    """List every ``path`` at ``depth``. Tasks list the last level; higher levels must be small."""
    parents = [root]
    for _ in range(depth - 1):
        parents = [
            path for parent in parents for path in _small_files.list_children(parent)
        ]
    parents_df = create_small_table(
        spark, "path string", [{"path": path} for path in parents]
    )
    paths = parents_df.mapInArrow(_small_files.list_entries, parents_df.schema)
    return paths.repartition(spark.sparkContext.defaultParallelism, "path")


def build_partition_paths(partitions: DataFrame, root: str) -> DataFrame:
    """Build a ``path`` per distinct row of leading partition values, skipping rows with nulls."""
    cores = partitions.sparkSession.sparkContext.defaultParallelism
    distinct_partitions = (
        partitions.dropna().repartition(cores, *partitions.columns).distinct()
    )
    return distinct_partitions.mapInArrow(
        partial(_small_files.name_folders, root=root), "path string"
    )


def find_missing_partitions(partitions: DataFrame, root: str) -> DataFrame:
    """Return the ``partitions`` that have no directory under ``root`` yet."""
    repartitioned = partitions.repartition(
        partitions.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.mapInArrow(
        partial(_small_files.keep_missing, root=root), partitions.schema
    )


def list_files(paths: DataFrame) -> DataFrame:
    """Recursively list the ``path`` and ``size`` of every file at or under ``paths``."""
    return paths.mapInArrow(_small_files.list_files, "path string, size bigint")


def list_file_sizes(paths: DataFrame, root: str, levels: str) -> DataFrame:
    """List each file's ``size`` and partition values. ``levels`` is the partition schema as DDL."""
    partition_schema = StructType.fromDDL(levels)
    parse_fn = partial(
        _small_files.label_files, root=root, levels=partition_schema.names
    )
    string_schema = ", ".join(f"{name} string" for name in partition_schema.names)
    file_sizes = list_files(paths).mapInArrow(parse_fn, f"{string_schema}, size bigint")
    return file_sizes.select(
        *(col(field.name).cast(field.dataType) for field in partition_schema), "size"
    )


def read_if_small(paths: DataFrame, root: str, schema: str) -> DataFrame | None:
    """Read the files under ``paths``, or return None if their average size is too large.

    As with Spark's reader, files are listed eagerly, and the read fails if one is later deleted.
    Page checksums are verified, and ``spark.sql.files.ignoreCorruptFiles`` is read at call time.
    """
    spark = paths.sparkSession
    spark_schema = StructType.fromDDL(schema)
    metrics = count("*"), zeroifnull(F.sum("size"))
    listing, [file_count, total_bytes] = materialize_with_metrics(
        list_files(paths), *metrics
    )
    if total_bytes > file_count * _SMALL_FILE_BYTES:
        return None

    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = max(
        1,
        math.ceil(
            (total_bytes + file_count * _OPEN_COST_BYTES) / _BYTES_PER_TASK / cores
        ),
    )
    read_fn = partial(
        _small_files.read_files,
        root=root,
        schema=to_arrow_schema(spark_schema),
        skip_broken=spark.conf.get("spark.sql.files.ignoreCorruptFiles").lower()
        == "true",
    )
    df = listing.repartition(tasks_per_core * cores, "path").mapInArrow(
        read_fn, spark_schema
    )
    # Spark would estimate the result size from the file listing and broadcast it in a join. An RDD
    # has no size estimate, so a union with an empty one prevents the broadcast.
    return df.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), spark_schema))


def _pack_partition_keys(
    df: DataFrame, levels: list[str]
) -> tuple[DataFrame, list[str]]:
    """Pack the string partition columns into one; return the DataFrame and its new partition keys.

    The shuffle, the sort and Arrow each copy every string, at a cost mostly per value, not per byte.
    """
    string_cols = [name for name in levels if df.schema[name].dataType == StringType()]
    values = (coalesce(name, lit("")) for name in string_cols)
    packed_df = df.withColumn(
        _small_files.PACKED_KEY_COLUMN, concat_ws(_small_files.SEPARATOR, *values)
    )
    other_cols = [name for name in levels if name not in string_cols]
    return packed_df.drop(*string_cols), [_small_files.PACKED_KEY_COLUMN, *other_cols]
