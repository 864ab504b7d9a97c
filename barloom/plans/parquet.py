"""Shared writer and options for all Parquet output in this library."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from barloom.plans.mounted import mounted_options
from barloom.plans.session import session_settings

# Spark's default, INT96, has no statistics, which prevents time filters from skipping row groups.
MICROSECOND_TIMESTAMPS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
VERIFY_PAGE_CHECKSUMS = {"parquet.page.verify-checksum.enabled": "true"}
# Dynamic overwrite writes to a staging directory first, so tasks can safely commit and clean up
# their own files. Otherwise the driver would do this one partition at a time.
_OUTPUT_COMMITTER_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.task.cleanup.enabled": "true",
}
# Every file allocates a buffer of this size. Numeric pages are capped at 20,000 rows and fit easily.
_SMALL_PAGE_BUFFERS = {"parquet.page.size": str(192 << 10)}


def write_parquet(
    table: DataFrame,
    path: str,
    folders: Sequence[str] = (),
    *,
    mode: str = "errorifexists",
    compression: str = "zstd",
) -> None:
    """Write a table as Parquet, partitioned by the columns in ``folders``.

    ``overwrite`` mode is dynamic: it replaces only the partitions present in ``table``.
    """
    writer = parquet_writer(table).option("partitionOverwriteMode", "dynamic")
    if folders and mode == "overwrite":
        writer.options(**_OUTPUT_COMMITTER_OPTIONS, **_SMALL_PAGE_BUFFERS)
    if mode == "append":
        # Use a unique attempt ID to avoid committing files left behind by a killed job.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
    with session_settings(table.sparkSession, MICROSECOND_TIMESTAMPS):
        writer.parquet(path, mode, list(folders) or None, compression)


def parquet_writer(table: DataFrame) -> DataFrameWriter:
    """Return a writer with this library's options. Use it with ``MICROSECOND_TIMESTAMPS`` set."""
    # Prices and timestamps rarely repeat, so dictionary encoding costs time and saves no space.
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in table.dtypes
        if dtype in ("double", "timestamp")
    }
    return table.write.options(
        **dictionary_options, **mounted_options(table.sparkSession)
    )
