"""Spark data source for querying landed zip archives without ingesting them.

Filters on bar type or archive ID determine which zips are opened, and filters on ticker determine
which members are decompressed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, expr, isnull, spark_partition_id

from barloom.model import BAR_COLUMNS
from barloom.plans.shipping import register_pickle_by_value
from barloom.sources import _zip_source
from barloom.sources.payloads import parse_lines
from barloom.sources.requests import absolute_path

register_pickle_by_value(_zip_source)


def register(spark: SparkSession) -> None:
    """Register the ``bar_archives`` format and enable filter pushdown for Python data sources.

    The source loads a directory with the ``landed_zips`` layout and returns the non-blank lines of
    payloads that have a ticker. Columns are ``archive_id``, ``kind``, the series keys, ``member``,
    ``line_no``, ``line`` and ``width`` (the field count of the member's first line). Each task reads
    ``splitBytes`` of a zip. A corrupt zip fails the read unless ``ignoreCorruptFiles`` is set, in
    which case the rest of that zip is skipped.

    ``skipByFilters`` lets pushed filters prune zips and members. Set it only for a load that is
    always filtered the same way, as `scan_archives` ensures: Spark 4.1 retains one query's filters
    on the loaded DataFrame and would apply them to the next query as well.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(_zip_source.BarArchiveDataSource)


def scan_archives(
    spark: SparkSession,
    folder: str,
    condition: Column | str = "true",
    *,
    skip_damage: bool = False
) -> DataFrame:
    """Read bars matching ``condition`` from a landing folder's zips, with their ``archive_id``.

    Only ``condition`` is pushed down; later filters apply to its result. A corrupt zip or malformed
    line fails the read, or is skipped if ``skip_damage`` is set.
    """
    register(spark)
    reader = spark.read.format("bar_archives").option("ignoreCorruptFiles", skip_damage)
    lines = reader.load(absolute_path(folder), skipByFilters=True)
    # Keep the source's ticker column: the parser recomputes it, which would block filter pushdown.
    parsed = parse_lines(lines.withColumnRenamed("ticker", "named"))
    parsed = parsed.withColumn("ticker", col("named"))
    is_valid = isnull("reason")
    if not skip_damage:
        message_sql = "format_string('archive %d, %s line %d: %s', archive_id, member, line_no, reason)"
        is_valid = assert_true(is_valid, expr(message_sql)).isNull()
    # Spark does not push later filters past one that it considers non-deterministic.
    pushdown_barrier = spark_partition_id() >= 0
    return (
        parsed.filter(condition)
        .filter(is_valid)
        .filter(pushdown_barrier)
        .select("archive_id", *BAR_COLUMNS)
    )
