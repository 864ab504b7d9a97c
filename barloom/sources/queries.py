"""Jobs that inspect deliveries in a folder of Parquet tables without ingesting them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from barloom.functions.symbols import is_data_member
from barloom.model import BAR_COLUMNS
from barloom.plans.parquet import write_parquet
from barloom.plans.scratch import scratch_path, written
from barloom.sources import archives, payloads
from barloom.sources.requests import request_verdict
from barloom.sources.tables import read_table

_log = logging.getLogger(__name__)


def archive_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the non-blank payload lines from zip archives.

    Unreadable archives are listed with their errors in ``<output_dir>/unreadable``.
    """
    output_dir = output_dir or scratch_path(spark, "unpacked")
    # Materialize as Parquet so the scan for errors can prune the text column.
    blocks = written(archives.unzip(read_table(spark, data_dir, "bar_archives")))
    write_parquet(archives.find_unreadable_archives(blocks), f"{output_dir}/unreadable")
    _log.info("unreadable archives are listed in %s/unreadable", output_dir)
    return archives.payload_lines(blocks)


def payload_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archive's tickers, the members that contain them and the archive's width."""
    return archives.build_manifest(read_table(spark, data_dir, "bar_archives"))


def misfiled_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tickers that do not match their archive's request."""
    return archives.find_misfiled_tickers(read_table(spark, data_dir, "bar_archives"))


def payload_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the number of fields per line in each unzipped delivery."""
    return payloads.detect_delivery_widths(read_table(spark, data_dir, "payload_lines"))


def filter_metafile_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each metafile's data members with their line counts, excluding sidecars and notes."""
    lines = read_table(spark, data_dir, "metafile_lines").filter(
        is_data_member(col("member"))
    )
    members = lines.groupBy("asset_type", "kind", "served_on", "member")
    return members.agg(count("*").alias("lines"))


def parse_bar_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse payload lines into normalized bars with UTC timestamps and quarantine malformed lines.

    A single pass writes both ``<output_dir>/table=staged`` and ``<output_dir>/table=quarantine``.
    """
    output_dir = output_dir or scratch_path(spark, "parsed")
    parsed = payloads.parse_deliveries(read_table(spark, data_dir, "payload_lines"))
    routed = parsed.selectExpr("*", "nvl2(reason, 'quarantine', 'staged') AS table")
    staged = written(routed, output_dir, folders=["table"]).filter("table = 'staged'")
    _log.info("damaged lines are kept in %s/table=quarantine", output_dir)
    return staged.select(*payloads.LINE_KEY, *BAR_COLUMNS)


def damaged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the malformed payload lines that would abort ingestion, with the reason for each."""
    return payloads.get_damaged_lines(
        payloads.parse_deliveries(read_table(spark, data_dir, "payload_lines"))
    )


def clock_change_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the timestamps that are ambiguous or nonexistent because of a DST transition."""
    return payloads.find_dst_transition_lines(
        read_table(spark, data_dir, "payload_lines")
    )


def validate_archive_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archive's request against what the vendor offers, without reading its content."""
    requests = read_table(spark, data_dir, "bar_archives")
    return requests.select("archive_id", request_verdict().alias("verdict"))
