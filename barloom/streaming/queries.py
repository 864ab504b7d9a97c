"""Streaming jobs that use a Parquet table as a file source, process all available data and stop.

Given the ``location`` of an earlier run, a job resumes from its checkpoint and reads only new
files. Otherwise it starts a new run in shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from barloom.ingest import logs
from barloom.model import SERIES_KEYS
from barloom.plans.scratch import scratch_path
from barloom.sources.tables import stream_table
from barloom.store.bar_store import BarStore
from barloom.streaming import summaries
from barloom.streaming.landing import start_archive_ingest
from barloom.streaming.live_table import LiveTable, Summary


def stream_ingest_archives(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest each archive once and return the catalog with accepted delivery counts per series."""
    store = BarStore(spark, location or scratch_path(spark, "store"))
    archives = stream_table(spark, data_dir, "bar_archives")
    start_archive_ingest(store, archives, availableNow=True).awaitTermination()
    catalog = store.catalog().withColumnRenamed("delivery_id", "archive_id")
    return catalog.join(
        logs.count_accepted_deliveries(store), SERIES_KEYS, "left"
    ).fillna(0, ["filings"])


def stream_catalog(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally update each series' span and last close from a stream of bars."""
    bars = stream_table(spark, data_dir, "bars")
    return _refresh_live_table(bars, summaries.catalog(), location)


def stream_resample_bars(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Resample streaming minute bars to five-minute bars, updating them when late bars arrive."""
    bars = stream_table(spark, data_dir, "bars")
    return _refresh_live_table(bars, summaries.five_minute_bars(), location)


def stream_dedupe_bars(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate a stream of overlapping deliveries, keeping the latest version of each bar."""
    batches = stream_table(spark, data_dir, "arriving_bars")
    return _refresh_live_table(batches, summaries.latest_versions(), location)


def stream_activity_runs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Sessionize streaming minute bars into contiguous runs, so halts and outages show as gaps."""
    bars = stream_table(spark, data_dir, "bars")
    return _refresh_live_table(bars, summaries.activity_runs(), location)


def _refresh_live_table(
    stream: DataFrame, summary: Summary, location: str | None
) -> DataFrame:
    location = location or scratch_path(stream.sparkSession, "live")
    return LiveTable(stream, summary, location).catch_up()
