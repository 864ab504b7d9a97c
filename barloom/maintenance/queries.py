"""Maintenance jobs over a directory of Parquet tables, using new stores in the shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from barloom.functions.aggregates import latest_value, span
from barloom.functions.clock import market_day, market_month
from barloom.ingest.batches import file_batches, merge_increments
from barloom.maintenance.replicas import changed_months, sync_replica
from barloom.model import RAW_ADJUSTMENTS, SERIES_KEYS, TICKER_FIRST_KEYS
from barloom.sources.tables import read_table
from barloom.store.bar_store import create_scratch_store, create_scratch_store_pair
from barloom.store.digests import MONTH_KEY
from barloom.store.periods import PERIOD, period_of


def merge_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge increments into a period-partitioned store and report the action on each partition."""
    store = create_scratch_store(
        spark, read_table(spark, data_dir, "bars"), by_period=True
    )
    initial_version = store.catalog_table.current_version()
    merge_increments(store, read_table(spark, data_dir, "arriving_bars"))
    action_expr = f"""CASE WHEN max(version) > {initial_version} THEN 'rewritten'
                      WHEN any(version IS NULL) THEN 'appended'
                      ELSE 'untouched' END AS action"""
    by_partition = store.bars_with_origin().groupBy(
        *SERIES_KEYS, period_of(market_day()).alias(PERIOD)
    )
    return by_partition.agg(*span(), expr(action_expr))


def changed_store_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months changed by merging the increments, by comparing two stores' digests."""
    merged, unmerged = create_scratch_store_pair(
        spark, read_table(spark, data_dir, "bars")
    )
    merge_increments(merged, read_table(spark, data_dir, "arriving_bars"))
    return changed_months(merged, unmerged)


def sync_store_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming batches into a store, sync its replica, and summarize the replica by month."""
    primary, replica = create_scratch_store_pair(
        spark, read_table(spark, data_dir, "bars")
    )
    incoming_bars = read_table(spark, data_dir, "arriving_bars")
    is_raw = col("adjustment").isin(*RAW_ADJUSTMENTS)
    merge_increments(primary, incoming_bars.filter(is_raw))
    file_batches(primary, incoming_bars.filter(~is_raw))

    month_diffs = sync_replica(primary, replica).drop("rows")
    replica_stats = (
        replica.bars()
        .groupBy(*TICKER_FIRST_KEYS, market_month().alias("month"))
        .agg(
            count("*").alias("rows"),
            latest_value("close").alias("close"),
            F.sum("volume").alias("volume"),
        )
    )
    return replica_stats.join(month_diffs, MONTH_KEY, "full").selectExpr(
        *MONTH_KEY,
        "nvl(status, 'same') AS status",
        "nvl(rows_before, rows) AS rows_before",
        "nvl(rows, 0) AS rows",
        "close",
        "volume",
    )
