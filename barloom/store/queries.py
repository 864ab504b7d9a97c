"""Store jobs over a directory of Parquet tables. Each uses a new store in shared scratch space."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barloom.model import SERIES_KEYS, SPAN_COLUMNS
from barloom.operators.catalog import compute_series_spans
from barloom.plans.scratch import scratch_path, written
from barloom.plans.session import compute_sort_partition_count
from barloom.quality.consistency import monthly_adjustment_factors
from barloom.sources.tables import read_table
from barloom.store.bar_store import create_scratch_store
from barloom.store.buckets import colocated_joins, write_bucketed


def build_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bars from all sources to one store, partitioned by series, and read them back."""
    return create_scratch_store(spark, read_table(spark, data_dir, "bars")).bars()


def read_session_bars(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 10, 29),
    end: date = date(2026, 11, 3),
) -> DataFrame:
    """Load all bars into a store and read regular-session stock minute bars for a date range."""
    store = create_scratch_store(spark, read_table(spark, data_dir, "bars"))
    return store.bars(
        asset_type="stock", timeframe="1min", start=start, end=end, hours="regular"
    )


def rebuild_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the span of each series, publish the spans as a catalog and read it back."""
    store = create_scratch_store(spark)
    spans = compute_series_spans(read_table(spark, data_dir, "bars"))
    store.catalog_table.replace(
        spans.withColumn("delivery_id", lit(None).cast("bigint"))
    )
    return store.catalog().select(*SERIES_KEYS, *SPAN_COLUMNS)


def bucketed_adjustment_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket all bars once, then join adjusted and unadjusted closes without a shuffle."""
    table_name = f"bars_{uuid.uuid4().hex}"
    path = scratch_path(spark, "buckets")
    bars = read_table(spark, data_dir, "bars")
    bars = write_bucketed(
        bars, table_name, path, compute_sort_partition_count(bars), by_month=True
    )
    with colocated_joins(spark):
        factors = written(monthly_adjustment_factors(bars))
    spark.sql(f"DROP TABLE {table_name}")
    return factors
