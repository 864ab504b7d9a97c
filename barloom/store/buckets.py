"""A bucketed copy of bars, shuffled once on write so that later windows and joins avoid a shuffle.

All bar types of a ticker go to the same bucket. The copy is an external table in the session
catalog, stored at a given path, so it needs no metastore and any session can register it.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.clock import market_month
from barloom.model import BAR_COLUMNS, BAR_SCHEMA, BAR_TYPE_KEYS
from barloom.plans.parquet import MICROSECOND_TIMESTAMPS, parquet_writer
from barloom.plans.session import session_settings
from barloom.sources import files

_LAYOUT_MARKER = "_BUCKETS-"


def write_bucketed(
    bars: DataFrame, table_name: str, path: str, buckets: int, *, by_month: bool = False
) -> DataFrame:
    """Write bars and their New York ``month`` to a new path as a bucketed table, and return it.

    Each bucket is read by one task. Bucketing by ticker avoids a shuffle for windows over a series
    and joins that include the ticker, but puts a ticker's full history in one bucket. If the data
    is skewed to one ticker, set ``by_month`` and add ``month`` to the window and join keys.
    """
    spark = bars.sparkSession
    keys = ["ticker", "month"] if by_month else ["ticker"]
    if files.glob_exists(spark, files.escape_glob(path)):
        raise FileExistsError(path)
    repartitioned = bars.select(
        *BAR_COLUMNS, market_month().alias("month")
    ).repartition(buckets, *keys)
    writer = parquet_writer(repartitioned).bucketBy(buckets, *keys).sortBy(*keys, "ts")
    with session_settings(spark, MICROSECOND_TIMESTAMPS):
        writer.saveAsTable(
            table_name,
            "parquet",
            partitionBy=BAR_TYPE_KEYS,
            path=path,
            compression="zstd",
        )
    files.create_marker(spark, f"{path}/{_LAYOUT_MARKER}{buckets}-{'-'.join(keys)}")
    return spark.table(table_name).select(*BAR_COLUMNS, "month")


def register_bucketed(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Register an existing bucketed table in this session as ``table_name``, and return it.

    Raises ``FileNotFoundError`` if there is no fully written table at the path.
    """
    markers = files.glob(spark, f"{files.escape_glob(path)}/{_LAYOUT_MARKER}*")
    if not markers:
        raise FileNotFoundError(f"no bucketed bars have been written to {path}")
    buckets, *keys = markers[0].rpartition(_LAYOUT_MARKER)[2].split("-")
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"""CREATE TABLE {table_name} ({BAR_SCHEMA}, month date) USING parquet
            PARTITIONED BY ({", ".join(BAR_TYPE_KEYS)})
            CLUSTERED BY ({", ".join(keys)}) SORTED BY ({", ".join(keys)}, ts)
            INTO {buckets} BUCKETS LOCATION '{location}'""")
    spark.catalog.recoverPartitions(table_name)
    return spark.table(table_name).select(*BAR_COLUMNS, "month")


def colocated_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let joins use bucketing even when they have extra join keys, such as ``ts``."""
    return session_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )
