"""Read Parquet input tables from a data directory and create small in-memory tables."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.model import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data directory, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing files and any added later."""
    # The file stream source accepts a single-file table only if its path is written as a glob.
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def create_small_table(
    spark: SparkSession, schema: str, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a small local relation embedded in the plan. Columns missing from a row are null."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.createDataFrame([], schema).where("false")
