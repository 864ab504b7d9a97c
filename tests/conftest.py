"""Fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom import BarStore
from barloom.jobs import discover_queries
from barloom.model import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a session time zone other than UTC or New York so that code relying on it fails a test.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/Rome")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    """Return the path of the smallest sample with enough history to train and score the models."""
    return _sample_path("sf0.1")


@pytest.fixture
def store(spark, tmp_path) -> BarStore:
    return BarStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def table_schemas(spark) -> dict[str, pa.Schema]:
    return {
        name: to_arrow_schema(StructType.fromDDL(ddl))
        for name, ddl in TABLE_SCHEMAS.items()
    }


@pytest.fixture
def job(spark, table_schemas, tmp_path_factory):
    """Return a function that runs a built-in job on tables given as lists of dicts or tuples.

    Omitted tables are empty.
    """

    def run(name: str, *args, **tables: list):
        input_dir = tmp_path_factory.mktemp("tables")
        for table_name, schema in table_schemas.items():
            rows = tables.get(table_name, [])
            records = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                input_dir / f"{table_name}.parquet",
            )
        return discover_queries()[name](spark, str(input_dir), *args)

    return run


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
