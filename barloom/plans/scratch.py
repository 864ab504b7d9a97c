"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from barloom.plans.parquet import VERIFY_PAGE_CHECKSUMS, write_parquet


def has_scratch_space(spark: SparkSession) -> bool:
    """Return whether a checkpoint directory is configured or Spark is running in local mode."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    return scratch_dir is not None or sc.master.startswith("local")


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="barloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``."""
    return f"{_get_shared_scratch_dir(spark)}/barloom-{label}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Create a reliable checkpoint to avoid recomputing a table that is read several times."""
    _get_shared_scratch_dir(table.sparkSession)
    return table.checkpoint()


def materialize_with_metrics(
    table: DataFrame, *metrics: Column
) -> tuple[DataFrame, list]:
    """Materialize a table and collect aggregate ``metrics`` without running an extra job."""
    observation = Observation()
    named_metrics = [
        metric.alias(f"total_{index}") for index, metric in enumerate(metrics)
    ]
    return materialize(table.observe(observation, *named_metrics)), list(
        observation.get.values()
    )


def written(
    table: DataFrame, path: str | None = None, folders: Sequence[str] = ()
) -> DataFrame:
    """Write a table as Parquet to a new path (a scratch path by default) and read it back.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics.
    """
    spark = table.sparkSession
    path = path or scratch_path(spark, "table")
    write_parquet(table, path, folders, compression="snappy")
    return (
        spark.read.schema(table.schema).options(**VERIFY_PAGE_CHECKSUMS).parquet(path)
    )
