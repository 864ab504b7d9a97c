"""Ranking within groups that are too large for one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from barloom.plans.scratch import materialize


def top_n_per_group(
    df: DataFrame, group_keys: list[str], order_by: list[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank``.

    Spark recognises this pattern and limits each group to ``n`` rows per task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def with_rank(df: DataFrame, group_keys: list[str], order_by: list[str]) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the ``group_size``.

    Rows are range-partitioned to distribute large groups across tasks. Each task numbers its own
    rows, then adds the group's row count in the preceding partitions as an offset.
    """
    partitioned = df.repartitionByRange(*group_keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    partition_keys = [*group_keys, "_slice"]
    group_window = Window.partitionBy(*group_keys)
    offsets = (
        partitioned.groupBy(partition_keys)
        .count()
        .select(
            *partition_keys,
            (F.sum("count").over(group_window.orderBy("_slice")) - col("count")).alias(
                "_before"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    rank = col("_before") + row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    return partitioned.join(offsets, partition_keys).select(
        *df.columns, rank.alias("rank"), "group_size"
    )
