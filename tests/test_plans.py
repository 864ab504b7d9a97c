"""Tests that the scalable query plans return the same results as their plain Spark equivalents."""

import random
from datetime import date, timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    row_number,
    spark_partition_id,
)

from barloom.plans import joins
from barloom.plans.components import connected_components
from barloom.plans.ranks import top_n_per_group, with_rank
from barloom.plans.scratch import scratch_path
from barloom.plans.session import run_concurrently, session_settings
from tests.builders import rows
from tests.compare import assert_same_rows

NO_BROADCAST_CONF = {
    joins.BROADCAST_BYTES_SETTING: "10",
    joins.ROWS_PER_TASK_SETTING: "500",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which about 90% of the rows are identical."""
    return spark.range(0, 20_000, numPartitions=40).selectExpr(
        "if(id % 10 > 0, 0, nullif(id % 7, 6)) AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.createDataFrame(
        [(0, "a"), (0, "b"), (3, None), (None, "c")], "key bigint, label string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_broadcasts_only_below_size_threshold(spark, facts, lookup, how):
    expected = facts.join(lookup, "key", how).toArrow()
    broadcast_df = joins.lookup_join(facts, lookup, ["key"], how)
    assert "BroadcastHashJoin" in get_executed_plan(
        broadcast_df
    ) and "hashpartitioning" not in get_executed_plan(broadcast_df)
    assert_same_rows(broadcast_df, expected)
    with session_settings(spark, NO_BROADCAST_CONF):
        sort_merge_df = joins.lookup_join(facts, lookup, ["key"], how)
        assert "SortMergeJoin" in get_executed_plan(sort_merge_df)
        assert_same_rows(sort_merge_df, expected)


def test_salting_distributes_identical_rows_across_partitions(spark, facts, lookup):
    with session_settings(spark, NO_BROADCAST_CONF):
        joined = joins.lookup_join(facts, lookup, ["key"], "left_semi")
        partition_sizes = rows(joined.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_interval_join_handles_skewed_key_and_extreme_dates(spark, how):
    rng = random.Random(0)

    def random_date() -> date:
        return date(1960, 1, 1) + timedelta(days=rng.randrange(45_000))

    starts = [random_date() for _ in range(400)]
    intervals = [
        ("hot", start, start + timedelta(days=rng.randrange(-200, 400)))
        for start in starts
    ]
    for key in ("hot", "cold"):
        intervals += [
            (key, None, random_date()),
            (key, random_date(), None),
            (key, date(1600, 1, 1), date.max),
        ]
    intervals = spark.createDataFrame(
        intervals, "key string, valid_from date, valid_to date"
    )
    intervals = intervals.withColumn("label", concat_ws("..", "valid_from", "valid_to"))
    fact_rows = [
        (rng.choice(["hot", "cold", "none"]), day)
        for day in (*starts, *(random_date() for _ in range(300)))
    ]
    facts = spark.createDataFrame(fact_rows, "key string, day date")

    join_condition = expr(
        "key = other AND day BETWEEN coalesce(valid_from, day) AND coalesce(valid_to, day)"
    )
    expected = facts.join(
        intervals.withColumnRenamed("key", "other"), join_condition, how
    )
    joined = joins.interval_join(facts, intervals, ["key"], col("day"), how)
    assert_same_rows(joined, expected.drop("other", "valid_from", "valid_to"))


def test_distributed_rank_matches_window_row_number(spark):
    df = spark.range(3000).selectExpr(
        "least(id % 10, 2) AS team", "id * 7919 % 13 AS score", "id"
    )
    team_window = Window.partitionBy("team")
    expected = df.select(
        "*",
        row_number()
        .over(team_window.orderBy("score", "id"))
        .cast("bigint")
        .alias("rank"),
        count("*").over(team_window).alias("group_size"),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(with_rank(df, ["team"], ["score", "id"]), expected)


def test_top_n_applies_partial_limit_before_shuffle(facts):
    limit_nodes = [
        line
        for line in get_executed_plan(
            top_n_per_group(facts, ["key"], [col("key")], 3)
        ).splitlines()
        if "GroupLimit" in line
    ]
    assert any("Partial" in line for line in limit_nodes)


def test_connected_components_handles_chain_star_and_disconnected_graphs(spark):
    nodes = list(range(200))
    random.Random(0).shuffle(nodes)
    edges = [("chain", a, b) for a, b in zip(nodes, nodes[1:])]
    edges += [("hub", 500, leaf) for leaf in range(5, 50)] + [
        ("hub", 1, 2),
        ("hub", 2, 1),
        ("hub", 3, 3),
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "graph string, a int, b int"), ["graph"]
    )
    assert rows(labels, "graph", "node", "component") == [
        *(("chain", node, 0) for node in range(1, 200)),
        ("hub", 2, 1),
        *(("hub", node, 5) for node in (*range(6, 50), 500)),
    ]


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_path(spark, "test").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "test")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: None,
            lambda: 1 / 0,
            lambda: results.append(spark.range(3).count()),
        )
    assert results == [3]


def test_session_setting_is_restored_only_after_last_context_exits(spark):
    key = "spark.barloom.madeUpForTheTest"
    first, second = (session_settings(spark, {key: "on"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "on"
    assert spark.conf.get(key, None) is None
