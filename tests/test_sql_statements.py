"""Tests that each query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from barloom.plans.blocks import BARS_PER_BLOCK_SETTING
from barloom.plans.joins import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from tests.compare import assert_same_rows, run_sql, get_queries_with_sql

QUERIES_WITH_SQL = get_queries_with_sql()

# Force small test tables through the code paths used for very large tables.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES_SETTING: "0",
    ROWS_PER_TASK_SETTING: "100",
    BARS_PER_BLOCK_SETTING: "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
LARGE_SCALE_QUERIES = [
    "adjust_roll_ratio",
    "adjust_splits_dividends",
    "align_to_index",
    "attribute_listing",
    "max_drawdown",
    "merge_symbol_eras",
    "parse_bar_payloads",
    "point_in_time_universe",
    "select_tickers",
    "symbol_overlaps",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query, sql = QUERIES_WITH_SQL[name]
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    "wrong", [[(1, 2.1)], [(2, 2.0)], [(1, None)], [(1, 2.0), (1, 2.0)]]
)
def test_assert_same_rows_detects_mismatch(spark, wrong):
    schema = "key int, value double"
    with pytest.raises(AssertionError):
        assert_same_rows(
            spark.createDataFrame([(1, 2.0)], schema),
            spark.createDataFrame(wrong, schema),
        )
