"""Tests that window functions and joins on a bucketed table run without a shuffle."""

import pytest
from pyspark.sql.functions import input_file_name, lag

from barloom.model import BAR_COLUMNS, SERIES_KEYS
from barloom.plans.session import ROWS_PER_SORT_SETTING, session_settings
from barloom.plans.windows import ticker_window
from barloom.quality.consistency import monthly_adjustment_factors
from barloom.store import queries
from barloom.store.buckets import register_bucketed, colocated_joins, write_bucketed
from tests.builders import bars_table, daily, rows
from tests.compare import assert_same_rows

BARS = [
    bar
    for ticker in ("007", "AA", "aa", "BRK.B")
    for adjustment, closes in (
        ("UNADJUSTED", [8, 8, 4, 4]),
        ("adj_split", [4, 4, 4, 4]),
    )
    for bar in daily("2020-01-31", closes, ticker=ticker, adjustment=adjustment)
]


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with colocated_joins(spark), session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


def has_shuffle(df) -> bool:
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def test_registered_bucketed_table_avoids_shuffle_for_window_and_join(spark, tmp_path):
    path = str(tmp_path / "the owner's copy")
    with pytest.raises(FileNotFoundError):
        register_bucketed(spark, "attached", path)
    write_bucketed(bars_table(spark, BARS), "by_ticker", path, buckets=3)
    bucketed_df = register_bucketed(spark, "attached", path)
    assert_same_rows(bucketed_df.select(BAR_COLUMNS), BARS)

    def apply_window_and_join(bars_df):
        lagged_df = bars_df.withColumn(
            "before", lag("close").over(ticker_window(*SERIES_KEYS).orderBy("ts"))
        )
        adjusted_df = bars_df.filter("adjustment = 'adj_split'").selectExpr(
            "ticker", "ts", "close AS new"
        )
        unadjusted_df = lagged_df.filter("adjustment = 'UNADJUSTED'")
        return unadjusted_df.join(adjusted_df, ["ticker", "ts"]).drop("month")

    baseline_df = apply_window_and_join(bars_table(spark, BARS))
    assert has_shuffle(baseline_df) and not has_shuffle(
        apply_window_and_join(bucketed_df)
    )
    assert_same_rows(apply_window_and_join(bucketed_df), baseline_df)


def test_bucketing_by_month_splits_ticker_across_buckets(spark, tmp_path):
    bucketed_df = write_bucketed(
        bars_table(spark, BARS), "by_month", str(tmp_path / "copy"), 16, by_month=True
    )
    series_df = bucketed_df.filter("ticker = 'AA' AND adjustment = 'adj_split'")
    assert series_df.select(input_file_name()).distinct().count() == 2
    factors_df = monthly_adjustment_factors(bucketed_df)
    assert not has_shuffle(factors_df)
    assert rows(factors_df.filter("ticker = 'AA'"), *factors_df.columns[-4:]) == [
        (1, 0.5, 0.5, None),
        (3, 0.5, 1.0, 1.0),
    ]


def test_job_scales_bucket_count_with_row_count(spark, job, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "scratch_path", lambda *_: str(tmp_path / "copy"))
    num_copies = spark.sparkContext.defaultParallelism + 1
    with session_settings(spark, {ROWS_PER_SORT_SETTING: str(len(BARS))}):
        factors_df = job("bucketed_adjustment_factors", bars=BARS * num_copies)
    assert (tmp_path / "copy" / f"_BUCKETS-{num_copies}-ticker-month").exists()
    assert rows(factors_df, "instants") == [1] * 4 + [3] * 4
