"""Tests for detecting early closes from minute volume and filtering reads by session."""

import random
from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barloom import session_calendar
from barloom.functions.clock import market_day
from barloom.operators.queries import detect_early_closes
from barloom.plans.parquet import write_parquet
from barloom.sources.tables import read_table
from tests.builders import bar, bars_table, day, ny, rows
from tests.compare import assert_same_rows, run_sql, get_queries_with_sql


def session(date: str, multiplier, tickers: str = "ABCD") -> list[dict]:
    """Generate one day of minute bars with noisy volume scaled by ``multiplier(minute)``."""
    rng = random.Random(date)
    return [
        bar(
            ny(f"{date} 09:30") + timedelta(minutes=minute),
            ticker=ticker,
            volume=volume,
        )
        for index, ticker in enumerate(tickers)
        for minute in range(390)
        if (
            volume := int(
                multiplier(minute) * 1000 * 30**index * rng.lognormvariate(0, 1)
            )
        )
    ]


def test_distinguishes_early_closes_from_low_volume_halts_and_outliers(
    spark, store, tmp_path
):
    bars = [
        *session("2024-07-01", lambda minute: 1),
        *session("2024-07-02", lambda minute: not 100 < minute < 250),
        *session("2024-07-03", lambda minute: minute <= 210),
        *session("2024-07-05", lambda minute: minute < 60, tickers="A"),
        *session("2024-07-08", lambda minute: minute > 120),
        *session("2024-07-09", lambda minute: 1),
        bar("2024-07-09 09:45", ticker="A", volume=10**15),
        *session("2024-11-29", lambda minute: 1 if minute < 270 else 0.02),
    ]
    store.import_bars(bars_table(spark, bars))
    calendar = session_calendar(store.bars())
    assert calendar.count() == 7
    assert rows(calendar.filter("early_close"), "open_ts", "close_ts", "tickers") == [
        (ny("2024-07-03 09:30"), ny("2024-07-03 13:00"), 4),
        (ny("2024-11-29 09:30"), ny("2024-11-29 14:00"), 4),
    ]
    write_parquet(store.bars(), str(tmp_path / "bars.parquet"))
    _, sql = get_queries_with_sql()["detect_early_closes"]
    assert_same_rows(calendar, run_sql(sql, str(tmp_path)))

    def get_daily_max_timestamps(**options) -> list:
        regular_df = store.bars(
            asset_type="stock", hours="regular", start=day("2024-07-09"), **options
        )
        return rows(regular_df.groupBy(market_day()).agg(F.max("ts").alias("ts")), "ts")

    assert get_daily_max_timestamps() == [
        ny("2024-07-09 15:59"),
        ny("2024-11-29 15:59"),
    ]
    assert get_daily_max_timestamps(sessions=calendar) == [
        ny("2024-07-09 15:59"),
        ny("2024-11-29 13:59"),
    ]


def test_detects_only_injected_early_closes_in_sample_data(spark, large_data_dir):
    calendar = detect_early_closes(spark, large_data_dir)
    assert not any(rows(calendar, "early_close"))
    days = rows(calendar.filter("tickers >= 10"), "day")[::4]
    early_closes = [
        ny(f"{date} {time}")
        for date, time in zip(days, ("13:00", "11:15", "14:00", "15:30"))
    ]
    bars = read_table(spark, large_data_dir, "bars")
    for close_ts in early_closes:
        bars = bars.filter(~col("ts").between(close_ts, close_ts + timedelta(hours=8)))
    assert len(early_closes) > 2
    assert (
        rows(session_calendar(bars).filter("early_close"), "close_ts") == early_closes
    )
