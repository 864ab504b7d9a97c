"""Tests for deriving the New York market month from a timestamp."""

from datetime import UTC, datetime, timedelta

from barloom.functions.clock import market_month
from barloom.sources.tables import create_small_table
from tests.builders import NEW_YORK, rows


def test_month_boundary_is_new_york_midnight_for_every_utc_offset(spark):
    timestamps = sorted(
        datetime(year, month, day, tzinfo=UTC)
        + timedelta(seconds=seconds, microseconds=micros)
        for year in (1880, 1883, 1943, 1969, 1974, 2006, 2020, 2024, 2100)
        for month in range(1, 13)
        for day in (1, 2)
        for seconds in (0, 14_400, 17_762, 18_000, 21_600)
        for micros in (-1, 0)
    )
    df = create_small_table(
        spark, "ts timestamp", [{}, *({"ts": ts} for ts in timestamps)]
    )
    months = [(ts, ts.astimezone(NEW_YORK).date().replace(day=1)) for ts in timestamps]
    assert rows(df.withColumn("month", market_month()), "ts", "month") == [
        (None, None),
        *months,
    ]
