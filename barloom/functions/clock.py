"""Market time functions. Dates and times use New York time, regardless of the session time zone.

Spark's ``to_date``, ``hour`` and similar functions interpret timestamps in the session time zone.
These functions use epoch seconds instead, so jobs need not change or depend on that setting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

from barloom.model import TIMEFRAME_SECONDS

MARKET_ZONE = "America/New_York"
HOUR = 3600
DAY = 24 * HOUR
SESSION_OPEN = 9 * HOUR + 1800
SESSION_CLOSE = 16 * HOUR
STANDARD_OFFSET = -5 * HOUR


def wall_clock_seconds(ts: Column | str = "ts") -> Column:
    """Return the New York wall-clock time of ``ts`` as seconds since 1970-01-01 00:00."""
    return unix_seconds(from_utc_timestamp(ts, MARKET_ZONE))


def market_day(ts: Column | str = "ts") -> Column:
    """Return the New York date of a timestamp."""
    return date_from_unix_date(floor(wall_clock_seconds(ts) / DAY).cast("int"))


def market_month(ts: Column | str = "ts") -> Column:
    """Return the first day of a timestamp's month in New York time."""
    # New York is four to five hours behind UTC, so only one hour per month needs a zone conversion.
    daylight_seconds = unix_seconds(ts) + (STANDARD_OFFSET + HOUR)
    day = date_from_unix_date(floor(daylight_seconds / DAY).cast("int"))
    is_ambiguous = (pmod(daylight_seconds, lit(DAY)) < HOUR) & (dayofmonth(day) == 1)
    return trunc(when(is_ambiguous, market_day(ts)).otherwise(day), "month")


def second_of_day(ts: Column | str = "ts") -> Column:
    """Return the New York wall-clock time of a timestamp, in seconds after 00:00."""
    return pmod(wall_clock_seconds(ts), lit(DAY))


def in_regular_session(ts: Column | str = "ts") -> Column:
    """Return true from 09:30:00 (inclusive) to 16:00:00 (exclusive), on any day."""
    return (
        pmod(wall_clock_seconds(ts) - SESSION_OPEN, lit(DAY))
        < SESSION_CLOSE - SESSION_OPEN
    )


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight in New York on the given date."""
    return clock_time(day, 0)


def clock_time(day: Column | str, seconds: Column | int) -> Column:
    """Convert a New York date and wall-clock time, in seconds after 00:00, to a timestamp."""
    local_ts = timestamp_seconds(unix_date(day).cast("bigint") * DAY + seconds)
    return to_utc_timestamp(local_ts, MARKET_ZONE)


def has_clock_change(day: Column) -> Column:
    """Return true for a DST transition date, which is not 24 hours long in New York."""
    return (
        unix_seconds(day_start(date_add(day, 1))) - unix_seconds(day_start(day)) != DAY
    )


def timeframe_seconds() -> Column:
    """Return the duration of each row's ``timeframe`` in seconds, or 60 if it is unknown."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {seconds}" for name, seconds in TIMEFRAME_SECONDS.items()
    )
    return expr(f"bigint(CASE timeframe {when_clauses} ELSE 60 END)")


def bucket_start(seconds: int | Column, ts: Column | str = "ts") -> Column:
    """Floor ``ts`` to the start of its clock-aligned bucket, for buckets up to an hour long."""
    epoch = unix_seconds(ts)
    return timestamp_seconds(epoch - pmod(epoch, lit(seconds)))


def utc_offset(ts: Column | str) -> Column:
    """Return New York's UTC offset at a timestamp, in seconds."""
    return wall_clock_seconds(ts) - unix_seconds(ts)


def localize(local_seconds: Column, asset_type: Column) -> Column:
    """Convert a naive vendor timestamp, given as local seconds since 1970-01-01, to UTC.

    Crypto timestamps are in UTC and all others are in New York time. Ambiguous (autumn) and
    nonexistent (spring) DST times are treated as standard time. Spark would resolve the ambiguous
    hour to daylight time, so standard time is tried first for times from 01:00 to 01:59.
    """
    standard_ts = timestamp_seconds(local_seconds - STANDARD_OFFSET)
    may_be_ambiguous = pmod(local_seconds - HOUR, lit(DAY)) < HOUR
    return (
        when(asset_type == "crypto", timestamp_seconds(local_seconds))
        .when(
            may_be_ambiguous & (wall_clock_seconds(standard_ts) == local_seconds),
            standard_ts,
        )
        .otherwise(to_utc_timestamp(timestamp_seconds(local_seconds), MARKET_ZONE))
    )
