"""Resample bars to higher timeframes and align minute bars to a full session grid."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    unix_seconds,
    when,
)

from barloom import model
from barloom.functions.aggregates import earliest_value, latest_value
from barloom.functions.clock import (
    SESSION_CLOSE,
    SESSION_OPEN,
    bucket_start,
    day_start,
    market_day,
    second_of_day,
)
from barloom.model import (
    BAR_COLUMNS,
    INSTRUMENT_KEYS,
    PRICE_COLUMNS,
    SERIES_KEYS,
    TIMEFRAME_SECONDS,
)
from barloom.operators.filters import select_bar_type, select_session_minute_bars
from barloom.plans.windows import ticker_window

_SESSION_MINUTES = (SESSION_CLOSE - SESSION_OPEN) // 60


def resample(bars: DataFrame, target: str, source: str = "1min") -> DataFrame:
    """Aggregate ``source`` bars to the ``target`` timeframe, ignoring nulls in each column.

    Intraday buckets align to the clock and daily buckets to New York midnight. ``ts`` is the bucket
    start. Raises ``ValueError`` unless ``target`` is a higher timeframe than ``source``.
    """
    bars = select_bar_type(bars, timeframe=source)
    model.require_one_of(target, model.TIMEFRAMES, "target")
    if TIMEFRAME_SECONDS[target] <= TIMEFRAME_SECONDS[source]:
        raise ValueError(
            f"cannot build {target} bars from {source}: it is no higher timeframe"
        )

    start = (
        day_start(market_day())
        if target == "1day"
        else bucket_start(TIMEFRAME_SECONDS[target])
    )
    buckets = bars.groupBy(start.alias("start"), "ticker", "asset_type", "adjustment")
    buckets = buckets.agg(*ohlcv_aggregates())
    resampled = buckets.withColumns({"ts": col("start"), "timeframe": lit(target)})
    return resampled.select(BAR_COLUMNS)


def ohlcv_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up a group of bars into a single bar."""
    return [
        earliest_value("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        latest_value("close").alias("close"),
        F.sum("volume").alias("volume"),
        latest_value("open_interest").alias("open_interest"),
    ]


def deduplicate_valid_bars(bars: DataFrame) -> DataFrame:
    """Filter to positive OHLC prices and keep the highest-volume bar per series and timestamp."""
    return (
        bars.filter(" AND ".join(f"{price} > 0" for price in PRICE_COLUMNS))
        .groupBy("ts", *SERIES_KEYS)
        .agg(F.max(struct("volume", "close", "open", "high", "low")).alias("bar"))
        .select("ts", *SERIES_KEYS, "bar.*")
    )


def resample_many(
    bars: DataFrame, targets: Sequence[str], source: str = "1min"
) -> DataFrame:
    """Resample to several timeframes in one scan, deriving the higher targets from the lowest."""
    lowest, *higher = sorted(
        set(targets), key=lambda target: TIMEFRAME_SECONDS.get(target, 0)
    )
    base = resample(bars, lowest, source)
    return reduce(
        DataFrame.unionByName,
        (resample(base, target, lowest) for target in higher),
        base,
    )


def build_daily_session_bars(bars: DataFrame) -> DataFrame:
    """Build clean regular-session daily bars from unadjusted stock and ETF minute bars.

    Bars with a null or non-positive price are dropped, and duplicate timestamps resolve to the
    highest-volume bar. The ``bars`` column counts the minute bars aggregated into each day.
    """
    minute_bars = select_bar_type(
        select_session_minute_bars(bars, model.EQUITY_TYPES), adjustment="UNADJUSTED"
    )
    return (
        deduplicate_valid_bars(minute_bars)
        .groupBy(*INSTRUMENT_KEYS, market_day().alias("day"))
        .agg(
            min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "ts").alias("close"),
            F.sum("volume").alias("volume"),
            count("*").alias("bars"),
        )
    )


def build_session_grid(bars: DataFrame) -> DataFrame:
    """Return all 390 session minutes for each day on which a stock, ETF or index traded.

    Missing minutes are flagged as ``filled``, with zero volume and the close forward-filled from
    earlier in the same day, if available.
    """
    seconds_since_open = second_of_day() - SESSION_OPEN
    traded_minutes = (
        select_session_minute_bars(bars, model.SESSION_TYPES)
        .filter("close > 0")
        .groupBy(
            floor(seconds_since_open / 60).alias("minute"),
            (unix_seconds("ts") - seconds_since_open).alias("opening"),
            *SERIES_KEYS,
        )
        .agg(latest_value("close").alias("close"), F.sum("volume").alias("volume"))
    )
    # Explode each traded minute into the slots up to the next one. The first traded minute of the
    # day also covers the slots before it.
    session_window = ticker_window(*SERIES_KEYS, "opening").orderBy("minute")
    first_slot = when(row_number().over(session_window) > 1, col("minute")).otherwise(0)
    last_slot = lead("minute", 1, _SESSION_MINUTES).over(session_window) - 1
    return (
        traded_minutes.withColumn("slots", sequence(first_slot, last_slot))
        .withColumn("slot", explode("slots"))
        .selectExpr(
            *SERIES_KEYS,
            "timestamp_seconds(opening + 60 * slot) AS ts",
            "if(slot >= minute, close, NULL) AS close",
            "if(slot = minute, volume, 0) AS volume",
            "slot != minute AS filled",
        )
    )
