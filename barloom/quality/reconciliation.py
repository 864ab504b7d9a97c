"""Reconciliation of the vendor's precomputed series with those derived from its raw bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when

from barloom.functions.clock import bucket_start, timeframe_seconds
from barloom.model import BAR_COLUMNS, PRICE_COLUMNS, SERIES_KEYS
from barloom.operators import futures
from barloom.operators.resample import ohlcv_aggregates
from barloom.plans.joins import lookup_join

_CHECKED_TIMEFRAMES = ("5min", "30min", "1hour")
_CONTINUOUS_ADJUSTMENTS = ("contin_UNadj", "contin_adj_ratio", "contin_adj_absolute")


def reconcile_timeframes(bars: DataFrame) -> DataFrame:
    """Compare each time bucket of the 5-minute to hourly series with its minute bars.

    Both sides are deduplicated and aggregated as in ``resample``. ``status`` is the first that
    applies: no_vendor_bar, no_minute_bars, price_differs, volume_differs (including open interest)
    or agrees. Comparisons are exact and null-safe.
    """
    bars = bars.select(BAR_COLUMNS)
    vendor_bars = bars.filter(col("timeframe").isin(*_CHECKED_TIMEFRAMES))
    minute_bars = lookup_join(
        bars.filter("timeframe = '1min'").distinct().drop("timeframe"),
        vendor_bars.select(SERIES_KEYS).distinct(),
        ["asset_type", "adjustment", "ticker"],
    )

    def aggregate_buckets(df: DataFrame, alias: str) -> DataFrame:
        bucket_ts = bucket_start(timeframe_seconds()).alias("ts")
        aggregates = struct(*ohlcv_aggregates(), count("*").alias("bars"))
        return df.groupBy(bucket_ts, *SERIES_KEYS).agg(aggregates.alias(alias))

    def build_mismatch_sql(*columns: str) -> str:
        return " OR ".join(f"NOT vendor.{name} <=> minutes.{name}" for name in columns)

    joined = aggregate_buckets(vendor_bars.distinct(), "vendor").join(
        aggregate_buckets(minute_bars, "minutes"), ["ts", *SERIES_KEYS], "full"
    )
    return joined.selectExpr(
        *SERIES_KEYS,
        "ts",
        "nvl(vendor.bars, 0) AS vendor_bars",
        "nvl(minutes.bars, 0) AS minute_bars",
        "vendor.close AS vendor_close",
        "minutes.close AS minute_close",
        "vendor.volume AS vendor_volume",
        "minutes.volume AS minute_volume",
        f"""CASE WHEN vendor IS NULL THEN 'no_vendor_bar'
                 WHEN minutes IS NULL THEN 'no_minute_bars'
                 WHEN {build_mismatch_sql(*PRICE_COLUMNS)} THEN 'price_differs'
                 WHEN {build_mismatch_sql("volume", "open_interest")} THEN 'volume_differs'
                 ELSE 'agrees' END AS status""",
    )


def reconcile_continuous_futures(
    bars: DataFrame, contract_dates: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Compare the vendor's continuous futures closes with those stitched from contracts.

    The highest close at each timestamp is used. ``status`` is no_vendor_bar, no_stitched_bar,
    differs (by more than ``tolerance * (1 + |vendor_close|)``) or agrees. Neither side is rebased,
    so a missed roll or a stale download appears as a run of mismatches.
    """
    join_keys = ["adjustment", "timeframe", "ticker"]
    vendor_bars = bars.filter("asset_type = 'futures'").filter(
        col("adjustment").isin(*_CONTINUOUS_ADJUSTMENTS)
    )
    derived_closes = futures.build_continuous_closes(bars, contract_dates)
    stitched = (
        lookup_join(
            derived_closes,
            vendor_bars.select(join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        .filter("close IS NOT NULL")
        .groupBy("ts", *join_keys)
        .agg(
            F.max("contract").alias("contract"), F.max("close").alias("stitched_close")
        )
    )
    vendor_groups = vendor_bars.filter("close IS NOT NULL").groupBy("ts", *join_keys)
    joined = vendor_groups.agg(F.max("close").alias("vendor_close")).join(
        stitched, ["ts", *join_keys], "full"
    )
    abs_diff = F.abs(col("vendor_close") - col("stitched_close"))
    status = (
        when(isnull("vendor_close"), "no_vendor_bar")
        .when(isnull("stitched_close"), "no_stitched_bar")
        .when(abs_diff > tolerance * (1 + F.abs("vendor_close")), "differs")
        .otherwise("agrees")
    )
    reconciled = joined.select(
        *join_keys,
        "ts",
        "contract",
        "vendor_close",
        "stitched_close",
        status.alias("status"),
    )
    return reconciled.withColumnRenamed("ticker", "root")
