"""Technical indicators: rolling statistics and exponential moving averages (EMAs)."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    first,
    greatest,
    lag,
    least,
    min_by,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from barloom.model import SERIES_KEYS
from barloom.operators.closes import get_daily_closes, get_closes_by_timestamp
from barloom.plans.blocks import BLOCK_KEYS, with_block, within_block_window
from barloom.plans.session import compute_sort_partition_count
from barloom.plans.windows import daily_ticker_window

# Natural logs of the maximum weight allowed within a chunk and of the range of a double.
_LOG_MAX_WEIGHT = 200
_LOG_DOUBLE_RANGE = 746


def rolling_stats(
    bars: DataFrame, band_days: int = 20, year_days: int = 252
) -> DataFrame:
    """Compute the rolling mean, standard deviation, high and low of each daily series' closes.

    The mean and standard deviation cover ``band_days`` closes; the high and low, ``year_days``.
    Spark re-evaluates a sliding frame for every row, so the yearly high and low are derived from
    lagged short windows that cover the year instead of from one long frame.
    """
    if year_days <= band_days:
        raise ValueError("the year must be longer than the band")
    keys = ["asset_type", "adjustment", "ticker"]
    window = daily_ticker_window(*keys)
    band_window = window.rowsBetween(1 - band_days, 0)
    is_full = count("*").over(band_window) == band_days
    band_stats = get_daily_closes(bars.filter("timeframe = '1day'"), keys).select(
        "*",
        when(is_full, avg("close").over(band_window)).alias(f"mean_{band_days}"),
        when(is_full, stddev_samp("close").over(band_window)).alias(f"std_{band_days}"),
        F.max("close").over(band_window).alias("high"),
        F.min("close").over(band_window).alias("low"),
    )

    def build_lags(name: str) -> list[Column]:
        offsets = (
            *range(band_days, year_days - band_days, band_days),
            year_days - band_days,
        )
        return [col(name), *(lag(name, offset).over(window) for offset in offsets)]

    extremes = {
        f"high_{year_days}": greatest(*build_lags("high")),
        f"low_{year_days}": least(*build_lags("low")),
    }
    return band_stats.withColumns(extremes).drop("high", "low")


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Compute the fast EMA, slow EMA and MACD signal line for every series.

    By partial fractions, the m-bar EMA of an n-bar EMA equals
    ``ema_m + (n - 1) / (n - m) * (ema_n - ema_m)``, so the signal line needs no second pass.
    """
    if signal in (fast, slow):
        raise ValueError("the signal length must differ from both others")

    def build_smoothed_ema_sql(length: int) -> str:
        return f"{(length - 1) / (length - signal)!r}D * (ema_{length} - ema_{signal})"

    closes = get_closes_by_timestamp(bars)
    emas = with_exponential_averages(
        closes, (fast, slow, signal), compute_sort_partition_count(bars)
    )
    return emas.selectExpr(
        *SERIES_KEYS,
        "ts",
        "close",
        f"ema_{fast}",
        f"ema_{slow}",
        f"{build_smoothed_ema_sql(fast)} - {build_smoothed_ema_sql(slow)} AS signal",
    )


def with_exponential_averages(
    closes: DataFrame, lengths: Sequence[int], num_partitions: int | None = None
) -> DataFrame:
    """Add ``ema_<n>``, seeded with the first close. Expects one close per series and timestamp.

    The recurrence ``e = d * e + (1 - d) * x`` unrolls to a running sum of ``x / d**k``, which a
    window function can compute. Blocks are split into chunks (``part``) short enough for ``d**k``
    to stay in floating-point range, and each chunk starts from the exact EMA of the preceding
    chunks. Blocks are repartitioned into ``num_partitions``, by default based on the row count.
    """
    if min(lengths) < 2:
        raise ValueError("an exponential average needs a length of at least 2")
    decays = {f"ema_{length}": (length - 1) / (length + 1) for length in lengths}
    chunk_size = int(_LOG_MAX_WEIGHT / -math.log(min(decays.values())))

    closes = with_block(closes).repartition(
        num_partitions or compute_sort_partition_count(closes), *BLOCK_KEYS
    )
    df = closes.withColumn("index", row_number().over(within_block_window()) - 1)
    df = df.selectExpr(
        "*", f"index div {chunk_size} AS part", f"index % {chunk_size} + 1 AS k"
    )
    # Keep only the initial EMAs of each row's chunk, so the next sort doesn't carry the full array.
    df = df.join(
        _compute_initial_emas(df, decays, chunk_size).hint("shuffle_hash"), BLOCK_KEYS
    )
    df = df.withColumn("start", expr("starts[part]")).drop("starts")
    df = df.withColumns(
        {f"{name}_weight": F.pow(1 / d, "k") for name, d in decays.items()}
    )
    chunk_window = Window.partitionBy(*BLOCK_KEYS, "part").orderBy("k")

    def compute_ema(name: str) -> Column:
        initial_ema = col(f"start.{name}")
        weight = col(f"{name}_weight")
        running_sum = F.sum(col("close") * weight).over(chunk_window)
        return (initial_ema + (1 - decays[name]) * running_sum) / weight

    ema_cols = [compute_ema(name).alias(name) for name in decays]
    return df.select(*closes.drop("block").columns, *ema_cols)


def _compute_initial_emas(
    df: DataFrame, decays: dict[str, float], chunk_size: int
) -> DataFrame:
    """Return one row per block, with the initial EMAs of each of its chunks in ``starts``."""

    def compute_contribution(decay: float) -> Column:
        """Return the contribution of a chunk's closes to the EMA at the end of that chunk."""
        weighted_sum = F.sum(col("close") * F.pow(1 / decay, "k"))
        return (1 - decay) * weighted_sum * F.pow(decay, count("*"))

    chunks = df.groupBy(*BLOCK_KEYS, "part").agg(
        count("*").alias("size"),
        min_by("close", "k").alias("first_close"),
        *(compute_contribution(decay).alias(name) for name, decay in decays.items()),
    )
    window = Window.partitionBy(*SERIES_KEYS).orderBy("block", "part")
    chunks = chunks.withColumns(
        {
            "reached": F.sum("size").over(window),
            "seed": first("first_close").over(window),
        }
    )
    # Beyond this lookback a chunk's weight underflows to zero, so skipping it loses no precision.
    lookback = int(_LOG_DOUBLE_RANGE / -math.log(max(decays.values()))) + chunk_size
    lookback_window = (
        Window.partitionBy(*SERIES_KEYS).orderBy("reached").rangeBetween(-lookback, -1)
    )
    chunks = chunks.withColumn(
        "earlier", collect_list(struct("reached", *decays)).over(lookback_window)
    )
    initial_emas = [
        expr(
            f"""aggregate(earlier, seed * pow({decay!r}D, reached - size),
                (total, p) -> total + p.{name} * pow({decay!r}D, reached - size - p.reached))"""
        ).alias(name)
        for name, decay in decays.items()
    ]
    return chunks.groupBy(BLOCK_KEYS).agg(
        sort_array(collect_list(struct("part", *initial_emas))).alias("starts")
    )
