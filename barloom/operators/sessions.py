"""Build a trading session calendar, inferring early closes from market-wide minute volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    nvl,
    posexplode,
    struct,
    when,
)

from barloom.functions.clock import (
    SESSION_CLOSE,
    SESSION_OPEN,
    clock_time,
    market_day,
    second_of_day,
)
from barloom.model import EQUITY_TYPES, INSTRUMENT_KEYS
from barloom.operators.filters import select_session_minute_bars
from barloom.plans.scratch import materialize
from barloom.plans.windows import ticker_window

# Exchanges close on 15-minute boundaries.
_SLOT_SECONDS = 900
_SLOTS_PER_SESSION = (SESSION_CLOSE - SESSION_OPEN) // _SLOT_SECONDS
# Weight of the uniform prior in the baseline profile, since the input may be mostly half days.
_FLAT_SHARE = 0.25


def session_calendar(
    bars: DataFrame,
    max_rate: float = 0.2,
    min_evidence: float = 30.0,
    min_tickers: int = 3,
) -> DataFrame:
    """Return ``open_ts`` and ``close_ts`` for each day with stock or ETF minute volume.

    The close is detected as a change point: the 15-minute boundary that best splits the day into
    high and low activity relative to the baseline intraday profile. It is an ``early_close`` if
    activity drops to at most ``max_rate`` of its earlier rate, the log-likelihood ratio is at least
    ``min_evidence``, and at least ``min_tickers`` traded. This avoids false positives from a halted
    stock, a low-volume day or a temporary lull, and false negatives from a few after-hours prints.
    Other days close at 16:00 and have null ``rate_after`` and ``evidence``.
    """
    slot_activity = materialize(_compute_slot_activity(bars))
    baseline = slot_activity.groupBy("slot").agg(F.sum("activity")).collect()
    total = sum(activity for _, activity in baseline) or 1.0
    cumulative_shares = [
        (1 - _FLAT_SHARE)
        * sum(activity for slot, activity in baseline if slot < cutoff)
        / total
        + _FLAT_SHARE * cutoff / _SLOTS_PER_SESSION
        for cutoff in range(1, _SLOTS_PER_SESSION)
    ]
    candidates = (
        slot_activity.select(
            "*", posexplode(lit(cumulative_shares)).alias("last_slot", "share")
        )
        .groupBy("day", "last_slot", "share")
        .agg(
            expr("sum(if(slot <= last_slot, activity, 0)) AS before"),
            expr("sum(if(slot > last_slot, activity, 0)) AS after"),
            F.sum("tickers").alias("tickers"),
        )
        .selectExpr(
            "*",
            "try_divide(after * share, before * (1 - share)) AS rate_after",
            """nvl(before * ln(before / (before + after) / share), 0)
               + nvl(after * ln(after / (before + after) / (1 - share)), 0) AS evidence""",
        )
    )
    is_early_close = (
        (col("rate_after") <= max_rate)
        & (col("evidence") >= min_evidence)
        & (col("tickers") >= min_tickers)
    )
    best_candidate = F.max(
        when(is_early_close, struct("evidence", "last_slot", "rate_after"))
    )
    close_seconds = nvl(
        SESSION_OPEN + (col("best.last_slot") + 1) * _SLOT_SECONDS, lit(SESSION_CLOSE)
    )
    return (
        candidates.groupBy("day", "tickers")
        .agg(best_candidate.alias("best"))
        .select(
            "day",
            clock_time("day", SESSION_OPEN).alias("open_ts"),
            clock_time("day", close_seconds).alias("close_ts"),
            isnotnull("best").alias("early_close"),
            "tickers",
            "best.rate_after",
            "best.evidence",
        )
    )


def _compute_slot_activity(bars: DataFrame) -> DataFrame:
    """Compute ``activity`` per day and ``slot``, and count the ``tickers`` that first trade in it.

    Each minute's volume is normalized by the ticker's daily mean and capped at 1. This prevents a
    high-volume stock or a bad print from dominating, and gives activity a count-like variance.
    """
    traded_bars = select_session_minute_bars(bars, EQUITY_TYPES).filter("volume > 0")
    minute = ((second_of_day() - SESSION_OPEN) / 60).cast("int")
    by_minute = traded_bars.groupBy(
        *INSTRUMENT_KEYS, market_day().alias("day"), minute.alias("minute")
    )
    day_window = ticker_window(*INSTRUMENT_KEYS, "day")
    weighted = by_minute.agg(F.max("volume").alias("volume")).select(
        "day",
        expr(f"minute * 60 div {_SLOT_SECONDS} AS slot"),
        least(col("volume") / avg("volume").over(day_window), lit(1.0)).alias("weight"),
        (col("minute") == F.min("minute").over(day_window)).alias("is_first"),
    )
    return weighted.groupBy("day", "slot").agg(
        F.sum("weight").alias("activity"), count_if("is_first").alias("tickers")
    )
