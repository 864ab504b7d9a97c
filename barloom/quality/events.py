"""Audits of splits, dividends and rolls. One incorrect event affects an entire adjusted history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    lag,
    lead,
    log,
    product,
    sort_array,
    when,
)

from barloom.functions.clock import market_day
from barloom.model import INSTRUMENT_KEYS
from barloom.operators.adjust import aggregate_daily_splits
from barloom.operators.closes import get_daily_closes, with_events
from barloom.operators.filters import select_bar_type, select_unadjusted_equities
from barloom.operators.futures import build_roll_schedule, find_skipped_rolls
from barloom.plans.scratch import materialize
from barloom.plans.windows import daily_ticker_window


def count_event_faults(
    catalog: DataFrame, splits: DataFrame, dividends: DataFrame
) -> DataFrame:
    """Count invalid, duplicate and conflicting events per ticker and ``side_table``.

    Price adjustment skips ``unusable`` events, which lack a date or a positive value, but compounds
    duplicates (``repeated_rows``) and conflicting values on the same date (``clashing_dates``).
    ``beyond_bars`` counts events dated after the ticker's last bar, and is null if it has no bars.
    """
    group_keys = ["side_table", *INSTRUMENT_KEYS]
    splits = splits.selectExpr(
        "'splits' AS side_table", *INSTRUMENT_KEYS, "date", "ratio AS value"
    )
    events = splits.union(
        dividends.selectExpr("'dividends'", *INSTRUMENT_KEYS, "date", "amount")
    )
    counts_by_date = (
        events.groupBy(*group_keys, "date", "value")
        .agg(count("*").alias("copies"))
        .groupBy(*group_keys, "date")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            expr("sum(if(date IS NOT NULL AND value > 0, 0, copies)) AS unusable"),
        )
    )
    last_days = catalog.groupBy(INSTRUMENT_KEYS).agg(
        market_day(F.max("last_ts")).alias("last_day")
    )
    beyond_bars_sql = "sum(CASE WHEN date > last_day THEN copies WHEN last_day IS NOT NULL THEN 0 END)"
    return (
        counts_by_date.join(last_days, INSTRUMENT_KEYS, "left")
        .groupBy(group_keys)
        .agg(
            F.sum("copies").alias("rows"),
            F.sum("unusable").alias("unusable"),
            expr("sum(copies - variants) AS repeated_rows"),
            expr("count_if(variants > 1 AND date IS NOT NULL) AS clashing_dates"),
            expr(beyond_bars_sql).alias("beyond_bars"),
        )
    )


def confirm_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Validate each split against the unadjusted daily closes around its effective ``day``.

    ``jump`` is the previous close divided by that day's close, and should be near the split's
    ``ratio``. ``status`` is confirmed if it matches, dated_late or dated_early if the previous or
    next trading day's jump matches instead, and otherwise unconfirmed. Splits outside a series'
    history cannot be checked.
    """
    closes = get_daily_closes(
        select_bar_type(select_unadjusted_equities(bars), timeframe="1day"),
        INSTRUMENT_KEYS,
    )
    closes_with_splits = with_events(
        closes, aggregate_daily_splits(splits), [product("ratio").alias("ratio")]
    )
    daily_window = daily_ticker_window(*INSTRUMENT_KEYS)

    def matches_ratio(jump: Column) -> Column:
        """Check whether the log jump is within 50% of the log split ratio."""
        return F.abs(log(jump) - log("ratio")) < F.abs(log("ratio")) / 2

    status = (
        when(matches_ratio(col("jump")), "confirmed")
        .when(matches_ratio(lag("jump").over(daily_window)), "dated_late")
        .when(matches_ratio(lead("jump").over(daily_window)), "dated_early")
        .otherwise("unconfirmed")
    )
    return (
        closes_with_splits.withColumn(
            "jump", lag("close").over(daily_window) / col("close")
        )
        .select(*INSTRUMENT_KEYS, "day", "ratio", "jump", status.alias("status"))
        .filter("ratio != 1 AND jump IS NOT NULL")
    )


def audit_rolls(bars: DataFrame, contract_dates: DataFrame) -> DataFrame:
    """Validate each contract's active period against its own and the outgoing contract's bars.

    ``status`` is the first that applies:

    - no_bars: the contract has no bars.
    - starts_late: its bars begin after the roll.
    - ends_early: its bars end more than three days (a long weekend) before the next roll.
    - no_overlap: in ``unmeasured_timeframes``, the two contracts have no close at a common
      timestamp before the roll, so the price jump remains in the adjusted series.
    - ok: none of the above.

    The first three leave a gap in the continuous series.
    """
    contract_spans = (
        select_bar_type(bars, "futures", "UNADJUSTED")
        .groupBy(col("ticker").alias("contract"))
        .agg(
            market_day(F.min("ts")).alias("first_day"),
            market_day(F.max("ts")).alias("last_day"),
        )
    )
    schedule = materialize(build_roll_schedule(contract_dates))
    roll_keys = ["root", "valid_from"]
    skipped_rolls = (
        find_skipped_rolls(bars, schedule)
        .groupBy(roll_keys)
        .agg(
            array_join(sort_array(collect_list("timeframe")), " ").alias(
                "unmeasured_timeframes"
            )
        )
    )
    status = """CASE WHEN first_day IS NULL THEN 'no_bars'
                     WHEN first_day > valid_from THEN 'starts_late'
                     WHEN last_day < valid_to - 3 THEN 'ends_early'
                     WHEN unmeasured_timeframes IS NOT NULL THEN 'no_overlap'
                     ELSE 'ok' END AS status"""
    rolls = schedule.join(contract_spans, "contract", "left").join(
        skipped_rolls, roll_keys, "left"
    )
    detail_columns = [
        "contract",
        "outgoing",
        "first_day",
        "last_day",
        "unmeasured_timeframes",
    ]
    return rolls.selectExpr("root", "valid_from AS date", *detail_columns, status)
