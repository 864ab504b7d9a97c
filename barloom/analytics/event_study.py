"""Event studies: abnormal stock returns around events, relative to a market model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lead,
    regr_intercept,
    regr_slope,
    stddev,
    struct,
)

from barloom.model import INSTRUMENT_KEYS
from barloom.operators.closes import with_events
from barloom.plans.joins import lookup_join
from barloom.plans.scratch import written
from barloom.plans.windows import daily_ticker_window

_ACTION_FILTERS = {
    "split": "ratio > 1",
    "reverse_split": "ratio > 0 AND ratio < 1",
    "dividend": "amount > 0",
}


def with_action_kinds(
    returns: DataFrame, splits: DataFrame, dividends: DataFrame
) -> DataFrame:
    """Tag each ``total_returns`` row with the ``kinds`` of corporate action in its period."""
    actions = splits.unionByName(dividends, allowMissingColumns=True).filter(
        "date IS NOT NULL"
    )
    daily_actions = actions.groupBy(*INSTRUMENT_KEYS, col("date").alias("day")).agg(
        *(
            expr(f"max(if({predicate}, date, NULL)) AS {kind}")
            for kind, predicate in _ACTION_FILTERS.items()
        )
    )
    periods = returns.selectExpr(
        *INSTRUMENT_KEYS, "day", "total_return", "previous_day AS since"
    )
    kinds_sql = ", ".join(
        f"if({kind} > since, '{kind}', NULL)" for kind in _ACTION_FILTERS
    )
    return with_events(
        periods, daily_actions, [F.max(kind).alias(kind) for kind in _ACTION_FILTERS]
    ).selectExpr(
        *INSTRUMENT_KEYS,
        "day",
        "total_return",
        f"array_compact(array({kinds_sql})) AS kinds",
    )


def compute_abnormal_returns(
    returns: DataFrame, max_offset: int = 5, lookback: int = 120, min_history: int = 20
) -> DataFrame:
    """Compute ``abnormal`` returns per event, ``kind`` and ``day_offset`` within ``max_offset``.

    ``returns`` has one ``total_return`` per instrument and day, with that day's event ``kinds``.
    Offsets count an instrument's own rows, and the market return is the equal-weighted daily mean.
    Each event's market model is fitted by OLS on the ``lookback`` returns before its event window.
    Events with fewer than ``min_history`` such returns, or a constant market return, are dropped.
    """
    returns = written(returns)
    market = returns.groupBy("day").agg(avg("total_return").alias("market"))
    day_window = daily_ticker_window(*INSTRUMENT_KEYS)
    estimation_window = day_window.rowsBetween(-max_offset - lookback, -max_offset - 1)
    observation = struct("total_return", "market")
    event_returns = [
        lead(observation, offset).over(day_window)
        for offset in range(-max_offset, max_offset + 1)
    ]
    fitted = lookup_join(returns, market, ["day"]).select(
        *INSTRUMENT_KEYS,
        "day",
        "kinds",
        regr_slope("total_return", "market").over(estimation_window).alias("beta"),
        regr_intercept("total_return", "market").over(estimation_window).alias("alpha"),
        (count("*").over(estimation_window) >= min_history).alias("has_history"),
        (
            F.min("market").over(estimation_window)
            < F.max("market").over(estimation_window)
        ).alias("market_moved"),
        array(event_returns).alias("around"),
    )
    return (
        fitted.filter("has_history AND market_moved")
        .selectExpr("*", "explode(kinds) AS kind")
        .selectExpr("*", "posexplode(around) AS (place, point)")
        .filter("point IS NOT NULL")
        .selectExpr(
            *INSTRUMENT_KEYS,
            "day",
            "kind",
            f"place - {max_offset} AS day_offset",
            "point.total_return - alpha - beta * point.market AS abnormal",
        )
    )


def summarize_abnormal_returns(abnormal_returns: DataFrame) -> DataFrame:
    """Compute the event count, mean, standard deviation and cumulative mean per kind and offset."""
    window_sql = "PARTITION BY kind ORDER BY day_offset"
    return (
        abnormal_returns.groupBy("kind", "day_offset")
        .agg(
            count("*").alias("events"),
            avg("abnormal").alias("mean_abnormal"),
            stddev("abnormal").alias("stddev_abnormal"),
        )
        .selectExpr(
            "*", f"sum(mean_abnormal) OVER ({window_sql}) AS cumulative_abnormal"
        )
    )
