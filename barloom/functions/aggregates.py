"""Aggregate expressions that select values by timestamp.

Bars have no unique key and may share a timestamp, so ``first``, ``last`` and ``max_by`` would
depend on row order. These aggregates break ties on the value and support map-side aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr


def timestamped_value(col_name: str) -> Column:
    """Return a ``(ts, value)`` struct that sorts by time first, or null if the value is null."""
    return expr(
        f"if({col_name} IS NULL, NULL, named_struct('ts', ts, 'value', {col_name}))"
    )


def earliest_value(col_name: str) -> Column:
    """Return the non-null value with the earliest ``ts``, breaking ties by lowest value."""
    return F.min(timestamped_value(col_name))["value"]


def latest_value(col_name: str) -> Column:
    """Return the non-null value with the latest ``ts``, breaking ties by highest value."""
    return F.max(timestamped_value(col_name))["value"]


def span() -> list[Column]:
    """Return aggregates for a group's first timestamp, last timestamp and row count."""
    return [
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("rows"),
    ]


def merged_span() -> list[Column]:
    """Return aggregates that merge rows already aggregated by ``span``."""
    return [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("rows").alias("rows"),
    ]
