"""Conflict validation for incoming deliveries.

A delivery (an archive or a staged batch) contains a full copy of each of its series. A copy may
replace the stored series only if it has the same start timestamp and ends no earlier; otherwise it
is a different history under the same key. A single conflict rejects the entire delivery.

Validation uses only spans (time ranges), one row per delivery and series, and never reads bars.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    last,
    lit,
    max_by,
    struct,
    when,
)

from barloom import model
from barloom.model import SERIES_KEYS, SPAN_COLUMNS
from barloom.plans.scratch import materialize, materialize_with_metrics
from barloom.plans.windows import ticker_window

STORED_SPAN = [f"held_{name}" for name in SPAN_COLUMNS]
IS_CONFLICT = "status IN ('conflict_start', 'conflict_end')"
CONFLICT_POLICIES = ("refuse", "replace")


def span_status() -> Column:
    """Classify an incoming span against the stored span, ignoring row counts and prices."""
    return expr("""CASE WHEN held_first_ts IS NULL THEN 'new'
                WHEN first_ts != held_first_ts THEN 'conflict_start'
                WHEN last_ts < held_last_ts THEN 'conflict_end'
                WHEN last_ts = held_last_ts THEN 'same'
                ELSE 'extended' END""")


def compare_with_catalog(spans: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join incoming spans to the catalog's spans by series and add their ``status``."""
    stored_spans = catalog.select(*SERIES_KEYS, *SPAN_COLUMNS).toDF(
        *SERIES_KEYS, *STORED_SPAN
    )
    return spans.join(stored_spans, SERIES_KEYS, "left").withColumn(
        "status", span_status()
    )


def preview_batches(spans: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate each ``batch_id``'s spans against the catalog only, as if it were ingested next."""
    compared = materialize(compare_with_catalog(spans, catalog))
    batches = compared.groupBy("batch_id").agg(
        expr(f"NOT any({IS_CONFLICT}) AS batch_accepted")
    )
    return compared.join(batches, "batch_id").select(
        "batch_id",
        *SERIES_KEYS,
        *SPAN_COLUMNS,
        *STORED_SPAN,
        "status",
        "batch_accepted",
    )


def validate_deliveries(
    spans: DataFrame, catalog: DataFrame, on_conflict: str = "refuse"
) -> DataFrame:
    """Validate deliveries as if they were ingested sequentially in ``position`` order.

    ``spans`` contains ``delivery_id``, ``position``, the series keys and the span columns. Adds the
    span stored at that point in the sequence, the ``status`` and whether the delivery is
    ``accepted``. ``on_conflict="replace"`` accepts every delivery. The ``wins`` column flags the
    latest accepted copy of each series.
    """
    model.require_one_of(on_conflict, CONFLICT_POLICIES, "on_conflict")
    spans = compare_with_catalog(spans, catalog)
    if on_conflict == "replace":
        verdicts = materialize(
            _check_conflicts_in_order(spans.withColumn("accepted", lit(True)))
        )
    else:
        verdicts = _resolve_verdicts(spans)
    return verdicts.drop("clashes")


def mark_latest_accepted(spans: DataFrame) -> DataFrame:
    """Set ``wins`` on the latest ``accepted`` copy of each series in the input."""
    position = when(col("accepted"), col("position"))
    last_accepted = max_by("delivery_id", position).over(ticker_window(*SERIES_KEYS))
    return spans.withColumn("wins", last_accepted.eqNullSafe(col("delivery_id")))


def _resolve_verdicts(spans: DataFrame) -> DataFrame:
    """Resolve all delivery verdicts by fixed-point iteration, starting from catalog conflicts.

    Each verdict depends on the earlier ones. If a pass rejects too few deliveries, the extra
    accepted copies make the next pass reject too many, which in turn makes the following pass
    reject too few. The passes converge from both sides and stop when no verdict changes. The number
    of passes is the length of the longest chain of dependent rejections, regardless of the number
    of deliveries.
    """
    is_rejected = bool_or("clashes").over(Window.partitionBy("delivery_id"))
    baseline_columns = {name: col(f"filed.{name}") for name in (*STORED_SPAN, "status")}
    verdicts = spans.withColumns(
        {"clashes": expr(IS_CONFLICT), "filed": struct(*baseline_columns)}
    )
    verdicts = verdicts.withColumn("refused", is_rejected)
    changed = True
    while changed:
        provisional = verdicts.withColumns(
            {**baseline_columns, "accepted": ~col("refused")}
        )
        verdicts, [changed] = materialize_with_metrics(
            _check_conflicts_in_order(provisional).withColumn("refused", is_rejected),
            expr("any(accepted = refused)"),
        )
    return verdicts.drop("filed", "refused")


def _check_conflicts_in_order(spans: DataFrame) -> DataFrame:
    """Check each span against the catalog and all earlier spans marked ``accepted``.

    Updates the stored span and ``status`` as of each row's position. ``clashes`` flags a conflict
    with any of those spans, which converges faster on long sequences than checking only the latest.
    """
    series_window = ticker_window(*SERIES_KEYS).orderBy("position")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)

    def if_accepted(name: str) -> Column:
        return when(col("accepted"), col(name))

    has_conflict = (
        expr(IS_CONFLICT)
        | (F.min(if_accepted("first_ts")).over(preceding_window) != col("first_ts"))
        | (F.max(if_accepted("first_ts")).over(preceding_window) != col("first_ts"))
        | (F.max(if_accepted("last_ts")).over(preceding_window) > col("last_ts"))
    )
    stored_span = {
        stored_name: coalesce(
            last(if_accepted(name), ignorenulls=True).over(preceding_window),
            stored_name,
        )
        for name, stored_name in zip(SPAN_COLUMNS, STORED_SPAN)
    }
    compared = spans.withColumns(
        {**stored_span, "clashes": has_conflict.eqNullSafe(True)}
    )
    return mark_latest_accepted(compared).withColumn("status", span_status())
