"""Commit parsed bars to a store by replacing full series or upserting increments."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barloom.ingest import logs
from barloom.ingest.admission import validate_deliveries, compare_with_catalog
from barloom.ingest.recovery import recover_if_needed
from barloom.model import RAW_ADJUSTMENTS, SERIES_KEYS
from barloom.operators.catalog import compute_series_spans
from barloom.plans.joins import lookup_join
from barloom.plans.scratch import written
from barloom.store.bar_store import BarStore
from barloom.store.staging import StagingArea

_BAR_KEYS = ["ts", *SERIES_KEYS]


def file_batches(
    store: BarStore, batches: DataFrame, on_conflict: str = "refuse"
) -> DataFrame:
    """Ingest staged bars in ``batch_id`` order, each batch atomically.

    An accepted batch's series replace the stored ones. ``on_conflict="replace"`` accepts every
    batch, e.g. when a full history must overwrite a previously ingested week. Returns the verdicts
    from ``validate_deliveries``.
    """
    with store.staging() as staging:
        bars = staging.hold(batches.withColumnRenamed("batch_id", "delivery_id"))
        spans = compute_series_spans(bars, "delivery_id").withColumn(
            "position", col("delivery_id")
        )
        verdicts = validate_deliveries(spans, store.catalog(), on_conflict)
        commit_accepted(store, staging, verdicts)
    return verdicts


def commit_accepted(
    store: BarStore,
    staging: StagingArea,
    verdicts: DataFrame,
    extra_logs: Mapping[str, DataFrame] | None = None,
) -> None:
    """Commit the latest accepted copy of each series. Earlier copies are never written."""
    staging.choose(verdicts.filter("wins"))
    store.commit(staging, {logs.VERDICTS_LOG: verdicts, **(extra_logs or {})})


def merge_increments(store: BarStore, batches: DataFrame) -> None:
    """Upsert daily, weekly or monthly increments by timestamp, without reloading full histories.

    For each series and timestamp, rows with the highest ``batch_id`` replace all others. An
    increment that starts after its series' last bar is appended, leaving existing files unchanged.
    An overlapping increment rewrites its series, or only the affected periods if the store is
    partitioned by period. Increments to restated series are rejected and logged, because merging
    them would mix two price bases.

    A merge depends on the stored bars, so it first recovers the store from any failed commit.
    """
    recover_if_needed(store)
    is_raw = col("adjustment").isin(*RAW_ADJUSTMENTS)
    incoming = batches.filter(is_raw).withColumnRenamed("batch_id", "delivery_id")
    latest_deliveries = incoming.groupBy(_BAR_KEYS).agg(
        F.max("delivery_id").alias("delivery_id")
    )
    latest_bars = written(
        incoming.join(latest_deliveries, [*_BAR_KEYS, "delivery_id"], "left_semi")
    )
    spans = compare_with_catalog(compute_series_spans(latest_bars), store.catalog())
    overlaps = "nvl(first_ts <= held_last_ts, false) AS overlaps"
    flagged_bars = lookup_join(
        latest_bars, spans.selectExpr(*SERIES_KEYS, overlaps), SERIES_KEYS
    )
    upserts = flagged_bars.filter("overlaps").drop("overlaps")
    rejection_logs = {
        logs.REJECTED_INCREMENTS_LOG: compute_series_spans(
            batches.filter(~is_raw), "batch_id"
        )
    }
    with store.staging() as staging:
        affected_partitions = staging.limit_to(store.folders_of(upserts))
        stored_bars = store.bars_with_origin(affected_partitions).drop("version")
        staging.hold(
            stored_bars.join(upserts, _BAR_KEYS, "left_anti").unionByName(upserts)
        )
        store.commit(staging, rejection_logs, flagged_bars.filter("NOT overlaps"))
