"""Store consistency checks and recovery from failed commits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    max_by,
    struct,
    when,
)

from barloom.functions.aggregates import merged_span, span
from barloom.ingest.admission import IS_CONFLICT, span_status
from barloom.model import SERIES_KEYS, SPAN_COLUMNS
from barloom.operators.catalog import compute_series_spans
from barloom.plans.joins import lookup_join
from barloom.plans.scratch import materialize
from barloom.sources.tables import create_empty_table
from barloom.store import digests
from barloom.store.bar_store import BarStore

_COPY_COLUMNS = [*SPAN_COLUMNS, "delivery_id", "version"]
_IS_DUPLICATED = "copies > 1 AND NOT restored"


def catalog_faults(store: BarStore) -> DataFrame:
    """Return the series whose catalog entry does not match the stored bars.

    Each row has the catalog span, the actual span (``found_`` columns) and a ``fault``:
    ``bars_missing``, ``not_in_catalog``, ``span_differs`` or ``content_differs``. The result is
    empty for a consistent store. Use ``recover`` to repair the faults.
    """
    actual_span_cols = [f"found_{name}" for name in SPAN_COLUMNS]
    series_digests = digests.roll_up(
        digests.month_digests(store.bars_with_origin()), SERIES_KEYS
    )
    actual = series_digests.select(*SERIES_KEYS, *SPAN_COLUMNS, "digest").toDF(
        *SERIES_KEYS, *actual_span_cols, "found_digest"
    )
    fault = (
        when(col("found_rows").isNull(), "bars_missing")
        .when(col("rows").isNull(), "not_in_catalog")
        .when(struct(*SPAN_COLUMNS) != struct(*actual_span_cols), "span_differs")
        .when(col("digest") != col("found_digest"), "content_differs")
    )
    joined = store.catalog_table.read_or_empty().join(actual, SERIES_KEYS, "full")
    return joined.select(
        *SERIES_KEYS, *SPAN_COLUMNS, *actual_span_cols, fault.alias("fault")
    ).filter("fault IS NOT NULL")


def recover(store: BarStore) -> DataFrame:
    """Deduplicate each series to a single copy and rebuild the catalog from the stored bars.

    Every bar carries the version of the commit that wrote it, which distinguishes coexisting
    copies of a series. The latest copy that continues the oldest one is kept, so a truncated copy
    is rolled back. A partially applied commit is completed from its staging directory, which also
    restores any series whose directory it had already deleted. Safe to run at any time.

    A single scan of the store computes the statistics for both copy selection and the new catalog.
    Only series with multiple copies are read a second time.

    A store partitioned by period accepts no commit on top of a failed one, so the failed commit is
    simply replayed.

    Returns one row per series with ``rows_found`` before recovery, the span after recovery, and
    ``repaired``, which is true if the series now has a copy unknown to the published catalog. A
    series with no remaining copy has zero ``rows``; it is removed from the catalog and must be
    ingested again.
    """
    if store.by_period:
        return _recover_periods(store)
    catalog_version = store.catalog_table.current_version()
    stored_bars = store.bars_with_origin()
    failed_commits = store.failed_commits()
    month_digests = materialize(digests.month_digests(stored_bars, "version"))
    staged_bars = create_empty_table(store.spark, stored_bars.schema)
    for version, failed_commit in failed_commits.items():
        staged_bars = staged_bars.unionByName(
            failed_commit.bars().withColumn("version", lit(version))
        )
    staged_copies = _aggregate_copies(staged_bars, span()).groupBy(SERIES_KEYS)
    staged_copies = staged_copies.agg(
        max_by(struct(*_COPY_COLUMNS), "version").alias("spare")
    )
    restore_condition = f"""nvl(
        if(spare.version > {catalog_version},
           NOT (found.version <=> spare.version AND found.rows = spare.rows),
           found IS NULL AND spare.last_ts >= held_last_ts),
        false)"""
    series = materialize(
        _select_best_copies(month_digests)
        .join(staged_copies, SERIES_KEYS, "full")
        .join(
            store.catalog().selectExpr(*SERIES_KEYS, "last_ts AS held_last_ts"),
            SERIES_KEYS,
            "full",
        )
        .withColumn("restored", expr(restore_condition))
        .withColumn("kept", expr("if(restored, spare, found)"))
        .filter("kept IS NOT NULL OR held_last_ts IS NOT NULL")
    )

    def filter_to_selected_copies(df: DataFrame, condition: str) -> DataFrame:
        selected = series.filter(condition).selectExpr(
            *SERIES_KEYS, "oldest", "kept.version AS kept"
        )
        return lookup_join(
            df, selected, SERIES_KEYS, "left_semi", expr("nvl(version, oldest) = kept")
        )

    deduplicated_bars = filter_to_selected_copies(
        store.bars_with_origin(series.filter(_IS_DUPLICATED)), _IS_DUPLICATED
    )
    restored_bars = filter_to_selected_copies(staged_bars, "restored")
    retained_digests = digests.roll_up(
        filter_to_selected_copies(month_digests, "NOT restored"), digests.MONTH_KEY
    )
    with store.staging() as staging:
        staging.hold(deduplicated_bars.unionByName(restored_bars))
        store.remeasure(
            staging, retained_digests.unionByName(digests.month_digests(restored_bars))
        )
    for failed_commit in failed_commits.values():
        failed_commit.retire()
    return series.selectExpr(
        *SERIES_KEYS,
        "nvl(rows_found, 0) AS rows_found",
        "kept.first_ts",
        "kept.last_ts",
        "nvl(kept.rows, 0) AS rows",
        f"restored OR nvl(kept.version > {catalog_version}, false) AS repaired",
    )


def recover_if_needed(store: BarStore) -> None:
    """Run recovery if any commit failed. Call this before a job that depends on the stored bars."""
    if store.failed_commits():
        recover(store)


def _recover_periods(store: BarStore) -> DataFrame:
    catalog_digests = store.catalog_table.read_or_empty().selectExpr(
        *SERIES_KEYS, "digest AS known_digest"
    )
    row_counts = compute_series_spans(store.bars_with_origin()).selectExpr(
        *SERIES_KEYS, "rows AS rows_found"
    )
    before_recovery = materialize(catalog_digests.join(row_counts, SERIES_KEYS, "full"))
    store.finish_failed_commits()
    repaired_expr = (
        "rows IS NOT NULL AND (digest, rows) != (known_digest, rows_found) AS repaired"
    )
    joined = before_recovery.join(store.series_digests(), SERIES_KEYS, "full")
    return joined.selectExpr(
        *SERIES_KEYS, "rows_found", *SPAN_COLUMNS, repaired_expr
    ).fillna(0, ["rows_found", "rows"])


def _aggregate_copies(df: DataFrame, agg_exprs: list[Column]) -> DataFrame:
    return df.groupBy(*SERIES_KEYS, "version").agg(
        *agg_exprs, F.max("delivery_id").alias("delivery_id")
    )


def _select_best_copies(month_digests: DataFrame) -> DataFrame:
    """Select the latest non-conflicting copy of each stored series as ``found``.

    Appended bars are assigned to the ``oldest`` version.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    version = coalesce("version", F.min("version").over(series_window), lit(0))
    copies = _aggregate_copies(
        _aggregate_copies(month_digests, merged_span()).withColumn("version", version),
        merged_span(),
    )
    oldest_span = {
        f"held_{name}": first(name).over(series_window.orderBy("version"))
        for name in SPAN_COLUMNS
    }
    valid_version = expr(f"if({IS_CONFLICT}, NULL, version)")
    return (
        copies.withColumns(oldest_span)
        .withColumn("status", span_status())
        .groupBy(SERIES_KEYS)
        .agg(
            count("*").alias("copies"),
            F.sum("rows").alias("rows_found"),
            F.min("version").alias("oldest"),
            max_by(struct(*_COPY_COLUMNS), valid_version).alias("found"),
        )
    )
