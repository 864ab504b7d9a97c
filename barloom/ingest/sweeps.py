"""Sweeps: ingest the landed archives that a bundle requests, skipping up-to-date data."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    when,
)

from barloom.ingest import logs
from barloom.ingest.archives import file_archives, first_rejected_position
from barloom.ingest.side_tables import load_events, load_served
from barloom.model import BAR_TYPE_KEYS
from barloom.operators.bundles import Bundle, build_load_plan, get_plan_status
from barloom.plans.joins import lookup_join
from barloom.plans.ranks import with_rank
from barloom.plans.scratch import materialize, materialize_with_metrics
from barloom.plans.session import run_concurrently
from barloom.sources import files
from barloom.sources.metafiles import EVENT_LAYOUTS
from barloom.sources.tables import create_empty_table
from barloom.store.bar_store import BarStore
from barloom.store.snapshots import SnapshotTable

_REQUESTED_SCHEMA = "archive_id bigint, catalog_version bigint"
_ATTEMPTED_SCHEMA = (
    "asset_type string, kind string, served_on date, refused_files bigint"
)
_STORED_SCHEMA = (
    "asset_type string, kind string, rows bigint, tickers bigint, last_date date"
)


@dataclass(frozen=True)
class Swept:
    """Result of a sweep run. Truthy only if no requested work is outstanding.

    Unless the run was ``stopped`` by a rejected archive, ``side_tables`` has one row per bundle
    and requested side table: the ``outcome`` (``filed``, ``refused`` or ``absent``), the
    ``served_on`` date of the loaded file, the number of ``refused_files``, and the ``rows``,
    ``tickers`` and ``last_date`` stored after the run. ``lacking`` lists the side tables that were
    not loaded.
    """

    stopped: bool
    side_tables: DataFrame | None = None
    lacking: tuple[str, ...] = ()

    def __bool__(self) -> bool:
        return not self.stopped and not self.lacking

    def require_side_tables(self) -> None:
        """Raise ``FileNotFoundError`` if a requested side table was not loaded."""
        if self.lacking:
            raise FileNotFoundError(
                f"the bars are filed, but not: {', '.join(self.lacking)}"
            )


def sweep_bundle(
    store: BarStore,
    bundle: Bundle,
    archives: DataFrame,
    published_date: date,
    *,
    refresh: bool = False,
    served: DataFrame | None = None,
) -> DataFrame:
    """Ingest one bundle's archives in plan order, stopping at the first rejected archive.

    A slice whose latest bar is on or after ``published_date`` is ``skipped`` unless ``refresh`` is
    set. Archives ingested before a rejection stay committed, and all later ones are
    ``not_reached``. A sweep that completes also loads the bundle's side tables from ``served``, as
    ``sweep_bundles`` does, and raises ``FileNotFoundError`` if any of them has no valid file.

    Returns the ``position`` and ``outcome`` of every archive that matches the plan.
    """
    bundles = bundle.to_table(store.spark, published_date, refresh)
    matched = materialize(
        _match_plan_to_archives(get_plan_status(bundles, store.catalog()), archives)
    )
    planned = with_rank(
        matched, ["bundle_id"], ["step", "kind", "selector", "archive_id"]
    )
    planned = planned.selectExpr("rank AS position", "archive_id", "must_load")

    to_load = lookup_join(archives, planned.filter("must_load"), ["archive_id"])
    outcomes = file_archives(store, to_load, order_by="position", stop_at_refusal=True)
    rejected_position = first_rejected_position(outcomes)
    if rejected_position is None:
        _sweep_side_tables(store, bundles, served).require_side_tables()

    skip_outcome = when(
        col("position") > lit(rejected_position), "not_reached"
    ).otherwise("skipped")
    up_to_date = planned.filter("NOT must_load").select(
        "position", "archive_id", skip_outcome.alias("outcome")
    )
    return outcomes.unionByName(up_to_date, allowMissingColumns=True)


def sweep_bundles(
    store: BarStore,
    bundles: DataFrame,
    archives: DataFrame,
    served: DataFrame | None,
    name: str,
    *,
    stop_at_refusal: bool = False,
) -> Swept:
    """Run or resume the sweep called ``name`` over a DataFrame of bundles.

    The first run determines which archives to load and persists that list in the store, because a
    partially loaded slice would look up to date if the list were recomputed. Each run ingests, by
    ``archive_id``, the listed archives not attempted since then. A sweep with a new name therefore
    retries archives that earlier sweeps ingested or rejected.

    The run that completes replaces the side tables requested by the bundles. ``served`` contains
    either their files, as returned by ``landed_metafiles``, or already extracted metafile lines.

    With ``stop_at_refusal``, a rejected archive ends the run so that it can be inspected, and the
    next run resumes after it. Otherwise, a single run is equivalent to that sequence of restarts.
    In both cases, ``logs.archive_outcomes`` records the rejected archives and the reasons.
    """
    partition_dir = files.partition_folder("name", name)
    requested = SnapshotTable(
        store.spark, f"{store.root}/sweeps/{partition_dir}", _REQUESTED_SCHEMA
    )
    if not requested.exists():
        to_load = get_plan_status(bundles, store.catalog()).filter("must_load")
        version_expr = f"{store.catalog_table.current_version()}L AS catalog_version"
        requested.replace(
            _match_plan_to_archives(to_load, archives)
            .selectExpr("archive_id", version_expr)
            .distinct()
        )

    if first_requested := requested.read().first():
        attempted = logs.archive_outcomes(store, after=first_requested.catalog_version)
        pending_ids = (
            requested.read()
            .join(attempted, "archive_id", "left_anti")
            .select("archive_id")
        )
        pending = lookup_join(archives, pending_ids, ["archive_id"], "left_semi")
        outcomes = file_archives(store, pending, stop_at_refusal=stop_at_refusal)
        if stop_at_refusal and first_rejected_position(outcomes) is not None:
            return Swept(stopped=True)
    return _sweep_side_tables(store, bundles, served)


def _match_plan_to_archives(plan: DataFrame, archives: DataFrame) -> DataFrame:
    """Join each plan row to the ``archive_id`` of every matching archive."""
    candidates = archives.filter("kind != 'bars' OR period = 'full'").selectExpr(
        "archive_id",
        "kind",
        *BAR_TYPE_KEYS,
        "if(kind = 'bars', upper(coalesce(ticker_range, '')), selector) AS selector",
    )
    return candidates.join(plan, ["kind", *BAR_TYPE_KEYS, "selector"])


def _sweep_side_tables(
    store: BarStore, bundles: DataFrame, served: DataFrame | None
) -> Swept:
    table_keys = ["asset_type", "kind"]
    requested, [tables] = materialize_with_metrics(
        build_load_plan(bundles)
        .filter(col("kind").isin(*EVENT_LAYOUTS))
        .select("bundle_id", *table_keys),
        collect_set(struct(*table_keys)),
    )
    kinds = sorted({table.kind for table in tables})
    statuses_by_kind = {}

    def load_kind(kind: str) -> None:
        is_requested = col("asset_type").isin(
            [table.asset_type for table in tables if table.kind == kind]
        )
        loader = load_events if "line" in served.columns else load_served
        statuses_by_kind[kind] = loader(store, served.filter(is_requested), kind)

    if served is not None and kinds:
        run_concurrently(store.spark, *(partial(load_kind, kind) for kind in kinds))

    load_stats, table_stats = (
        create_empty_table(store.spark, schema)
        for schema in (_ATTEMPTED_SCHEMA, _STORED_SCHEMA)
    )
    for kind in kinds:
        layout = EVENT_LAYOUTS[kind]
        group_keys = ["asset_type", lit(kind)]
        if kind in statuses_by_kind:
            grouped_statuses = statuses_by_kind[kind].groupBy(*group_keys)
            snapshot_date = expr("max(if(status = 'loaded', served_on, NULL))")
            rejected_count = expr("count_if(status IN ('damaged', 'empty'))")
            load_stats = load_stats.union(
                grouped_statuses.agg(snapshot_date, rejected_count)
            )
        grouped_rows = (
            store.side_table(layout.table).read_or_empty().groupBy(*group_keys)
        )
        table_stats = table_stats.union(
            grouped_rows.agg(count("*"), count_distinct(layout.owner), F.max("date"))
        )

    report = (
        requested.join(load_stats, table_keys, "left")
        .join(table_stats, table_keys, "left")
        .selectExpr(
            "bundle_id",
            *table_keys,
            "nvl2(served_on, 'filed', nvl2(refused_files, 'refused', 'absent')) AS outcome",
            "served_on",
            *(
                f"nvl({count_col}, 0) AS {count_col}"
                for count_col in ("refused_files", "rows", "tickers")
            ),
            "last_date",
        )
    )
    missing_expr = "if(outcome = 'filed', NULL, format_string('%s %s (%s)', asset_type, kind, outcome))"
    report, [missing_tables] = materialize_with_metrics(
        report, collect_set(expr(missing_expr))
    )
    return Swept(
        stopped=False, side_tables=report, lacking=tuple(sorted(missing_tables))
    )
