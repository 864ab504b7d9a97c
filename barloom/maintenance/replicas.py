"""Incremental replication: compare two stores by digest and copy only the differences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from barloom.ingest.recovery import recover_if_needed
from barloom.model import SERIES_KEYS
from barloom.maintenance.guards import (
    require_consistent_partitions,
    require_unchanged,
    get_committed_version,
)
from barloom.plans.scratch import materialize
from barloom.store import digests
from barloom.store.bar_store import BarStore
from barloom.store.snapshots import SnapshotTable


def changed_months(primary: BarStore, replica: BarStore) -> DataFrame:
    """Return the months of each series that differ between two stores, without reading any bars.

    Series are compared first, and months only within those that differ. ``status`` is ``added`` for
    a month that only the primary has, ``dropped`` for one that only the replica has, or
    ``changed``. ``rows_before`` counts the replica's bars and ``rows`` the primary's.
    """
    changed_series = digests.diff_nodes(
        primary.series_digests(), replica.series_digests(), SERIES_KEYS
    )
    changed_series = materialize(changed_series.select(SERIES_KEYS))
    primary_digests = primary.month_digests(changed_series)
    replica_digests = replica.month_digests(changed_series)
    return digests.diff_nodes(primary_digests, replica_digests, digests.MONTH_KEY)


def sync_replica(primary: BarStore, replica: BarStore) -> DataFrame:
    """Sync the replica's bars to match the primary exactly, and return the months that differed.

    Only replica partitions containing a changed month are rewritten: periods if it is partitioned
    by period, otherwise whole series. The stores may have different layouts. Logs are not copied,
    and side tables are handled by `sync_side_tables`.

    To avoid accidentally corrupting a backup, this raises ``FileNotFoundError`` if the primary was
    never written. It raises ``RuntimeError`` if a commit to the primary is in progress or needs
    ``recover``, or if the bars to be copied do not match the primary's digests.
    """
    version = get_committed_version(primary)
    recover_if_needed(replica)
    month_diffs = materialize(changed_months(primary, replica))
    if not month_diffs.isEmpty():
        with replica.staging() as staging:
            partitions = staging.limit_to(replica.folders_of(month_diffs, "month"))
            staged_bars = staging.hold(primary.bars_with_origin(partitions))
            require_unchanged(primary, version)
            require_consistent_partitions(primary, staged_bars, partitions)
            replica.commit(staging)
    return month_diffs


def sync_side_tables(primary: BarStore, replica: BarStore) -> list[str]:
    """Copy side tables that are missing or different in the replica, and return their names.

    Tables are compared by schema and content, ignoring row order. Replica-only tables are kept.
    """
    copied_names = []
    for name, table in primary.side_tables().items():
        if table.exists():
            primary_df = table.read()
            replica_table = SnapshotTable(
                replica.spark, f"{replica.root}/{name}", table.schema
            )
            if not replica_table.exists() or _fingerprint(
                replica_table.read()
            ) != _fingerprint(primary_df):
                replica_table.replace(primary_df)
                copied_names.append(name)
    return copied_names


def _fingerprint(df: DataFrame) -> tuple:
    # Serialize to JSON so the hash covers each value's column name as well as the value.
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(28, 0)")
    return df.dtypes, *df.agg(count("*"), F.sum(row_hash)).first()
