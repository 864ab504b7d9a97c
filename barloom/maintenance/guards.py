"""Precondition checks run before copying bars, so maintenance never propagates corruption."""

from pyspark.sql import DataFrame

from barloom.store import digests
from barloom.store.bar_store import BarStore
from barloom.store.periods import with_period


def get_committed_version(store: BarStore) -> int:
    """Return the latest version, checking that the store exists and has no incomplete commit."""
    if not store.catalog_table.exists():
        raise FileNotFoundError(f"there is no store at {store.root}")
    version = store.catalog_table.current_version()
    require_unchanged(store, version)
    return version


def require_unchanged(store: BarStore, version: int) -> None:
    """Raise ``RuntimeError`` if a commit has modified the bars since ``version``."""
    if store.failed_commits() or store.catalog_table.current_version() != version:
        raise RuntimeError(f"a commit to {store.root} is running or has failed")


def find_inconsistent_partitions(
    store: BarStore, bars: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Return the partitions (series or periods) where ``bars`` do not match the committed digests."""
    actual_digests = digests.month_digests(bars)
    committed_digests = store.month_digests(partitions)
    mismatched_months = with_period(
        digests.diff_nodes(actual_digests, committed_digests, digests.MONTH_KEY),
        "month",
    )
    return partitions.join(mismatched_months, partitions.columns, "left_semi")


def require_consistent_partitions(
    store: BarStore, bars: DataFrame, partitions: DataFrame
) -> None:
    """Raise ``RuntimeError`` naming the first result of `find_inconsistent_partitions`, if any."""
    if (
        partition := find_inconsistent_partitions(store, bars, partitions).first()
    ) is not None:
        partition_name = "/".join(map(str, partition))
        raise RuntimeError(
            f"the bars of {partition_name} in {store.root} are damaged; restore them first"
        )
