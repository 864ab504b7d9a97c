"""Detect bars that were lost or modified outside a commit, and restore them from a backup.

The published digests are the source of truth here. In contrast, ``recover`` trusts the stored bars
and rebuilds their metadata.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barloom.functions.clock import market_month
from barloom.maintenance.guards import (
    require_unchanged,
    get_committed_version,
    find_inconsistent_partitions,
)
from barloom.plans.joins import lookup_join
from barloom.plans.scratch import materialize, written
from barloom.plans.session import session_settings
from barloom.store import digests
from barloom.store.bar_store import BarStore
from barloom.store.digests import MONTH_KEY
from barloom.store.periods import with_period

# Rows in corrupt files count as lost. Data read with this setting is then verified by digest.
_IGNORE_CORRUPT_FILES = {"spark.sql.files.ignoreCorruptFiles": "true"}
_FAULT_TYPE_EXPR = "CASE status WHEN 'added' THEN 'stray' WHEN 'dropped' THEN 'lost' ELSE 'altered' END"


def damaged_months(store: BarStore) -> DataFrame:
    """Scan all bars once and return each series' months that do not match the committed digests.

    ``fault`` is ``lost`` if no bar of the month can be read, ``stray`` if none was committed, and
    otherwise ``altered``. ``rows`` counts the bars committed and ``rows_found`` those read. Only
    digests are shuffled. Raises ``FileNotFoundError`` if the store has published no digests, and
    ``RuntimeError`` if a commit is in progress or needs ``recover``.
    """
    version = get_committed_version(store)
    if not store.catalog_table.has_details():
        raise FileNotFoundError(
            f"{store.root} has no digests to check its bars against"
        )
    with session_settings(store.spark, _IGNORE_CORRUPT_FILES):
        actual_digests = digests.month_digests(store.bars_with_origin())
        mismatched_months = materialize(
            digests.diff_nodes(actual_digests, store.month_digests(), MONTH_KEY)
        )
    require_unchanged(store, version)
    return mismatched_months.selectExpr(
        *MONTH_KEY,
        f"{_FAULT_TYPE_EXPR} AS fault",
        "rows_before AS rows",
        "rows AS rows_found",
    )


def restore(store: BarStore, backup: BarStore) -> DataFrame:
    """Repair a store's `damaged_months` from a backup, and return them with a ``restored`` flag.

    Only those months are copied, so the backup may be stale or corrupt in other months, and may
    have a different layout. ``stray`` months are dropped. A partition is rewritten only if its
    repaired bars match the committed digests exactly; otherwise its bars and digests are unchanged.
    """
    damaged = damaged_months(store)
    if damaged.isEmpty():
        return damaged.withColumn("restored", lit(True))
    partitions = materialize(store.folders_of(damaged, "month"))
    with store.staging() as staging:
        with session_settings(store.spark, _IGNORE_CORRUPT_FILES):
            intact_bars = _join_on_month(
                store.bars_with_origin(partitions), damaged, "left_anti"
            )
            months_to_restore = damaged.filter("fault != 'stray'")
            backup_bars = _join_on_month(
                backup.bars_with_origin(partitions), months_to_restore, "left_semi"
            )
            repaired_bars = written(
                intact_bars.unionByName(backup_bars), f"{staging.folder}/mended"
            )
        valid_partitions = materialize(
            partitions.subtract(
                find_inconsistent_partitions(store, repaired_bars, partitions)
            )
        )
        if not valid_partitions.isEmpty():
            staging.limit_to(valid_partitions)
            staging.hold(
                lookup_join(
                    with_period(repaired_bars),
                    valid_partitions,
                    valid_partitions.columns,
                    "left_semi",
                )
            )
            store.commit(staging)

    restored_partitions = valid_partitions.withColumn("restored", lit(True))
    report = with_period(damaged, "month").join(
        restored_partitions, valid_partitions.columns, "left"
    )
    return report.selectExpr(*damaged.columns, "nvl(restored, false) AS restored")


def _join_on_month(bars: DataFrame, months: DataFrame, how: str) -> DataFrame:
    bars_with_month = bars.withColumn("month", market_month())
    return lookup_join(bars_with_month, months.select(MONTH_KEY), MONTH_KEY, how).drop(
        "month"
    )
