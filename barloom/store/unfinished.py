"""Consistent reads of a store that has unfinished commits.

Spark deletes a partition before moving in its replacement, so an interrupted commit can leave a
series partial or missing. Its sealed staging area is complete and is read instead of those partitions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from barloom.model import SERIES_KEYS
from barloom.operators.catalog import compute_series_spans
from barloom.plans.joins import lookup_join
from barloom.store.periods import with_period
from barloom.store.staging import StagingArea


def overlay_unfinished_commits(
    stored: DataFrame,
    commits: Mapping[int, StagingArea],
    published_version: int,
    catalog: DataFrame,
) -> DataFrame:
    """Overlay the bars staged by unfinished ``commits`` on the ``stored`` bars.

    A commit later than ``published_version`` overrides every partition it targets. An earlier
    commit has been superseded and only supplies the series that it left without bars.
    """
    superseded_versions = sorted(
        (version for version in commits if version < published_version), reverse=True
    )
    for version in superseded_versions:
        staged = with_period(commits[version].bars()).select(stored.columns)
        lost_series = _find_lost_series(staged, stored, catalog)
        stored = stored.union(
            lookup_join(staged, lost_series, SERIES_KEYS, "left_semi")
        )

    for version in sorted(
        version for version in commits if version > published_version
    ):
        staged = with_period(commits[version].bars()).select(stored.columns)
        if (partitions := commits[version].folders()) is None:
            partitions = staged.select(SERIES_KEYS).distinct()
        else:
            staged = lookup_join(staged, partitions, partitions.columns, "left_semi")
        stored = lookup_join(stored, partitions, partitions.columns, "left_anti").union(
            staged
        )
    return stored


def _find_lost_series(
    staged: DataFrame, stored: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return staged series that have no stored bars and a ``last_ts`` at or after the catalog's."""
    catalog_last_ts = catalog.selectExpr(*SERIES_KEYS, "last_ts AS held_last_ts")
    candidates = (
        compute_series_spans(staged)
        .join(catalog_last_ts, SERIES_KEYS)
        .filter("last_ts >= held_last_ts")
    )
    return candidates.select(SERIES_KEYS).join(
        stored.select(SERIES_KEYS).distinct(), SERIES_KEYS, "left_anti"
    )
