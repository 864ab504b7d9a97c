"""Staging for bars before they are committed to a store.

Spark deletes a series' partition before moving its replacement into place. A commit therefore reads
its bars from a staging directory, which is retained on failure for ``recover`` to restore from.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barloom.model import BAR_SCHEMA, SERIES_KEYS
from barloom.plans.joins import lookup_join
from barloom.plans.parquet import VERIFY_PAGE_CHECKSUMS
from barloom.plans.scratch import written
from barloom.sources import files

DELIVERED_BAR_SCHEMA = f"{BAR_SCHEMA}, delivery_id bigint"

_DELIVERY_SERIES_KEY = ["delivery_id", *SERIES_KEYS]
_MARKER = "_COMMIT-"
_RECOVERED = "_RECOVERED"


@dataclass(frozen=True)
class StagingArea:
    """The staging directory for a single commit."""

    spark: SparkSession
    folder: str

    def hold(self, df: DataFrame) -> DataFrame:
        """Stage rows with a ``delivery_id`` and read them back. Rows with a ``ts`` are bars."""
        return written(df, f"{self.folder}/rows")

    def choose(self, selected_deliveries: DataFrame) -> DataFrame:
        """Record the single ``delivery_id`` to commit per series and read the selection back."""
        return written(selected_deliveries, f"{self.folder}/chosen")

    def limit_to(self, partitions: DataFrame) -> DataFrame:
        """Restrict the overwrite to ``partitions``. Any without staged bars will be emptied."""
        return written(partitions, f"{self.folder}/folders")

    def folders(self) -> DataFrame | None:
        """Return the partitions to overwrite, or None if the staged series are replaced in full."""
        path = f"{self.folder}/folders"
        return (
            self.spark.read.parquet(path)
            if files.glob_exists(self.spark, path)
            else None
        )

    def chosen(self) -> DataFrame | None:
        """Return the delivery selected for each series, or None if all deliveries are included."""
        path = f"{self.folder}/chosen"
        reader = self.spark.read.options(**VERIFY_PAGE_CHECKSUMS)
        return (
            reader.parquet(path).select(_DELIVERY_SERIES_KEY)
            if files.glob_exists(self.spark, path)
            else None
        )

    def bars(self) -> DataFrame:
        """Return the bars to commit."""
        reader = self.spark.read.schema(DELIVERED_BAR_SCHEMA).options(
            **VERIFY_PAGE_CHECKSUMS
        )
        bars = reader.parquet(f"{self.folder}/rows").filter("ts IS NOT NULL")
        if (selected_deliveries := self.chosen()) is None:
            return bars
        return lookup_join(bars, selected_deliveries, _DELIVERY_SERIES_KEY, "left_semi")

    def seal(self, version: int) -> None:
        """Mark the staging directory as complete and record its commit version."""
        files.create_marker(self.spark, f"{self.folder}/{_MARKER}{version}")

    def retire(self) -> None:
        """Mark the staging directory as recovered so that it can be deleted."""
        files.create_marker(self.spark, f"{self.folder}/{_RECOVERED}")


def find_sealed_staging_areas(
    spark: SparkSession, prefix: str
) -> dict[int, StagingArea]:
    """Return the staging areas of failed commits pending recovery, keyed by commit version."""
    recovered_markers = files.glob(spark, f"{prefix}-*/{_RECOVERED}")
    commit_markers = files.glob(spark, f"{prefix}-*/{_MARKER}*")
    return {
        int(version): StagingArea(spark, staging_dir)
        for staging_dir, version in (
            marker.rsplit(f"/{_MARKER}", 1) for marker in commit_markers
        )
        if f"{staging_dir}/{_RECOVERED}" not in recovered_markers
    }
