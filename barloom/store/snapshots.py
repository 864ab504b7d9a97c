"""Versioned snapshot tables that are replaced in full, such as the catalog and the splits."""

import logging
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, split_part, substr

from barloom.plans.parquet import VERIFY_PAGE_CHECKSUMS, write_parquet
from barloom.plans.session import run_concurrently
from barloom.sources import files
from barloom.sources.tables import create_empty_table

_log = logging.getLogger(__name__)

_MARKER = "_PUBLISHED"
DETAILS_VERSION = "details_version"


class SnapshotTable:
    """A table that stores each version in a numbered directory, visible only once published.

    Versions are immutable, so a new one can be derived from the current one, concurrent readers are
    unaffected, and a failed job leaves the table unchanged. Logs written with a version, such as
    the deliveries that produced it, are published atomically with its rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema

    def exists(self) -> bool:
        """Return True if any version has been published."""
        return self._current() is not None

    def read(self) -> DataFrame:
        """Read the latest version. Raises ``FileNotFoundError`` if none has been published."""
        if (current := self._current()) is None:
            raise FileNotFoundError(f"nothing has been stored at {self.path} yet")
        return self._read(self.schema, f"{current}/rows")

    def has_details(self) -> bool:
        """Return True if the latest version has details, the finer-grained rows it aggregates."""
        current = self._current()
        return current is not None and files.glob_exists(
            self.spark, f"{current}/details"
        )

    def details(self, schema: str, versions: Collection[int]) -> DataFrame:
        """Read the detail rows of the given versions, adding a ``details_version`` column."""
        if not versions:
            return create_empty_table(self.spark, f"{schema}, {DETAILS_VERSION} bigint")
        paths = [f"{self._folder(version)}/details" for version in versions]
        version_dir = split_part("_metadata.file_path", lit("/"), lit(-3))
        version_col = substr(version_dir, lit(2)).cast("bigint")
        return self._read(schema, *paths).withColumn(DETAILS_VERSION, version_col)

    def read_or_empty(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame with the declared schema."""
        return (
            self.read()
            if self.exists()
            else create_empty_table(self.spark, self.schema)
        )

    def log(self, name: str, schema: str, after: int = 0) -> DataFrame:
        """Read the log ``name`` from all published versions later than ``after``."""
        paths = self._log_paths(name, after)
        return (
            self._read(schema, *paths)
            if paths
            else create_empty_table(self.spark, schema)
        )

    def latest_log(self, name: str, schema: str) -> DataFrame:
        """Read the log ``name`` from the latest published version that contains it."""
        paths = self._log_paths(name, after=0)
        return (
            self._read(schema, paths[-1])
            if paths
            else create_empty_table(self.spark, schema)
        )

    def current_version(self) -> int:
        """Return the latest published version number, or 0 if there is none."""
        current = self._current()
        return _highest_version([current] if current else [])

    def superseded(self, details_in_use: Collection[int] = ()) -> list[str]:
        """List obsolete directories: old rows, unused details and failed versions. Logs are kept."""
        current = self._current() or ""
        published = set(self._published())
        failed = set(files.glob(self.spark, f"{self.path}/v*")) - published
        table_paths = files.glob(self.spark, f"{self.path}/v*/rows") + [
            path
            for path in files.glob(self.spark, f"{self.path}/v*/details")
            if _highest_version([path.removesuffix("/details")]) not in details_in_use
        ]
        published_tables = [
            path for path in table_paths if path.rpartition("/")[0] in published
        ]
        return sorted(path for path in (*failed, *published_tables) if path < current)

    def reserve_version(self) -> int:
        """Reserve the next version number. Numbers reserved by failed jobs are not reused."""
        version = _highest_version(files.glob(self.spark, f"{self.path}/v*")) + 1
        files.create_marker(self.spark, f"{self._folder(version)}/_RESERVED")
        return version

    def write_details(self, version: int, details: DataFrame) -> DataFrame:
        """Write the new detail rows of a reserved version and read them back."""
        path = f"{self._folder(version)}/details"
        write_parquet(details, path)
        return self._read(details.schema.toDDL(), path)

    def write(
        self, version: int, rows: DataFrame, logs: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Write the rows and logs of a reserved version without publishing it."""
        run_concurrently(
            self.spark, *self.writers(version, {"rows": rows, **(logs or {})})
        )

    def writers(self, version: int, tables: Mapping[str, DataFrame]) -> list[partial]:
        """Return one write callable per table of a reserved version, for concurrent execution."""
        version_dir = self._folder(version)
        return [
            partial(write_parquet, df, f"{version_dir}/{name}")
            for name, df in tables.items()
        ]

    def publish(self, version: int) -> None:
        """Make a written version the current one."""
        files.create_marker(self.spark, f"{self._folder(version)}/{_MARKER}")
        _log.info("published version %d of %s", version, self.path)

    def replace(
        self, rows: DataFrame, logs: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Reserve, write and publish a new version."""
        version = self.reserve_version()
        self.write(version, rows, logs)
        self.publish(version)

    def _log_paths(self, name: str, after: int) -> list[str]:
        existing_paths = set(files.glob(self.spark, f"{self.path}/v*/{name}"))
        later_dirs = (
            version_dir
            for version_dir in self._published()
            if _highest_version([version_dir]) > after
        )
        return [
            path
            for version_dir in later_dirs
            if (path := f"{version_dir}/{name}") in existing_paths
        ]

    def _read(self, schema: str | None, *paths: str) -> DataFrame:
        reader = self.spark.read.options(**VERIFY_PAGE_CHECKSUMS)
        return (reader.schema(schema) if schema else reader).parquet(*paths)

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:010d}"

    def _current(self) -> str | None:
        for version_dir in reversed(files.glob(self.spark, f"{self.path}/v*")):
            if files.glob_exists(self.spark, f"{version_dir}/{_MARKER}"):
                return version_dir
        return None

    def _published(self) -> list[str]:
        markers = files.glob(self.spark, f"{self.path}/v*/{_MARKER}")
        return [marker.removesuffix(f"/{_MARKER}") for marker in markers]


def _highest_version(version_dirs: list[str]) -> int:
    return max((int(path.rpartition("/v")[2]) for path in version_dirs), default=0)
