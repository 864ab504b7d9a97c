"""Partitioned storage for bars, with their catalog and side tables.

    bars/asset_type=/adjustment=/timeframe=/ticker=/   one partition per series
        period=/                                       optional monthly or yearly subpartitions
    catalog/                                           spans, content digests and the ingest logs
    splits/ dividends/ contract_dates/ listings/       side tables
    metafiles/                                         side tables with no declared schema

A store supports only one writer at a time.
"""

import warnings
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    lit,
    struct,
    unix_micros,
)

from barloom import model
from barloom.errors import UnfinishedCommitWarning
from barloom.model import BAR_COLUMNS, BAR_TYPE_KEYS, SERIES_KEYS
from barloom.operators import filters
from barloom.operators.catalog import upsert_spans
from barloom.plans.joins import lookup_join
from barloom.plans.scratch import materialize, materialize_with_metrics, scratch_path
from barloom.plans.session import run_concurrently
from barloom.sources import files
from barloom.store import digests, small_files
from barloom.store.partitions import read_partitions, write_partitions
from barloom.store.periods import PERIOD, prune_periods, with_period
from barloom.store.snapshots import DETAILS_VERSION, SnapshotTable
from barloom.store.staging import (
    DELIVERED_BAR_SCHEMA,
    StagingArea,
    find_sealed_staging_areas,
)
from barloom.store.unfinished import overlay_unfinished_commits

# delivery_id identifies a row's source archive or batch. version identifies the commit that wrote
# the whole partition, and is null for bars appended to it.
_STORED_BAR_SCHEMA = f"{DELIVERED_BAR_SCHEMA}, version bigint"
# Each catalog row points to the commit that last changed the series, which stores its month digests.
_CATALOG_SCHEMA = f"{digests.NODE_SCHEMA}, {DETAILS_VERSION} bigint"
_IMPORTS = "imports"
SIDE_TABLE_SCHEMAS = {
    "splits": model.SPLIT_SCHEMA,
    "dividends": model.DIVIDEND_SCHEMA,
    "contract_dates": f"{model.ROLL_SCHEMA}, asset_type string",
    "listings": model.LISTING_SCHEMA,
}


class BarStore:
    """A bar store rooted at any path that Spark can write to. All reads are lazy DataFrames.

    ``by_period`` partitions a new store by month for one-minute and five-minute series, and by year
    for all others. Commits then rewrite only the periods whose bars change. The setting is
    persisted, so it can be omitted when reopening the store.
    """

    def __init__(self, spark: SparkSession, root: str, *, by_period: bool = False):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.bars_path = f"{self.root}/bars"
        self.catalog_table = SnapshotTable(
            spark, f"{self.root}/catalog", _CATALOG_SCHEMA
        )
        self.staging_prefix = f"{self.root}/_staging"
        self._period_marker = f"{self.root}/_BY_PERIOD"
        if by_period and not self.by_period:
            if files.glob_exists(spark, self.bars_path):
                raise ValueError(
                    f"{self.root} has no periods; import its bars into a new store"
                )
            files.create_marker(spark, self._period_marker)

    @property
    def by_period(self) -> bool:
        """Whether series are partitioned by period."""
        return files.glob_exists(self.spark, self._period_marker)

    @property
    def folder_levels(self) -> list[str]:
        """The partition columns. A partition is the smallest unit that a commit can overwrite."""
        return [*SERIES_KEYS, PERIOD] if self.by_period else SERIES_KEYS

    def bars(
        self,
        *,
        asset_type: str | None = None,
        adjustment: str | None = None,
        timeframe: str | None = None,
        ticker: str | Iterable[str] | None = None,
        start: date | None = None,
        end: date | None = None,
        hours: str = "all",
        sessions: DataFrame | None = None,
    ) -> DataFrame:
        """Read bars. An omitted filter matches all values; one with no matches returns no rows.

        Bar type and ticker filters prune partitions, so other series are neither listed nor opened.
        ``start`` and ``end`` are inclusive New York dates. ``hours="regular"`` requires an asset
        type with a trading session and raises ``ValueError`` otherwise. Regular hours end at 16:00,
        or at the early closes in a ``sessions`` calendar such as ``session_calendar`` returns.

        While a commit is running, or has failed and awaits ``recover``, the series it overwrites
        are read from its staging area so they stay complete. Such a read emits an
        ``UnfinishedCommitWarning``: the catalog is stale, and bars being appended may be missing.
        """
        levels = model.parse_bar_type_filter(asset_type, adjustment, timeframe)
        tickers = None if ticker is None else filters.normalize_tickers(ticker)
        version = self.catalog_table.current_version()
        pattern = _build_partition_glob(levels, tickers)
        bars = self._scan(pattern, in_bulk=not (pattern or start or end))
        if unfinished := self.failed_commits():
            bars = bars.select(*BAR_COLUMNS, PERIOD)
            bars = overlay_unfinished_commits(bars, unfinished, version, self.catalog())
            bars = filters.select_bar_type(bars, **levels)
        if unfinished or self.catalog_table.current_version() != version:
            message = f"a commit to {self.root} is running or has failed; its bars may be missing"
            warnings.warn(message, UnfinishedCommitWarning, stacklevel=2)
        if self.by_period:
            bars = prune_periods(bars, start, end)
        bars = filters.select_tickers(bars.select(BAR_COLUMNS), tickers)
        bars = filters.filter_dates(bars, start, end)
        return filters.filter_hours(bars, hours, asset_type, sessions)

    def bars_with_origin(self, series: DataFrame | None = None) -> DataFrame:
        """Read bars with their source ``delivery_id`` and the commit ``version`` that wrote them.

        If ``series`` is given, only their bar types are listed and only their files are opened.
        If it has a ``period`` column, only those periods are read.
        """
        if series is None:
            bars = self._scan()
        else:
            join_keys = (
                [*SERIES_KEYS, PERIOD] if PERIOD in series.columns else SERIES_KEYS
            )
            partitions, [bar_types] = materialize_with_metrics(
                series.selectExpr(*join_keys, "1 AS wanted"),
                collect_set(struct(*BAR_TYPE_KEYS)),
            )
            pattern = _build_union_glob(
                _build_partition_glob(levels.asDict(), None) for levels in bar_types
            )
            bars = self._scan(pattern, partitions)
            # Dynamic partition pruning only applies if the other side of the join has a filter.
            bars = lookup_join(
                bars, partitions, join_keys, "left_semi", expr("wanted = 1")
            )
        return bars.select(*BAR_COLUMNS, "delivery_id", "version")

    def failed_commits(self) -> dict[int, StagingArea]:
        """Return the staging areas of commits that failed since the last recovery, by version."""
        return find_sealed_staging_areas(self.spark, self.staging_prefix)

    def catalog(self) -> DataFrame:
        """Return each series' first bar, last bar, row count and latest delivery.

        The result is empty for a new store.
        """
        return self.catalog_table.read_or_empty().drop("digest", DETAILS_VERSION)

    def series_digests(self) -> DataFrame:
        """Return the catalog with each series' ``digest``, the sum of its month digests."""
        if not self.catalog_table.has_details():
            return digests.roll_up(self.month_digests(), SERIES_KEYS)
        return self.catalog_table.read().drop(DETAILS_VERSION)

    def month_digests(self, series: DataFrame | None = None) -> DataFrame:
        """Return the span and ``digest`` per series and New York ``month``, as of the last commit.

        If ``series`` is given, only the commits that last changed those series are read. If the
        catalog was published without digests, they are computed from the bars.
        """

        def filter_series(rows: DataFrame) -> DataFrame:
            return (
                rows
                if series is None
                else rows.join(series.select(SERIES_KEYS), SERIES_KEYS, "left_semi")
            )

        if not self.catalog_table.has_details():
            computed_digests = filter_series(digests.month_digests(self._scan()))
            has_bars = files.glob_exists(self.spark, self.bars_path)
            return materialize(computed_digests) if has_bars else computed_digests
        join_keys = [*SERIES_KEYS, DETAILS_VERSION]
        series_versions, [versions] = materialize_with_metrics(
            filter_series(self._catalog_rows().select(join_keys)),
            collect_set(DETAILS_VERSION),
        )
        stored_digests = self.catalog_table.details(digests.LEAF_SCHEMA, versions)
        return stored_digests.join(series_versions, join_keys, "left_semi").drop(
            DETAILS_VERSION
        )

    def digest_versions(self) -> set[int]:
        """Return the commit versions whose month digests are still in use, including the latest."""
        [(versions,)] = self._catalog_rows().agg(collect_set(DETAILS_VERSION)).collect()
        return {*versions, self.catalog_table.current_version()}

    def folders_of(self, rows: DataFrame, day: str | None = None) -> DataFrame:
        """Return the distinct partitions for bars, or for series rows dated by column ``day``."""
        return with_period(rows, day).select(self.folder_levels).distinct()

    def imports(self) -> DataFrame:
        """Return one row for each time ``import_bars`` wrote a series after the initial load."""
        return self.catalog_table.log(_IMPORTS, model.SERIES_SCHEMA)

    def last_bar(
        self,
        *,
        asset_type: str | None = None,
        adjustment: str | None = None,
        timeframe: str | None = None,
        ticker_prefix: str = "",
    ) -> datetime | None:
        """Return the latest timestamp for a partial bar type and case-insensitive ticker prefix."""
        spans = filters.select_bar_type(
            self.catalog(), asset_type, adjustment, timeframe
        )
        spans = spans.filter(col("ticker").startswith(ticker_prefix.upper()))
        [(micros,)] = spans.agg(unix_micros(F.max("last_ts"))).collect()
        if micros is None:
            return None
        return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)

    def splits(self) -> DataFrame:
        """Read splits for all asset types. Raises ``FileNotFoundError`` if never loaded."""
        return self.side_table("splits").read()

    def dividends(self) -> DataFrame:
        """Read dividends for all asset types. Raises ``FileNotFoundError`` if never loaded."""
        return self.side_table("dividends").read()

    def contract_dates(self) -> DataFrame:
        """Read continuous futures roll dates. Raises ``FileNotFoundError`` if never loaded."""
        return self.side_table("contract_dates").read().drop("asset_type")

    def ticker_listing(
        self, *, asset_type: str | None = None, ticker: str | None = None
    ) -> DataFrame:
        """Read the listing history: which security used each base symbol, and when.

        Raises ``FileNotFoundError`` if no listing is stored, or none for the given asset type.
        """
        listings = self.side_table("listings").read()
        if asset_type is not None:
            listings = filters.select_bar_type(listings, asset_type)
            if listings.isEmpty():
                raise FileNotFoundError(
                    f"no {asset_type} listing has been stored in {self.root}"
                )
        return filters.select_tickers(listings, ticker)

    def side_table(self, name: str) -> SnapshotTable:
        """Return the ``splits``, ``dividends``, ``contract_dates`` or ``listings`` table."""
        return SnapshotTable(
            self.spark, f"{self.root}/{name}", SIDE_TABLE_SCHEMAS[name]
        )

    def metafile_table(self, asset_type: str, kind: str) -> SnapshotTable:
        """Return a side table that was loaded from a plain CSV with an inferred schema."""
        folders = (
            files.partition_folder("asset_type", asset_type),
            files.partition_folder("kind", kind),
        )
        return SnapshotTable(self.spark, "/".join((self.root, "metafiles", *folders)))

    def side_tables(self) -> dict[str, SnapshotTable]:
        """Return the declared side tables and all stored metafiles, keyed by root-relative path."""
        tables = {name: self.side_table(name) for name in SIDE_TABLE_SCHEMAS}
        for path in files.glob(
            self.spark, f"{self.root}/metafiles/asset_type=*/kind=*"
        ):
            tables["/".join(path.split("/")[-3:])] = SnapshotTable(self.spark, path)
        return tables

    @contextmanager
    def staging(self) -> Iterator[StagingArea]:
        """Yield a staging area next to the bars directory. It is deleted unless the block raises.

        In a period-partitioned store, commits depend on the existing bars, so any failed commits
        are completed first.
        """
        if self.by_period and self.failed_commits():
            self.finish_failed_commits()
        with files.TempFolder(self.spark, self.staging_prefix) as folder:
            yield StagingArea(self.spark, folder)

    def import_bars(
        self, bars: DataFrame, logs: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Import bars without validation, overwriting any existing copy of each series."""
        bars = bars.select(BAR_COLUMNS).withColumn(
            "delivery_id", lit(None).cast("bigint")
        )
        if files.glob_exists(self.spark, self.bars_path):
            with self.staging() as staging:
                import_log = {
                    _IMPORTS: staging.hold(bars).select(SERIES_KEYS).distinct()
                }
                self.commit(staging, {**import_log, **(logs or {})})
        else:
            # The initial load skips staging because there is no existing data to protect.
            version = self.catalog_table.reserve_version()
            run_concurrently(
                self.spark,
                lambda: self._write(with_period(bars), version),
                lambda: self._describe(version, digests.month_digests(bars)),
                *self.catalog_table.writers(version, logs or {}),
            )
            self.catalog_table.publish(version)

    def import_side_table(self, name: str, rows: DataFrame) -> None:
        """Import side table rows without validation, replacing existing rows of their asset types."""
        table = self.side_table(name)
        existing = table.read_or_empty()
        # There are only a few asset types, so this side is safe to broadcast.
        incoming_types = broadcast(rows.select("asset_type").distinct())
        unchanged = existing.join(incoming_types, "asset_type", "left_anti")
        table.replace(rows.select(existing.columns).unionByName(unchanged))

    def commit(
        self,
        staging: StagingArea,
        logs: Mapping[str, DataFrame] | None = None,
        appended: DataFrame | None = None,
        *,
        gather_digests: bool = False,
    ) -> None:
        """Write the staged bars, add any ``appended`` bars, and then publish the catalog.

        Staged bars overwrite their whole series, unless the staging area is limited to specific
        partitions. When a whole series is overwritten, unchanged periods keep their files.

        Spans, digests and logs are published atomically and computed without reading existing bars.
        A job that stops before publishing leaves the old catalog active and its staging area
        intact, so it can be rerun or completed by ``recover``.

        Month digests are written only for changed series. ``gather_digests`` writes them for all
        series, so that digests from earlier commits are no longer needed.
        """
        staged, folders = staging.bars(), staging.folders()
        month_digests = digests.month_digests(staged)
        should_diff = folders is None and self.by_period
        if should_diff:
            month_digests = materialize(month_digests)
            changed = digests.diff_nodes(
                month_digests, self.month_digests(month_digests), digests.MONTH_KEY
            )

        existing_digests, base_catalog = self._built_on(
            [folders, appended], gather_digests
        )
        if folders is not None:
            digests_with_period = with_period(existing_digests, "month")
            unchanged = digests_with_period.join(
                folders, self.folder_levels, "left_anti"
            ).drop(PERIOD)
            month_digests = unchanged.unionByName(month_digests)
        elif existing_digests is not None:
            month_digests = upsert_spans(existing_digests, month_digests)
        if appended is not None:
            appended_digests = digests.month_digests(appended)
            month_digests = digests.roll_up(
                month_digests.unionByName(appended_digests), digests.MONTH_KEY
            )
        if should_diff:
            folders = staging.limit_to(self.folders_of(changed, "month"))

        def write_bars() -> None:
            if folders is None:
                self._write(with_period(staged), version, staging.chosen())
            else:
                self._replace(staged, folders, version)
            if appended is not None:
                self._write(with_period(appended), None)

        version = self.catalog_table.reserve_version()
        staging.seal(version)
        run_concurrently(
            self.spark,
            write_bars,
            lambda: self._describe(version, month_digests, base_catalog),
            *self.catalog_table.writers(version, logs or {}),
        )
        self.catalog_table.publish(version)

    def remeasure(
        self, repairs: StagingArea | None = None, month_digests: DataFrame | None = None
    ) -> None:
        """Apply any ``repairs``, then recompute spans and digests from all bars and publish them.

        A caller that has just scanned every bar can pass the repaired store's ``month_digests`` to
        avoid a second scan.
        """

        def apply_repairs() -> None:
            if repairs is not None:
                repairs.seal(version)
                self._replace(repairs.bars(), repairs.folders(), version)

        version = self.catalog_table.reserve_version()
        if month_digests is None:
            apply_repairs()
            self._describe(version, digests.month_digests(self._scan()))
        else:
            run_concurrently(
                self.spark,
                apply_repairs,
                lambda: self._describe(version, month_digests),
            )
        self.catalog_table.publish(version)

    def finish_failed_commits(self) -> None:
        """Replay the partition writes of commits that failed after the last successful commit."""
        published_version = self.catalog_table.current_version()
        failed = self.failed_commits()
        for version in sorted(failed):
            if version > published_version:
                self._replace(
                    failed[version].bars(), failed[version].folders(), version
                )
        self.remeasure()
        for staging in failed.values():
            staging.retire()

    def _catalog_rows(self) -> DataFrame:
        current_version = self.catalog_table.current_version()
        return self.catalog_table.read_or_empty().fillna(
            current_version, [DETAILS_VERSION]
        )

    def _built_on(
        self, partial_updates: list[DataFrame | None], rewrite_all: bool
    ) -> tuple[DataFrame | None, DataFrame | None]:
        """Return the existing month digests a commit must rewrite and the catalog rows it can reuse.

        A fully overwritten series needs none of its existing digests, while a series in
        ``partial_updates`` needs all of them.
        """
        if rewrite_all or not self.catalog_table.has_details():
            return self.month_digests(), None
        updated_keys = [
            rows.select(SERIES_KEYS) for rows in partial_updates if rows is not None
        ]
        if not updated_keys:
            return None, self._catalog_rows()
        series = materialize(reduce(DataFrame.union, updated_keys).distinct())
        return self.month_digests(series), self._catalog_rows().join(
            series, SERIES_KEYS, "left_anti"
        )

    def _describe(
        self,
        version: int,
        month_digests: DataFrame,
        base_catalog: DataFrame | None = None,
    ) -> None:
        """Write month digests and their series' catalog rows, upserted into any ``base_catalog``."""
        month_digests = self.catalog_table.write_details(version, month_digests)
        rows = digests.roll_up(month_digests, SERIES_KEYS)
        rows = rows.withColumn(DETAILS_VERSION, lit(version).cast("long"))
        self.catalog_table.write(
            version, rows if base_catalog is None else upsert_spans(base_catalog, rows)
        )

    def _replace(
        self, bars: DataFrame, folders: DataFrame | None, version: int
    ) -> None:
        bars = with_period(bars)
        if folders is not None:
            # Spark only overwrites partitions that receive rows, so add a placeholder row for each
            # empty one. Placeholders have a null timestamp and are filtered out on read.
            levels = self.folder_levels
            empty_partitions = folders.join(
                bars.select(levels).distinct(), levels, "left_anti"
            )
            bars = lookup_join(bars, folders, levels, "left_semi")
            bars = bars.unionByName(empty_partitions, allowMissingColumns=True)
        self._write(bars, version, folders)

    def _write(
        self,
        bars: DataFrame,
        version: int | None,
        expected_partitions: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions that ``bars`` belong to, or append if ``version`` is None."""
        levels = self.folder_levels
        version_col = lit(version).cast("long").alias("version")
        output = bars.select(
            "ts", *model.VALUE_COLUMNS, *levels, "delivery_id", version_col
        )
        # The first write has nothing to overwrite, so avoid the extra move of every partition.
        is_first_write = not files.glob_exists(self.spark, self.bars_path)
        mode = (
            "append"
            if version is None
            else "errorifexists" if is_first_write else "overwrite"
        )
        write_partitions(
            output, self.bars_path, levels, ["ts"], mode, expected_partitions
        )

    def _scan(
        self,
        pattern: str = "",
        partitions: DataFrame | None = None,
        *,
        in_bulk: bool = True,
    ) -> DataFrame:
        """Read the stored bars, or at least those in ``partitions``, which ``pattern`` must cover.

        Pass ``in_bulk=False`` when Spark can prune the read by bar type, ticker or date.
        """
        by_period = self.by_period
        schema = (
            f"{_STORED_BAR_SCHEMA}, {PERIOD} date" if by_period else _STORED_BAR_SCHEMA
        )
        bars = None
        if in_bulk and (
            root := small_files.get_root_if_many_files(self.spark, self.bars_path)
        ):
            if partitions is None:
                paths = small_files.list_paths_at_depth(
                    self.spark, root, len(SERIES_KEYS)
                )
            else:
                levels = [
                    level for level in self.folder_levels if level in partitions.columns
                ]
                paths = small_files.build_partition_paths(
                    partitions.select(levels), root
                )
            bars = small_files.read_if_small(paths, root, schema)
        if bars is None:
            bars = read_partitions(self.spark, self.bars_path, schema, pattern)
        bars = bars.filter("ts IS NOT NULL")
        # Spark writes empty strings to the null partition. Series keys are never null, so restore "".
        return (bars if by_period else with_period(bars)).fillna("", SERIES_KEYS)


def create_scratch_store(
    spark: SparkSession, bars: DataFrame | None = None, *, by_period: bool = False
) -> BarStore:
    """A new store under ``spark.checkpoint.dir``, empty or holding ``bars``."""
    store = BarStore(spark, scratch_path(spark, "store"), by_period=by_period)
    if bars is not None:
        store.import_bars(bars)
    return store


def create_scratch_store_pair(
    spark: SparkSession, bars: DataFrame
) -> tuple[BarStore, BarStore]:
    """Create two period-partitioned scratch stores, each loaded with ``bars``."""
    first, second = (create_scratch_store(spark, by_period=True) for _ in range(2))
    run_concurrently(
        spark, lambda: first.import_bars(bars), lambda: second.import_bars(bars)
    )
    return first, second


def _build_partition_glob(levels: Mapping[str, str], tickers: list[str] | None) -> str:
    """Build the shortest glob under ``bars/`` that covers the bar type and ticker filters."""
    parts = [
        _folder(level, levels[level]) if level in levels else "*"
        for level in BAR_TYPE_KEYS
    ]
    if tickers is not None:
        return _build_union_glob(
            "/".join([*parts, _folder("ticker", ticker)]) for ticker in tickers
        )
    while parts and parts[-1] == "*":
        parts.pop()
    return "/".join(parts)


def _folder(level: str, value: str) -> str:
    return files.escape_glob(files.partition_folder(level, value))


def _build_union_glob(paths: Iterable[str]) -> str:
    """Build a glob matching any of ``paths``. Hadoop looks up each without listing its parent."""
    return "{" + (",".join(paths) or "no-such-folder") + "}"
