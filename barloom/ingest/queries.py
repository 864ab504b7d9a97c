"""Ingest jobs over a directory of Parquet tables. Each uses a new store in the shared directory."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barloom import model
from barloom.ingest import logs, side_tables
from barloom.ingest.admission import preview_batches
from barloom.ingest.archives import file_archives, file_unzipped, inspect_archives
from barloom.ingest.batches import file_batches, merge_increments
from barloom.ingest.derived import refresh_adjusted
from barloom.ingest.sweeps import sweep_bundle, sweep_bundles
from barloom.model import BAR_COLUMNS, SERIES_KEYS, SPAN_COLUMNS
from barloom.operators.bundles import Bundle
from barloom.operators.catalog import compute_series_spans
from barloom.operators.listings import compare_listings
from barloom.plans.joins import lookup_join
from barloom.plans.scratch import materialize
from barloom.sources.listings import parse_listings
from barloom.sources.metafiles import EVENT_LAYOUTS, parse_events
from barloom.sources.tables import read_table
from barloom.store.bar_store import BarStore, create_scratch_store


def ingest_bar_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed archives into a store seeded with ``bars`` and return their outcomes."""
    store = create_scratch_store(spark, read_table(spark, data_dir, "bars"))
    return file_archives(store, read_table(spark, data_dir, "bar_archives")).drop(
        "position"
    )


def archive_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed archives and return the conflicting tickers, with both spans."""
    store = create_scratch_store(spark, read_table(spark, data_dir, "bars"))
    file_archives(store, read_table(spark, data_dir, "bar_archives"))
    return logs.conflicts(store).withColumnRenamed("delivery_id", "archive_id")


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed archive's ticker count, bar count and errors, without ingesting it."""
    return inspect_archives(read_table(spark, data_dir, "bar_archives"))


def ingest_payload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest already extracted deliveries into a new store and return their outcomes."""
    outcomes = file_unzipped(
        create_scratch_store(spark), read_table(spark, data_dir, "payload_lines")
    )
    return outcomes.drop("position").withColumnRenamed("archive_id", "delivery_id")


def ingest_equity_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stock and ETF histories from listed-equity archives and return all bars."""
    is_equity = col("asset_type").isin(*model.EQUITY_TYPES)
    store = create_scratch_store(
        spark, read_table(spark, data_dir, "bars").filter(is_equity)
    )
    archives = read_table(spark, data_dir, "bar_archives")
    file_archives(store, archives.filter(is_equity).filter("kind = 'bars'"))
    return store.bars()


def ingest_delisted_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add delisted stocks to the listed ones to avoid survivorship bias; return the catalog."""
    store = create_scratch_store(
        spark, read_table(spark, data_dir, "bars").filter("asset_type = 'stock'")
    )
    archives = read_table(spark, data_dir, "bar_archives")
    file_archives(store, archives.filter("asset_type = 'stock' AND kind = 'delisted'"))
    return store.catalog().withColumnRenamed("delivery_id", "archive_id")


def ingest_futures_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load continuous futures and individual contracts, with open interest, into one new store."""
    store = create_scratch_store(spark)
    archives = read_table(spark, data_dir, "bar_archives")
    file_archives(store, archives.filter("asset_type = 'futures'"))
    return store.bars()


def ingest_index_fx_crypto_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load index, FX and crypto archives, which differ in schema and time zone, into one table."""
    store = create_scratch_store(spark)
    archives = read_table(spark, data_dir, "bar_archives")
    file_archives(store, archives.filter("asset_type IN ('index', 'fx', 'crypto')"))
    return store.bars()


def sweep_stock_bundle(
    spark: SparkSession,
    data_dir: str,
    published: date = date(2026, 11, 11),
    refresh: bool = False,
) -> DataFrame:
    """Ingest unadjusted daily and minute stocks, including delisted, up to the first rejection."""
    store = create_scratch_store(spark, read_table(spark, data_dir, "bars"))
    bundle = Bundle(
        "stock", timeframes=("1day", "1min"), delisted_archives=model.DELISTED_ARCHIVES
    )
    archives = read_table(spark, data_dir, "bar_archives")
    return sweep_bundle(store, bundle, archives, published, refresh=refresh)


def sweep_bundles_with_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all bundles, resuming after each rejected archive, and return the catalog."""
    store = create_scratch_store(spark, read_table(spark, data_dir, "bars"))
    sweep_bundles(
        store,
        read_table(spark, data_dir, "bundles"),
        read_table(spark, data_dir, "bar_archives"),
        read_table(spark, data_dir, "metafile_lines"),
        name="all-bundles",
    )
    return store.catalog().withColumnRenamed("delivery_id", "archive_id")


def held_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored span of each series that appears in a staged batch."""
    incoming_series = (
        read_table(spark, data_dir, "arriving_bars").select(SERIES_KEYS).distinct()
    )
    return compute_series_spans(read_table(spark, data_dir, "bars")).join(
        incoming_series, SERIES_KEYS
    )


def span_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview whether each staged series is new, an update or a conflict."""
    incoming_spans = compute_series_spans(
        read_table(spark, data_dir, "arriving_bars"), "batch_id"
    )
    return preview_batches(
        incoming_spans, compute_series_spans(read_table(spark, data_dir, "bars"))
    )


def replace_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the staged batches in order and return all bars with their source batch ID."""
    store = create_scratch_store(spark, read_table(spark, data_dir, "bars"))
    file_batches(store, read_table(spark, data_dir, "arriving_bars"))
    return _read_bars_with_batch_id(store)


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each series' latest staged copy regardless of its span and report the action taken."""
    store = create_scratch_store(spark, read_table(spark, data_dir, "bars"))
    existing_series = store.catalog().selectExpr(*SERIES_KEYS, "true AS was_held")
    file_batches(
        store, read_table(spark, data_dir, "arriving_bars"), on_conflict="replace"
    )
    action = """CASE WHEN delivery_id IS NULL THEN 'kept'
                     WHEN was_held THEN 'replaced'
                     ELSE 'inserted' END AS action"""
    return (
        store.catalog()
        .join(existing_series, SERIES_KEYS, "left")
        .selectExpr(*SERIES_KEYS, *SPAN_COLUMNS, action)
    )


def merge_unadjusted_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged increments into the series that are never restated and return their bars."""
    is_raw = col("adjustment").isin(*model.RAW_ADJUSTMENTS)
    store = create_scratch_store(
        spark, read_table(spark, data_dir, "bars").filter(is_raw), by_period=True
    )
    merge_increments(store, read_table(spark, data_dir, "arriving_bars"))
    return _read_bars_with_batch_id(store)


def refresh_adjusted_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an adjusted store, ingest the deliveries, and refresh only the affected series."""
    source = create_scratch_store(spark, read_table(spark, data_dir, "bars"))
    for name in ("splits", "dividends"):
        source.import_side_table(name, read_table(spark, data_dir, name))
    adjusted = create_scratch_store(spark)
    refresh_adjusted(source, adjusted)

    file_batches(source, read_table(spark, data_dir, "arriving_bars"))
    for name in ("splits", "dividends"):
        side_tables.load_events(
            source, read_table(spark, data_dir, "metafile_lines"), name
        )
    refreshed_series = refresh_adjusted(source, adjusted)
    return lookup_join(adjusted.bars(), refreshed_series, SERIES_KEYS, "left").fillna(
        "untouched", ["cause"]
    )


def load_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each asset type's stored splits with its latest valid snapshot."""
    store = _create_store_with_side_table(
        "splits", read_table(spark, data_dir, "splits")
    )
    side_tables.load_events(
        store, read_table(spark, data_dir, "metafile_lines"), "splits"
    )
    return store.splits()


def load_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each asset type's stored dividends with its latest valid snapshot."""
    store = _create_store_with_side_table(
        "dividends", read_table(spark, data_dir, "dividends")
    )
    side_tables.load_events(
        store, read_table(spark, data_dir, "metafile_lines"), "dividends"
    )
    return store.dividends()


def load_contract_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored roll dates of continuous futures with the latest valid snapshot."""
    stored_dates = read_table(spark, data_dir, "contract_dates").withColumn(
        "asset_type", lit("futures")
    )
    store = _create_store_with_side_table("contract_dates", stored_dates)
    side_tables.load_events(
        store, read_table(spark, data_dir, "metafile_lines"), "contin_audit"
    )
    return store.contract_dates()


def load_ticker_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each asset type's listing with its latest valid snapshot and return all listings."""
    store = _create_store_with_side_table(
        "listings", read_table(spark, data_dir, "listings")
    )
    side_tables.load_listings(store, read_table(spark, data_dir, "listing_lines"))
    return store.ticker_listing()


def load_bare_metafiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the side tables delivered as raw CSV and return the inferred column types."""
    lines = read_table(spark, data_dir, "metafile_lines")
    return side_tables.load_raw_csv_tables(create_scratch_store(spark), lines)


def snapshot_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which incoming side table snapshots would load, and why the others would not."""
    lines = read_table(spark, data_dir, "metafile_lines")
    verdicts = (
        side_tables.validate_snapshots(parse_events(lines, kind)).select(
            lit(kind).alias("kind"), "*"
        )
        for kind in EVENT_LAYOUTS
    )
    return reduce(DataFrame.unionByName, verdicts)


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the incoming listings would add, drop, delist or rename."""
    stored_listings = read_table(spark, data_dir, "listings")
    parsed = materialize(parse_listings(read_table(spark, data_dir, "listing_lines")))
    updated_listings = side_tables.apply_snapshots(
        stored_listings, parsed, side_tables.validate_snapshots(parsed)
    )
    return compare_listings(stored_listings, updated_listings)


def _read_bars_with_batch_id(store: BarStore) -> DataFrame:
    return store.bars_with_origin().selectExpr(*BAR_COLUMNS, "delivery_id AS batch_id")


def _create_store_with_side_table(name: str, df: DataFrame) -> BarStore:
    store = create_scratch_store(df.sparkSession)
    store.import_side_table(name, df)
    return store
