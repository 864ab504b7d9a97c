"""Reads, summaries and derived series over a directory of Parquet tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.model import BAR_TYPE_KEYS
from barloom.operators import (
    adjust,
    bundles,
    catalog,
    companies,
    eras,
    filters,
    futures,
    listings,
    reads,
    resample,
    sessions,
)
from barloom.plans.scratch import scratch_path, written
from barloom.sources.tables import read_table, read_tables

_log = logging.getLogger(__name__)


def serve_read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range and count of the bars matching each read request."""
    return reads.summarise_reads(*read_tables(spark, data_dir, "read_requests", "bars"))


def select_bar_type(
    spark: SparkSession,
    data_dir: str,
    asset_type: str | None = None,
    adjustment: str | None = None,
    timeframe: str | None = "1day",
) -> DataFrame:
    """Return the bars matching a partial bar type; by default, the daily bars of every series."""
    bars = read_table(spark, data_dir, "bars")
    return filters.select_bar_type(bars, asset_type, adjustment, timeframe)


def filter_regular_hours(
    spark: SparkSession, data_dir: str, asset_type: str = "stock"
) -> DataFrame:
    """Return the regular-session bars for one asset type."""
    bars = filters.select_bar_type(read_table(spark, data_dir, "bars"), asset_type)
    return filters.filter_hours(bars, "regular", asset_type)


def select_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of every ticker that appears in a read request."""
    bars, requests = read_tables(spark, data_dir, "bars", "read_requests")
    return filters.select_tickers(bars, reads.explode_requested_tickers(requests))


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 10, 29),
    end: date = date(2026, 11, 1),
) -> DataFrame:
    """Filter all series to an inclusive range of New York dates."""
    return filters.filter_dates(read_table(spark, data_dir, "bars"), start, end)


def trailing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the latest day, week and month from full histories."""
    return filters.extract_trailing_periods(read_table(spark, data_dir, "bars"))


def last_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar timestamp for each partial bar type and ticker initial."""
    return catalog.get_latest_timestamps(_load_series_spans(spark, data_dir))


def bar_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored bars by asset type, adjustment and timeframe, with subtotals."""
    return catalog.count_by_bar_type(read_table(spark, data_dir, "bars"))


def session_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each intraday series by pre-market, regular and after-hours session."""
    return catalog.compute_session_spans(read_table(spark, data_dir, "bars"))


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct tickers and bars per asset type, by month and over all time."""
    return catalog.estimate_activity(read_table(spark, data_dir, "bars"))


def slice_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bundle slice is up to date or needs reloading."""
    plan = bundles.get_plan_status(
        read_table(spark, data_dir, "bundles"), _load_series_spans(spark, data_dir)
    )
    return plan.filter("kind = 'bars'").selectExpr(
        "bundle_id",
        *BAR_TYPE_KEYS,
        "selector AS letter",
        "last_ts",
        "status",
        "must_load",
    )


def bundle_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each bundle into its plan, with the stored ticker and bar counts for each slice."""
    plan = bundles.get_plan_status(
        read_table(spark, data_dir, "bundles"), _load_series_spans(spark, data_dir)
    )
    return plan.select(
        "bundle_id", "kind", *BAR_TYPE_KEYS, "selector", "tickers", "rows"
    )


def lookup_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the holders and listing dates of each requested symbol."""
    return listings.get_requested_listings(
        *read_tables(spark, data_dir, "read_requests", "listings")
    )


def attribute_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each bar with the company or fund that held its symbol on that day."""
    return listings.with_holders(*read_tables(spark, data_dir, "bars", "listings"))


def link_company_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each company's listings across symbol changes using fuzzy name matching."""
    return companies.link_companies(read_table(spark, data_dir, "listings"))


def company_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the span of each company's bars across all the symbols it has used."""
    linked_listings = link_company_symbols(spark, data_dir)
    return companies.compute_company_spans(
        read_table(spark, data_dir, "bars"), linked_listings
    )


def detect_early_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a session calendar, including early close times, from market-wide minute volume."""
    return sessions.session_calendar(read_table(spark, data_dir, "bars"))


def symbol_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listings for the same symbol with overlapping date ranges."""
    return listings.find_overlapping_listings(read_table(spark, data_dir, "listings"))


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols without bars, bars without a listing, and bars outside their listed dates."""
    return listings.reconcile_listings(
        read_table(spark, data_dir, "listings"), _load_series_spans(spark, data_dir)
    )


def listed_delisted_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the timestamps shared by the listed and delisted histories of reused stock symbols."""
    return eras.count_era_collisions(read_table(spark, data_dir, "bars"))


def merge_symbol_eras(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the eras of each stock symbol into a single series.

    Symbols whose eras overlap are excluded and written, with both time ranges, to
    ``<output_dir>/withheld``.
    """
    output_dir = output_dir or scratch_path(spark, "eras")
    merged, excluded_symbols = eras.merge_eras(read_table(spark, data_dir, "bars"))
    written(excluded_symbols, f"{output_dir}/withheld")
    _log.info("withheld symbols are listed in %s/withheld", output_dir)
    return merged


def resolve_overlapping_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each bar of a reused symbol to a company, producing one history per company."""
    return eras.company_histories(*read_tables(spark, data_dir, "bars", "listings"))


def resample_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample minute bars to 5-minute, 30-minute and hourly bars."""
    return resample.resample_many(
        read_table(spark, data_dir, "bars"), ("5min", "30min", "1hour")
    )


def resample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample minute bars to daily bars covering full New York calendar days."""
    return resample.resample(read_table(spark, data_dir, "bars"), "1day")


def fill_session_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align sparse minute bars to a full session grid, forward-filling missing prices."""
    return resample.build_session_grid(read_table(spark, data_dir, "bars"))


def adjust_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive split-adjusted stock and ETF bars."""
    return adjust.adjust_for_splits(*read_tables(spark, data_dir, "bars", "splits"))


def adjust_splits_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive stock and ETF bars adjusted for both splits and dividends."""
    return adjust.adjust_for_splits_and_dividends(
        *read_tables(spark, data_dir, "bars", "splits", "dividends")
    )


def adjusted_session_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw minute bars into clean, split-adjusted daily bars for the regular session."""
    bars, splits = read_tables(spark, data_dir, "bars", "splits")
    return adjust.apply_splits(
        resample.build_daily_session_bars(bars), splits, col("day")
    )


def stitch_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch individual contracts into one unadjusted series per root using vendor roll dates."""
    return futures.stitched(*read_tables(spark, data_dir, "bars", "contract_dates"))


def adjust_roll_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ratio-adjusted continuous futures."""
    return futures.ratio_adjusted(
        *read_tables(spark, data_dir, "bars", "contract_dates")
    )


def adjust_roll_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build difference-adjusted continuous futures."""
    return futures.difference_adjusted(
        *read_tables(spark, data_dir, "bars", "contract_dates")
    )


def futures_term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's futures curve, with spread and carry against the front contract."""
    return futures.compute_term_structure(read_table(spark, data_dir, "bars"))


def open_interest_rolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive roll dates from open interest and join them to the vendor's roll dates."""
    return futures.detect_rolls_by_open_interest(
        *read_tables(spark, data_dir, "bars", "contract_dates")
    )


def _load_series_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.compute_series_spans(read_table(spark, data_dir, "bars"))
