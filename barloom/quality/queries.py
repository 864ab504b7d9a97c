"""Data-quality reports over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.catalog import compute_series_spans
from barloom.quality import (
    audits,
    cleaning,
    clipping,
    consistency,
    events,
    outliers,
    reconciliation,
    reloads,
)
from barloom.sources.tables import read_table, read_tables
from barloom.store.bar_store import create_scratch_store


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values, duplicate rows and conflicting bars per series."""
    return audits.count_faults(read_table(spark, data_dir, "bars"))


def publish_clean_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid, deduplicated bars to a store, quarantine the rest, and return both."""
    clean_store = create_scratch_store(spark)
    cleaning.publish_clean(read_table(spark, data_dir, "bars"), clean_store)
    return (
        clean_store.bars()
        .selectExpr("*", "'kept' AS verdict")
        .union(cleaning.quarantine(clean_store))
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of trading days without a daily bar, which catalog spans do not show."""
    return audits.find_trading_day_gaps(read_table(spark, data_dir, "bars"))


def market_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List weekdays with no bars for an entire asset type, indicating holidays or feed outages."""
    return audits.find_closed_weekdays(read_table(spark, data_dir, "bars"))


def daily_minute_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the vendor's daily bars against its minute bars for the same ticker and day."""
    return consistency.reconcile_daily_and_minute_bars(
        read_table(spark, data_dir, "bars")
    )


def timeframe_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the vendor's 5-minute to hourly bars against those resampled from its minute bars."""
    return reconciliation.reconcile_timeframes(
        read_table(spark, data_dir, "timeframe_bars")
    )


def continuous_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the vendor's continuous futures against those stitched from individual contracts."""
    tables = read_tables(spark, data_dir, "futures_bars", "futures_rolls")
    return reconciliation.reconcile_continuous_futures(*tables)


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff redelivered history against existing bars to find changes its span does not show."""
    return consistency.count_batch_differences(
        *read_tables(spark, data_dir, "arriving_bars", "bars")
    )


def stale_adjusted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjusted series that have an outdated price basis and need a full reload."""
    catalog = compute_series_spans(read_table(spark, data_dir, "bars"))
    side_tables = read_tables(spark, data_dir, "splits", "dividends", "contract_dates")
    return consistency.stale_series(catalog, *side_tables)


def reload_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives to reload for series that are stale or have gaps."""
    stale = stale_adjusted_series(spark, data_dir)
    gaps = missing_trading_days(spark, data_dir)
    return reloads.build_reload_requests(stale, gaps)


def implied_adjustment_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer corporate actions from adjusted prices and flag those missing from the side tables."""
    return consistency.detect_adjustment_changes(
        *read_tables(spark, data_dir, "bars", "splits", "dividends")
    )


def event_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's splits and dividends that are invalid, duplicated or past its last bar."""
    catalog = compute_series_spans(read_table(spark, data_dir, "bars"))
    return events.count_event_faults(
        catalog, *read_tables(spark, data_dir, "splits", "dividends")
    )


def split_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that unadjusted prices reflect each split on its reported date."""
    return events.confirm_splits(*read_tables(spark, data_dir, "bars", "splits"))


def roll_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rolls that would leave a gap or an unadjusted jump in a continuous futures series."""
    return events.audit_rolls(*read_tables(spark, data_dir, "bars", "contract_dates"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag intraday closes that deviate sharply from the median of their neighbours."""
    return outliers.detect_spikes(read_table(spark, data_dir, "bars"))


def clipped_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma-clipped return statistics per series for screening bad ticks."""
    return clipping.compute_sigma_clipped_stats(read_table(spark, data_dir, "bars"))


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bar against its series baseline to find errors that rule-based checks miss."""
    return outliers.compute_anomaly_scores(read_table(spark, data_dir, "bars"))
