"""Audit logs of delivery outcomes, published together with the resulting catalog version."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from barloom.ingest.admission import IS_CONFLICT
from barloom.model import SERIES_KEYS, SERIES_SCHEMA, SPAN_SCHEMA
from barloom.plans.joins import lookup_join
from barloom.store.bar_store import BarStore

OUTCOMES_LOG = "archive_outcomes"
VERDICTS_LOG = "series_verdicts"
MALFORMED_LINES_LOG = "damaged_lines"
REJECTED_INCREMENTS_LOG = "refused_increments"
SNAPSHOTS_LOG = "snapshots"

_SCHEMAS = {
    OUTCOMES_LOG: "archive_id bigint, outcome string, tickers bigint, rows bigint",
    VERDICTS_LOG: (
        f"delivery_id bigint, {SERIES_SCHEMA}, {SPAN_SCHEMA}, held_first_ts timestamp, "
        "held_last_ts timestamp, held_rows bigint, status string, accepted boolean"
    ),
    MALFORMED_LINES_LOG: "delivery_id bigint, member string, line_no bigint, reason string, line string",
    REJECTED_INCREMENTS_LOG: f"batch_id bigint, {SERIES_SCHEMA}, {SPAN_SCHEMA}",
    SNAPSHOTS_LOG: (
        "asset_type string, served_on date, status string, records bigint, "
        "damaged_lines bigint, first_damaged_line string"
    ),
}


def archive_outcomes(store: BarStore, after: int = 0) -> DataFrame:
    """Return the outcomes of all processed archives, or only those ``after`` a catalog version."""
    return store.catalog_table.log(OUTCOMES_LOG, _SCHEMAS[OUTCOMES_LOG], after)


def get_unprocessed_archives(store: BarStore, archives: DataFrame) -> DataFrame:
    """Return the archives that the store has neither ingested nor rejected."""
    return lookup_join(
        archives,
        archive_outcomes(store).select("archive_id"),
        ["archive_id"],
        "left_anti",
    )


def series_verdicts(store: BarStore) -> DataFrame:
    """Return the verdict for each incoming series copy, with the span it was validated against."""
    return _read_ingest_log(store, VERDICTS_LOG)


def conflicts(store: BarStore) -> DataFrame:
    """Return the conflicts that caused a delivery's rejection, with the ticker and both spans."""
    return (
        series_verdicts(store)
        .filter(f"{IS_CONFLICT} AND NOT accepted")
        .drop("accepted")
    )


def count_accepted_deliveries(store: BarStore) -> DataFrame:
    """Count the accepted deliveries that contained bars for each series."""
    accepted = series_verdicts(store).filter("accepted")
    return accepted.groupBy(SERIES_KEYS).agg(
        count_distinct("delivery_id").alias("filings")
    )


def damaged_lines(store: BarStore) -> DataFrame:
    """Return the malformed lines that caused an archive's rejection."""
    return _read_ingest_log(store, MALFORMED_LINES_LOG)


def refused_increments(store: BarStore) -> DataFrame:
    """Return the increments that were rejected because they belong to a restated series."""
    return _read_ingest_log(store, REJECTED_INCREMENTS_LOG)


def snapshot_verdicts(store: BarStore, table: str) -> DataFrame:
    """Return the status of each snapshot of a side table: loaded, superseded, damaged or empty."""
    return store.side_table(table).log(SNAPSHOTS_LOG, _SCHEMAS[SNAPSHOTS_LOG])


def _read_ingest_log(store: BarStore, name: str) -> DataFrame:
    return store.catalog_table.log(name, _SCHEMAS[name])
