"""Loaders for splits, dividends, contract dates, listings and raw CSVs.

The vendor always delivers these as full snapshots, and their rows have no merge key. The latest
valid snapshot therefore overwrites all stored rows of its asset type, leaving other asset types
unchanged.
"""

from datetime import date

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    max_by,
    sort_array,
    struct,
    when,
)

from barloom import model
from barloom.errors import DamagedPayloadError, UnreadableArchiveError
from barloom.ingest import logs
from barloom.plans.scratch import materialize
from barloom.sources import metafiles
from barloom.sources.listings import parse_listings, read_listing
from barloom.sources.quoted_csv import UNCLOSED_QUOTE_ERROR
from barloom.store.bar_store import BarStore

_SNAPSHOT_KEYS = ["asset_type", "served_on"]


def validate_snapshots(parsed: DataFrame) -> DataFrame:
    """Assign each snapshot of parsed lines a ``status``: loaded, superseded, damaged or empty."""
    snapshots = parsed.groupBy(_SNAPSHOT_KEYS).agg(
        expr("count_if(state = 'record') AS records"),
        expr("count_if(state = 'damaged') AS damaged_lines"),
        expr(
            "min(if(state = 'damaged', struct(line_id, line), NULL)).line AS first_damaged_line"
        ),
    )
    latest_valid_date = expr(
        "max(if(damaged_lines = 0 AND records > 0, served_on, NULL))"
    )
    status = (
        when(col("damaged_lines") > 0, "damaged")
        .when(col("records") == 0, "empty")
        .when(
            col("served_on") < latest_valid_date.over(Window.partitionBy("asset_type")),
            "superseded",
        )
        .otherwise("loaded")
    )
    return snapshots.select(
        *_SNAPSHOT_KEYS,
        status.alias("status"),
        "records",
        "damaged_lines",
        "first_damaged_line",
    )


def apply_snapshots(
    existing: DataFrame, parsed: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return ``existing`` with each asset type's rows replaced by its loaded snapshot, if any."""
    loaded_keys = _loaded_snapshot_keys(statuses)
    incoming = parsed.filter("state = 'record'").join(
        loaded_keys, _SNAPSHOT_KEYS, "left_semi"
    )
    unchanged = existing.join(loaded_keys, "asset_type", "left_anti")
    return incoming.select(existing.columns).unionByName(unchanged)


def load_events(store: BarStore, lines: DataFrame, kind: str) -> DataFrame:
    """Replace the stored ``splits``, ``dividends`` or ``contin_audit`` rows from metafile lines.

    Returns the validation status of every snapshot, which is also logged with the table.
    """
    model.require_one_of(kind, metafiles.EVENT_LAYOUTS, "kind")
    return _load_snapshots(
        store, metafiles.EVENT_LAYOUTS[kind].table, metafiles.parse_events(lines, kind)
    )


def load_served(store: BarStore, served: DataFrame, kind: str) -> DataFrame:
    """Load one ``kind`` from a DataFrame of vendor files, as ``load_metafile`` does for one file.

    Loads the latest valid file per asset type and returns the validation status of every file.
    """
    model.require_one_of(kind, model.METAFILE_KINDS, "kind")
    return _load_kind(
        store, metafiles.read_metafiles(served.filter(col("kind") == kind)), kind
    )


def load_listings(store: BarStore, lines: DataFrame) -> DataFrame:
    """Replace the stored listings from listing lines and return the status of every snapshot."""
    return _load_snapshots(store, "listings", parse_listings(lines))


def load_raw_csv_tables(store: BarStore, lines: DataFrame) -> DataFrame:
    """Store the latest raw CSV per asset type and kind, inferring its schema from all its rows.

    Returns the inferred columns of every file. Only the headers of the latest files are collected
    to the driver.
    """
    records = metafiles.parse_bare_records(lines)
    columns = materialize(metafiles.infer_columns(records))
    header_fields = sort_array(
        collect_list(struct("position", "column_name", "data_type"))
    )
    latest_files = (
        columns.groupBy(metafiles.BARE_FILE_KEY)
        .agg(header_fields.alias("header"))
        .groupBy("asset_type", "kind")
        .agg(
            F.max("served_on").alias("served_on"),
            max_by("header", "served_on").alias("header"),
        )
    )
    for file in latest_files.collect():
        _write_raw_csv_table(store, records, file)
    return columns


def load_metafile(store: BarStore, path: str, asset_type: str, kind: str) -> int:
    """Load one side table file, zipped or raw CSV, and return its row count.

    Splits, dividends and contract dates are exposed by the store's corresponding readers; as raw
    CSVs they need a header such as ``ticker,date,ratio``. Any other kind is written to
    ``store.metafile_table``. The CSV delimiter is detected from the content, and quoted fields may
    contain delimiters, doubled quotes and line breaks.

    Raises a ``RefusedError`` and leaves the stored rows unchanged if the file is corrupt or empty.
    """
    model.require_one_of(asset_type, model.ASSET_TYPES, "asset_type")
    model.require_one_of(kind, model.METAFILE_KINDS, "kind")
    source_file = metafiles.describe_served_file(
        store.spark, path, asset_type, kind, date.today()
    )
    lines = metafiles.read_metafiles(source_file)
    if error_row := lines.filter("error IS NOT NULL").first():
        error_cls = (
            DamagedPayloadError
            if error_row.error == UNCLOSED_QUOTE_ERROR
            else UnreadableArchiveError
        )
        raise error_cls(f"{path}: {error_row.error}")
    return _get_loaded_record_count(_load_kind(store, lines, kind), path)


def load_listing_file(store: BarStore, path: str, asset_type: str) -> int:
    """Load one ticker listing file and return its row count. See ``load_metafile``."""
    model.require_one_of(asset_type, model.ASSET_TYPES, "asset_type")
    lines = read_listing(store.spark, path, asset_type, date.today())
    return _get_loaded_record_count(load_listings(store, lines), path)


def _load_kind(store: BarStore, lines: DataFrame, kind: str) -> DataFrame:
    if layout := metafiles.EVENT_LAYOUTS.get(kind):
        return _load_snapshots(store, layout.table, metafiles.parse_served(lines, kind))
    records = metafiles.parse_bare_records(lines).filter("fields IS NOT NULL")
    unparsed_lines = lines.filter("fields IS NULL").selectExpr(
        *_SNAPSHOT_KEYS,
        "nvl2(error, 'damaged', 'ignored') AS state",
        "line_id",
        "error AS line",
    )
    line_states = unparsed_lines.unionByName(
        records.selectExpr(*_SNAPSHOT_KEYS, "'record' AS state"), True
    )
    statuses = materialize(validate_snapshots(line_states))
    load_raw_csv_tables(
        store, lines.join(_loaded_snapshot_keys(statuses), _SNAPSHOT_KEYS, "left_semi")
    )
    return statuses


def _loaded_snapshot_keys(statuses: DataFrame) -> DataFrame:
    # Safe to broadcast: there are few asset types, each with at most one loaded snapshot.
    return broadcast(statuses.filter("status = 'loaded'").select(_SNAPSHOT_KEYS))


def _load_snapshots(store: BarStore, table_name: str, parsed: DataFrame) -> DataFrame:
    table = store.side_table(table_name)
    parsed = materialize(parsed)
    statuses = materialize(validate_snapshots(parsed))
    # Avoid creating an empty table when none exists yet and every snapshot was rejected.
    if table.exists() or not statuses.filter("status = 'loaded'").isEmpty():
        updated = apply_snapshots(table.read_or_empty(), parsed, statuses)
        table.replace(updated, {logs.SNAPSHOTS_LOG: statuses})
    return statuses


def _write_raw_csv_table(store: BarStore, records: DataFrame, file: Row) -> None:
    for name in metafiles.BARE_FILE_KEY:
        records = records.filter(col(name) == file[name])
    columns = [(field.column_name, field.data_type) for field in file.header]
    table = store.metafile_table(file.asset_type, file.kind)
    table.replace(metafiles.build_typed_table(records, columns))


def _get_loaded_record_count(statuses: DataFrame, path: str) -> int:
    snapshot = statuses.first()
    if snapshot is None or snapshot.status == "empty":
        raise DamagedPayloadError(f"{path} holds no records")
    if snapshot.status == "damaged":
        count = snapshot.damaged_lines
        example = snapshot.first_damaged_line
        raise DamagedPayloadError(
            f"{path} has {count} damaged lines, such as {example!r}"
        )
    return snapshot.records
