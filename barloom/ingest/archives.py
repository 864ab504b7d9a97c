"""Ingest zipped or already extracted archives into a store, each one atomically."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, when, zeroifnull

from barloom import errors
from barloom.ingest import logs
from barloom.ingest.admission import validate_deliveries, mark_latest_accepted
from barloom.ingest.batches import commit_accepted
from barloom.model import SERIES_KEYS, SPAN_COLUMNS
from barloom.plans.joins import lookup_join
from barloom.plans.scratch import materialize
from barloom.sources import payloads
from barloom.sources.requests import (
    ArchiveRequest,
    is_restated_increment,
    require_offered,
    zip_files,
)
from barloom.store.bar_store import BarStore

_DELIVERY_KEYS = ["delivery_id", "position"]
_MAX_ERROR_EXAMPLES = 5


@dataclass(frozen=True)
class Filed:
    """Ticker count (including empty payloads) and bar count of one ingested archive."""

    archive_id: int
    tickers: int
    rows: int


def file_archives(
    store: BarStore,
    archives: DataFrame,
    *,
    order_by: str = "archive_id",
    on_conflict: str = "refuse",
    stop_at_refusal: bool = False,
) -> DataFrame:
    """Ingest a table of archives as if they were processed sequentially in ``order_by`` order.

    All archives are unzipped and parsed together, validated by span and committed in one write, so
    the cost scales with data size rather than archive count. Every line is validated, but a
    well-formed series copy that is rejected or superseded is never materialized as bars.

    Returns each archive's ``outcome``: ``not_offered``, ``unreadable``, ``damaged``, ``conflict``
    or ``filed``, the last with its ``tickers`` and ``rows``. With ``stop_at_refusal``, those after
    the first rejection are ``not_reached``. Conflicts and malformed lines go to the store's logs.
    """
    archives = archives.withColumns(
        {
            "delivery_id": col("archive_id"),
            "position": col(order_by),
            "offered": ~is_restated_increment(),
        }
    )
    blocks = materialize(
        payloads.read_payload_blocks(archives.filter("offered"), _DELIVERY_KEYS)
    )
    parsed = payloads.parse_blocks(blocks)
    deliveries = archives.select(*_DELIVERY_KEYS, "offered")
    return _ingest_parsed(
        store, deliveries, parsed, on_conflict, stop_at_refusal, blocks
    )


def file_unzipped(
    store: BarStore, lines: DataFrame, *, on_conflict: str = "refuse"
) -> DataFrame:
    """Ingest archives already extracted into payload lines, in ``delivery_id`` order.

    Behaves like ``file_archives``, except that a payload with no lines is not counted as a ticker.
    """
    deliveries = lines.selectExpr(
        "delivery_id", "delivery_id AS position", "true AS offered"
    )
    parsed = payloads.parse_deliveries(lines).withColumn("position", col("delivery_id"))
    return _ingest_parsed(
        store, deliveries.distinct(), parsed, on_conflict, stop_at_refusal=False
    )


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Return each archive's ``tickers``, valid ``rows`` and any ``fault``, without ingesting it."""
    archives = archives.withColumns(dict.fromkeys(_DELIVERY_KEYS, col("archive_id")))
    series_stats = _inspect_copies(payloads.parse_archives(archives, _DELIVERY_KEYS))
    summary = _union_and_group_by_delivery(
        archives.select("delivery_id"), series_stats
    ).agg(*_content_aggregates())
    return summary.withColumnRenamed("delivery_id", "archive_id")


def first_rejected_position(outcomes: DataFrame) -> int | None:
    """Return the ``position`` of the first rejected archive, or None if none was rejected."""
    rejected = outcomes.filter("outcome NOT IN ('filed', 'not_reached')")
    return rejected.agg(F.min("position")).first()[0]


def file_archive(
    store: BarStore, path: str, request: ArchiveRequest, on_conflict: str = "refuse"
) -> Filed:
    """Ingest one zip, leaving the file in place, or raise a ``RefusedError`` with the reason."""
    require_offered(store.spark, request)
    archive = zip_files(store.spark, [(path, request)])
    [result] = file_archives(store, archive, on_conflict=on_conflict).collect()
    archive_filter = col("delivery_id") == result.archive_id
    if result.outcome == "unreadable":
        raise errors.UnreadableArchiveError(f"{path} is not an intact zip")
    if result.outcome == "damaged":
        line_expr = "format_string('%s line %d: %s', member, line_no, reason)"
        examples = _format_error_examples(
            logs.damaged_lines(store).filter(archive_filter), line_expr
        )
        raise errors.DamagedPayloadError(
            f"{path}: {examples or 'a payload names no ticker'}"
        )
    if result.outcome == "conflict":
        conflict_expr = (
            "concat_ws(' ', ticker, 'is held from', held_first_ts, 'to', held_last_ts,"
            " 'but arrives from', first_ts, 'to', last_ts)"
        )
        conflicts = logs.conflicts(store).filter(archive_filter)
        raise errors.ConflictingBarsError(
            path,
            result.archive_id,
            conflicts,
            conflicts.count(),
            _format_error_examples(conflicts, conflict_expr),
        )
    return Filed(result.archive_id, result.tickers, result.rows)


def _ingest_parsed(
    store: BarStore,
    deliveries: DataFrame,
    parsed: DataFrame,
    on_conflict: str,
    stop_at_refusal: bool,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Stage the parsed lines, determine each delivery's outcome, and commit the accepted series.

    If the source ``blocks`` are provided, validate first and stage only the required blocks.
    """
    with store.staging() as staging:
        if blocks is None:
            parsed = staging.hold(parsed)
        series_stats = materialize(_inspect_copies(parsed))
        has_errors = bool_or("damaged").over(Window.partitionBy("delivery_id"))
        valid_series = series_stats.withColumn("faulty", has_errors).filter(
            "rows > 0 AND NOT faulty"
        )
        verdicts = validate_deliveries(
            valid_series.select(*_DELIVERY_KEYS, *SERIES_KEYS, *SPAN_COLUMNS),
            store.catalog(),
            on_conflict,
        )
        outcomes = _build_outcomes(deliveries, series_stats, verdicts)

        is_processed = lit(True)
        if (
            stop_at_refusal
            and (stop_position := first_rejected_position(outcomes)) is not None
        ):
            is_processed = col("position") <= stop_position
            # Deliveries after the stop position are skipped and must not supersede earlier ones.
            verdicts = mark_latest_accepted(verdicts.filter(is_processed))
        if blocks is not None:
            blocks_to_stage = _select_blocks_to_stage(
                blocks, series_stats.filter(is_processed), verdicts
            )
            parsed = staging.hold(payloads.parse_blocks(blocks_to_stage))
        log_entries = {
            logs.OUTCOMES_LOG: outcomes.filter(is_processed),
            logs.MALFORMED_LINES_LOG: payloads.get_damaged_lines(
                parsed.filter(is_processed)
            ),
        }
        commit_accepted(store, staging, verdicts, log_entries)

    logged = store.catalog_table.latest_log(logs.OUTCOMES_LOG, outcomes.schema.toDDL())
    skipped = deliveries.filter(~is_processed).selectExpr(
        "position", "delivery_id AS archive_id", "'not_reached' AS outcome"
    )
    return logged.unionByName(skipped, allowMissingColumns=True)


def _select_blocks_to_stage(
    blocks: DataFrame, series_stats: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Select the blocks of series copies that will be committed or that have errors to log."""
    # A payload without a ticker is also malformed, and a null join key would never match.
    join_keys = ["delivery_id", "named"]
    ticker_key = expr("nvl(ticker, '')")
    required = verdicts.filter("wins").unionByName(
        series_stats.filter("damaged"), allowMissingColumns=True
    )
    required = required.withColumn("named", ticker_key).select(join_keys)
    return lookup_join(
        blocks.withColumn("named", ticker_key), required, join_keys, "left_semi"
    ).drop("named")


def _inspect_copies(parsed: DataFrame) -> DataFrame:
    """Compute the span and error flags of each series in each archive."""
    return parsed.groupBy(*_DELIVERY_KEYS, *SERIES_KEYS).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        expr("count_if(ts IS NOT NULL AND reason IS NULL) AS rows"),
        expr("any(reason <=> 'unreadable') AS unreadable"),
        expr("any(reason IS NOT NULL) AS damaged"),
    )


def _union_and_group_by_delivery(*tables: DataFrame) -> GroupedData:
    """Union the tables and group by delivery, using one shuffle where joins would need several."""
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    return combined.groupBy("delivery_id")


def _content_aggregates() -> list[Column]:
    error_type = when(bool_or("unreadable"), "unreadable").when(
        bool_or("damaged"), "damaged"
    )
    row_count = zeroifnull(F.sum("rows"))
    return [
        count("ticker").alias("tickers"),
        row_count.alias("rows"),
        error_type.alias("fault"),
    ]


def _build_outcomes(
    deliveries: DataFrame, series_stats: DataFrame, verdicts: DataFrame
) -> DataFrame:
    outcome = """CASE WHEN NOT offered THEN 'not_offered'
                      WHEN fault IS NOT NULL THEN fault
                      WHEN NOT accepted THEN 'conflict'
                      ELSE 'filed' END"""
    return (
        _union_and_group_by_delivery(
            deliveries, series_stats, verdicts.select("delivery_id", "accepted")
        )
        .agg(
            *_content_aggregates(),
            *(F.max(name).alias(name) for name in ("position", "offered", "accepted")),
        )
        .withColumn("outcome", expr(outcome))
        .selectExpr(
            "position",
            "delivery_id AS archive_id",
            "outcome",
            "if(outcome = 'filed', tickers, NULL) AS tickers",
            "if(outcome = 'filed', rows, NULL) AS rows",
        )
    )


def _format_error_examples(log: DataFrame, message_expr: str) -> str:
    """Format the first few of an archive's log rows for an error message."""
    messages = log.selectExpr(f"{message_expr} AS text")
    return "; ".join(
        row.text for row in messages.orderBy("text").take(_MAX_ERROR_EXAMPLES)
    )
