"""Incrementally refresh a store of adjusted bars from its source store of unadjusted bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from barloom.ingest import logs
from barloom.model import INSTRUMENT_KEYS, SERIES_KEYS, SERIES_SCHEMA
from barloom.operators.adjust import adjust_for_splits_and_dividends
from barloom.operators.filters import select_unadjusted_equities
from barloom.plans.scratch import materialize
from barloom.store.bar_store import BarStore

_BASIS_TABLE = "adjustment_bases"
_BASIS_SCHEMA = f"{SERIES_SCHEMA}, bars_digest bigint, events_digest decimal(38, 0)"


def refresh_adjusted(source: BarStore, target: BarStore) -> DataFrame:
    """Rebuild the ``adj_splitdiv`` series of ``target`` whose bars or events changed in ``source``.

    The target tracks the inputs of each series: the source's content digest and replacement count,
    and a digest of the ticker's splits and dividends. Only stale series are read and replaced, each
    in full, so that no series mixes two price bases. The first refresh builds all series.

    Returns the rebuilt series with their ``cause``: ``bars`` if those changed, else ``events``.
    """
    splits, dividends = (
        source.side_table(name).read_or_empty() for name in ("splits", "dividends")
    )
    bars_digest = xxhash64("rows", "digest", zeroifnull("replacements"))
    current_digests = (
        select_unadjusted_equities(source.series_digests())
        .join(_count_replacements(source), SERIES_KEYS, "left")
        .join(_compute_event_digests(splits, dividends), INSTRUMENT_KEYS, "left")
        .select(*SERIES_KEYS, bars_digest.alias("bars_digest"), "events_digest")
    )
    recorded_digests = target.catalog_table.latest_log(_BASIS_TABLE, _BASIS_SCHEMA)
    cause = """CASE WHEN NOT bars_digest <=> recorded_bars THEN 'bars'
                    WHEN NOT events_digest <=> recorded_events THEN 'events' END"""
    compared = current_digests.join(
        recorded_digests.toDF(*SERIES_KEYS, "recorded_bars", "recorded_events"),
        SERIES_KEYS,
        "left",
    )
    compared = materialize(compared.withColumn("cause", expr(cause)))

    stale_series = compared.filter("cause IS NOT NULL")
    if not stale_series.isEmpty():
        adjusted = adjust_for_splits_and_dividends(
            source.bars_with_origin(stale_series), splits, dividends
        )
        target.import_bars(
            adjusted, {_BASIS_TABLE: compared.select(current_digests.columns)}
        )
    return stale_series.withColumn("adjustment", lit("adj_splitdiv")).select(
        *SERIES_KEYS, "cause"
    )


def _count_replacements(store: BarStore) -> DataFrame:
    """Count replacements per series, since re-ingesting identical data also triggers a refresh."""
    verdicts = store.catalog_table.log(
        logs.VERDICTS_LOG, f"{SERIES_SCHEMA}, wins boolean"
    )
    replaced = verdicts.filter("wins").select(SERIES_KEYS).unionByName(store.imports())
    return replaced.groupBy(SERIES_KEYS).agg(count("*").alias("replacements"))


def _compute_event_digests(splits: DataFrame, dividends: DataFrame) -> DataFrame:
    """Sum row hashes per instrument. The digest is order-independent but reflects duplicates."""
    row_hash = xxhash64(to_json(struct("date", "ratio", "amount", "is_split")))
    flagged_splits = splits.withColumn("is_split", lit(True))
    events = flagged_splits.unionByName(dividends, allowMissingColumns=True)
    return events.groupBy(INSTRUMENT_KEYS).agg(
        F.sum(row_hash.cast("decimal(38, 0)")).alias("events_digest")
    )
