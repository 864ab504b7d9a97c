"""Ingest archives in plan order, even though parallel downloads arrive out of order.

Order matters: given two copies of a series, the first determines whether the second is an update or
a conflict. Per-plan state buffers a ticket (the archive's request and path) for every archive that
arrives early. The archive's content stays in the landing folder until it is released.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    raise_error,
    regexp_extract,
    struct,
    to_json,
)
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from barloom.ingest import logs
from barloom.ingest.archives import file_archives
from barloom.model import REQUEST_SCHEMA
from barloom.plans.joins import lookup_join
from barloom.plans.parquet import write_parquet
from barloom.plans.shipping import register_pickle_by_value
from barloom.sources.archives import landed_zips
from barloom.store.bar_store import BarStore
from barloom.store.partitions import read_partitions
from barloom.streaming import _turns

register_pickle_by_value(_turns)

TICKET_SCHEMA = (
    f"{REQUEST_SCHEMA}, path string, size bigint, plan string, position bigint"
)


def read_planned_zips(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read like ``landed_zips``, also parsing ``position=`` and an optional ``plan=`` from paths.

    The ``arrival`` column is the file's modification time.
    """
    position = regexp_extract("path", "/position=([0-9]+)/", 1).try_cast("bigint")
    return landed_zips(
        reader, folder, col("modificationTime").alias("arrival")
    ).withColumns(
        {"plan": regexp_extract("path", "/plan=([^/]*)/", 1), "position": position}
    )


class Resequencer:
    """Streams archives into a store, ingesting each only after its predecessors in the plan.

    The checkpoint and event log are saved in the store under ``name``.
    """

    def __init__(self, store: BarStore, name: str = "plans"):
        self.store = store
        self._folder = f"{store.root}/streams/{name}"

    def start(
        self,
        archives: DataFrame,
        *,
        first_position: int = 1,
        patience: timedelta | None = None,
        **trigger: object,
    ) -> StreamingQuery:
        """Start or resume ingesting a stream with the schema of ``read_planned_zips``.

        An archive is buffered until every lower position in its plan has arrived; plans are
        independent. A rejected archive does not block later ones, and an archive whose position has
        already passed is ingested immediately. Each micro-batch is processed in ``arrival`` order,
        so the result does not depend on batch boundaries, stops or restarts.

        ``patience`` is an optional idle timeout: a plan that receives nothing for that long skips
        the missing positions before its first buffered archive. This requires a trigger that keeps
        running. ``trigger`` is passed to ``DataStreamWriter.trigger``.
        """
        position_error = raise_error(
            concat(lit("an archive has no position: "), "path")
        )
        tickets = archives.select(
            "plan",
            coalesce("position", position_error).alias("position"),
            "arrival",
            "archive_id",
            to_json(struct("*")).alias("ticket"),
        )
        timeout_ms = patience and patience // timedelta(milliseconds=1)
        resequence = partial(_turns.take_turns, first_position, timeout_ms)
        events = tickets.groupBy("plan").applyInPandasWithState(
            lambda key, pdf_iter, state: resequence(pdf_iter, state),
            _turns.EVENT_SCHEMA,
            _turns.STATE_SCHEMA,
            "append",
            "ProcessingTimeTimeout" if patience else "NoTimeout",
        )
        writer = events.writeStream.foreachBatch(self._file_batch)
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.option("checkpointLocation", f"{self._folder}/progress").start()

    def releases(self) -> DataFrame:
        """Return every released archive with its ``outcome`` and, if ingested, its ``rows``.

        ``released_by`` is the archive whose arrival triggered the release, or null after a timeout.
        ``waited`` is true unless the archive was released by its own arrival.
        """
        released = self._events().where("event != 'held'")
        return released.join(
            logs.archive_outcomes(self.store), "archive_id", "left"
        ).selectExpr(
            "plan",
            "archive_id",
            "position",
            "released_by",
            "NOT released_by <=> archive_id AS waited",
            "outcome",
            "rows",
        )

    def waiting(self) -> DataFrame:
        """Return the archives that are still buffered, with the position each ``waits_for``."""
        events = self._events()
        by_archive = events.groupBy("plan", "archive_id", "position")
        buffered = (
            by_archive.agg(expr("every(event = 'held') AS held"))
            .where("held")
            .drop("held")
        )
        next_positions = events.groupBy("plan").agg(F.max("due").alias("waits_for"))
        return lookup_join(buffered, next_positions, ["plan"])

    def _file_batch(self, events: DataFrame, batch_id: int) -> None:
        """Log a micro-batch's events and ingest its released archives. Both are idempotent."""
        batch_events = events.withColumn("batch", lit(batch_id))
        write_parquet(
            batch_events, f"{self._folder}/events", ["batch"], mode="overwrite"
        )
        released = self._events(f"batch={batch_id}").where("event != 'held'")
        if released.isEmpty():
            return
        # ``turn`` is a per-plan sequence number, so offset it to ingest a batch's plans in order.
        plans = released.groupBy("plan").agg(F.max("turn").alias("turns"))
        offset = F.sum("turns").over(Window.partitionBy(lit(0)).orderBy("plan")) - col(
            "turns"
        )
        queued = lookup_join(
            released, plans.select("plan", offset.alias("before")), ["plan"]
        )
        queued = queued.withColumn("turn", col("before") + col("turn"))
        file_archives(
            self.store,
            logs.get_unprocessed_archives(self.store, queued),
            order_by="turn",
        )

    def _events(self, pattern: str = "") -> DataFrame:
        schema = f"{_turns.EVENT_SCHEMA}, batch bigint"
        events = read_partitions(
            self.store.spark, f"{self._folder}/events", schema, pattern
        )
        parsed = events.withColumn("ticket", from_json("ticket", TICKET_SCHEMA))
        return parsed.select("ticket.*", "event", "turn", "released_by", "due").fillna(
            "", "plan"
        )
