"""Streaming ingestion of archives as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barloom.ingest import logs
from barloom.ingest.archives import file_archives
from barloom.store.bar_store import BarStore


def start_archive_ingest(
    store: BarStore, archives: DataFrame, name: str = "landing", **trigger: object
) -> StreamingQuery:
    """Start exactly-once ingestion of an archive stream; ``trigger`` holds Spark's trigger options.

    ``archives`` arrive in ``archive_id`` order, either from ``landed_zips`` or as Parquet rows with
    their content. A rejected archive is skipped, with the reason recorded in the store's logs, and
    the stream continues. The checkpoint is saved in the store under ``name``. Outcomes are
    published atomically with the catalog, so a batch replayed after a crash skips only the archives
    that were already committed.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        target = BarStore(batch_df.sparkSession, store.root)
        file_archives(target, logs.get_unprocessed_archives(target, batch_df))

    writer = archives.writeStream.foreachBatch(ingest_batch)
    writer = writer.trigger(**trigger) if trigger else writer
    return writer.option("checkpointLocation", f"{store.root}/streams/{name}").start()
