"""A Parquet table updated by a stream, at a cost that scales with batch size, not table size.

Without a watermark, Spark's state store would retain every key indefinitely, so the table itself
holds the state. Each micro-batch is aggregated into its own segment, and segments are merged on
read. The newest segments are compacted into the preceding one only once they reach a quarter of its
size. This keeps the segment count low and rewrites each row a logarithmic number of times.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barloom.plans.parquet import VERIFY_PAGE_CHECKSUMS, write_parquet
from barloom.sources import files
from barloom.sources.tables import create_empty_table

_COMPLETE = "_COMPLETE"
_SEGMENT_PATTERN = re.compile(rf"(.*/([0-9]+)-([0-9]+)-\w+)/{_COMPLETE}")
# Both the maximum size ratio of a segment to all newer ones and the minimum segment count to compact.
_COMPACTION_RATIO = 4


@dataclass(frozen=True)
class Summary:
    """The aggregation that a live table maintains.

    ``prepare`` maps each stream row to a table row. ``combine`` merges those rows and must be
    associative and commutative. ``present`` drops the internal columns that are only needed for
    merging.
    """

    prepare: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame]


class _Segment(NamedTuple):
    """A directory containing the merged rows of micro-batches ``first`` through ``last``."""

    first: int
    last: int
    path: str


class LiveTable:
    """An incremental aggregate of ``stream``, stored at ``location`` along with its checkpoint."""

    def __init__(self, stream: DataFrame, summary: Summary, location: str):
        self._spark = stream.sparkSession
        self._rows = summary.prepare(stream)
        self._summary = summary
        self._schema = summary.combine(
            create_empty_table(self._spark, self._rows.schema)
        ).schema
        self._location = str(location).rstrip("/")
        self._made: dict[tuple[int, int], files.TempFolder] = {}

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the stream from its checkpoint; ``trigger`` holds Spark's trigger options."""
        writer = self._rows.writeStream.foreachBatch(self._add_batch)
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.option("checkpointLocation", f"{self._location}/progress").start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the stream and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the current state of the table, with one row per key."""
        return self._summary.present(self._merged(self._segments()))

    def compact(self) -> None:
        """Compact all segments into one to avoid merging on read. The stream must be stopped."""
        if len(segments := self._segments()) > 1:
            self._fold(segments)

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch's segment and compact if needed. Idempotent when replayed after a crash."""
        if all(segment.last < batch_id for segment in self._segments()):
            self._write(self._summary.combine(batch_df), batch_id, batch_id)

        to_compact, newer_bytes = [], 0
        for segment in self._segments():
            size = files.get_folder_size(self._spark, segment.path)
            if to_compact and size > _COMPACTION_RATIO * newer_bytes:
                break
            to_compact.append(segment)
            newer_bytes += size
        if len(to_compact) >= _COMPACTION_RATIO:
            self._fold(to_compact)

    def _segments(self) -> list[_Segment]:
        """List the complete segments not superseded by compaction, newest first."""
        markers = files.glob(self._spark, f"{self._location}/segments/*/{_COMPLETE}")
        parsed_markers = (
            _SEGMENT_PATTERN.fullmatch(marker).groups() for marker in markers
        )
        segments = [
            _Segment(int(first), int(last), path)
            for path, first, last in parsed_markers
        ]
        active: list[_Segment] = []
        for segment in sorted(segments, key=lambda s: (-s.last, s.first)):
            if not active or segment.last < active[-1].first:
                active.append(segment)
        return active

    def _merged(self, segments: list[_Segment]) -> DataFrame:
        if not segments:
            return create_empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).options(**VERIFY_PAGE_CHECKSUMS)
        df = reader.parquet(*(segment.path for segment in segments))
        return df if len(segments) == 1 else self._summary.combine(df)

    def _write(self, rows: DataFrame, first_batch_id: int, last_batch_id: int) -> None:
        segment_dir = files.TempFolder(
            self._spark, f"{self._location}/segments/{first_batch_id}-{last_batch_id}"
        )
        write_parquet(
            rows.sortWithinPartitions("ticker"), segment_dir.path, mode="append"
        )
        files.create_marker(self._spark, f"{segment_dir.path}/{_COMPLETE}")
        self._made[first_batch_id, last_batch_id] = segment_dir

    def _fold(self, segments: list[_Segment]) -> None:
        """Compact segments into one. Segments from earlier runs are left for retention cleanup."""
        self._write(self._merged(segments), segments[-1].first, segments[0].last)
        for first_batch_id, last_batch_id, _ in segments:
            if segment_dir := self._made.pop((first_batch_id, last_batch_id), None):
                segment_dir.remove()
