"""Web archives with an index for random access.

    archives/*.warc.gz    standard WARC files, with one gzip member per record
    index/                Parquet: the file, offset, length, URL and digest of each record

Select records by applying any filter or join to the index. Their byte ranges are then sorted, and
nearby ranges are coalesced into a single read. Archives are never scanned to find a record.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnull,
    lit,
    make_valid_utf8,
    md5,
    nvl,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.llm import warc_format
from barloom.llm.batches import split_batches_by_size
from barloom.plans.joins import lookup_join
from barloom.plans.parquet import write_parquet
from barloom.plans.scratch import written
from barloom.sources import files

_PAGE_FIELDS = {"page_id": pa.int64(), "url": pa.string()}
_PAYLOAD_FIELDS = {"payload_bytes": pa.int64(), "payload_digest": pa.string()}
_RECORD_TYPE_FIELDS = {"record_type": pa.string(), "refers_to": pa.int64()}
_LOCATION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_INDEX_SCHEMA = pa.schema(
    _PAGE_FIELDS | _PAYLOAD_FIELDS | _RECORD_TYPE_FIELDS | _LOCATION_FIELDS
)
_RECORD_SCHEMA = pa.schema(
    _PAGE_FIELDS | _PAYLOAD_FIELDS | _RECORD_TYPE_FIELDS | {"payload": pa.binary()}
)
_PAGE_SCHEMA = pa.schema(_PAGE_FIELDS | {"payload": pa.binary()})

_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4096


class WebArchive:
    """A folder of WARC files and their index, on storage accessible to all executors.

    Reads are coalesced across gaps of up to ``gap_bytes`` between selected records, and are capped
    at ``read_bytes`` unless a single record is larger.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_bytes: int = 64 << 10,
        read_bytes: int = 8 << 20,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._coalesce = partial(coalesced, gap_bytes=gap_bytes, read_bytes=read_bytes)

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        file_bytes: int = 1 << 30,
    ) -> None:
        """Write one record per ``(page_id, url, html)`` row. The folder must be new or empty.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is
        a ``response``, and the rest are ``revisit`` records that refer to it and store no payload.
        Null ids sort last, and ties are broken by URL. Duplicate rows produce duplicate records.

        Null ``html`` is stored as an empty payload, and large payloads are not truncated. Extra
        columns are ignored, and empty input gives an empty index. Records are dated
        ``captured_at``, which defaults to the current time.

        Each task attempt writes its own files, rolling over at about ``file_bytes``. Only files
        from the successful attempt are indexed.
        """
        if files.glob_exists(self.spark, f"{files.escape_glob(self.folder)}/*"):
            raise FileExistsError(f"{self.folder} is not empty")
        files.create_marker(self.spark, f"{self.folder}/archives/_WARC")
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        index = _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
            partial(_write_files, self._archives(), date, file_bytes),
            from_arrow_schema(_INDEX_SCHEMA),
        )
        write_parquet(index, f"{self.folder}/index")

    def index(self) -> DataFrame:
        """Read the index: each record's metadata, ``file``, ``offset`` and ``length``."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def records(self, entries: DataFrame | None = None) -> DataFrame:
        """Fetch and parse the records for the given index entries, or all records by default.

        All columns are read from the archives: ``page_id``, ``url``, ``payload_bytes``,
        ``payload_digest``, ``record_type``, ``refers_to`` and, for responses, ``payload``. The
        read fails if a record is corrupt or does not match its index entry.
        """
        return self._fetch(
            self.index() if entries is None else entries, _RECORD_SCHEMA, []
        )

    def pages(self, entries: DataFrame | None = None) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for the index entries, resolving revisits."""
        entries = self.index() if entries is None else entries
        revisits = entries.where("record_type = 'revisit'").drop(*_LOCATION_FIELDS)
        originals = (
            self.index()
            .where("record_type = 'response'")
            .groupBy("payload_digest")
            .agg(F.min(struct(*_LOCATION_FIELDS)).alias("place"))
            .join(revisits.select("payload_digest").distinct(), "payload_digest")
            .select("payload_digest", "place.*")
        )
        resolved_revisits = lookup_join(revisits, originals, ["payload_digest"])
        to_fetch = written(
            entries.where("record_type = 'response'").unionByName(resolved_revisits)
        )
        fetched = self._fetch(to_fetch, _PAGE_SCHEMA, list(_PAGE_FIELDS))
        return fetched.select(
            *_PAGE_FIELDS, col("payload").cast("string").alias("html")
        )

    def _fetch(
        self, entries: DataFrame, schema: pa.Schema, index_columns: list[str]
    ) -> DataFrame:
        # Index entries are much smaller than their records, so set the partition count explicitly.
        # The hash key spreads the revisits of a hot record across partitions to avoid skew.
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, shuffle_partitions
        )
        ranges = (
            entries.select(*_PAGE_FIELDS, "payload_digest", *_LOCATION_FIELDS)
            .repartitionByRange(
                num_partitions, "file", "offset", xxhash64(*_PAGE_FIELDS)
            )
            .sortWithinPartitions("file", "offset")
        )
        folder = self._archives()
        coalesce = self._coalesce

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            read_groups = coalesce(
                chain.from_iterable(batch.to_pylist() for batch in batches)
            )
            records = (
                _parse_record(entry, member)
                | {name: entry[name] for name in index_columns}
                for entry, member in _read_gzip_members(folder, read_groups)
            )
            return _to_record_batches(records, schema)

        return ranges.mapInArrow(fetch_partition, from_arrow_schema(schema))

    def _archives(self) -> str:
        """Return the path of the WARC folder, including its file system scheme."""
        paths = files.glob(self.spark, f"{files.escape_glob(self.folder)}/archives")
        if not paths:
            raise FileNotFoundError(f"no archives have been written to {self.folder}")
        return paths[0]


def coalesced(
    entries: Iterable[dict], gap_bytes: int, read_bytes: int
) -> Iterator[list[dict]]:
    """Coalesce index entries, sorted by file and offset, into one group per range read."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - _end_offset(group[-1]) > gap_bytes
            or _end_offset(entry) - group[0]["offset"] > read_bytes
            or len(group) == _BATCH_ROWS
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Attach the ``original`` that each page revisits, if any, without aggregating payloads."""
    payload = nvl(col("html"), lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        sha2(payload, 256).alias("payload_digest"),
        payload.alias("payload"),
    )
    sort_key = struct(isnull("page_id").alias("last"), "page_id", "url")
    duplicate_digests = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min(sort_key).alias("first"), count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )

    def build_page_struct(page: Column) -> Column:
        record_id = md5(concat(to_json(page), col("payload_digest")))
        return struct(
            page["page_id"].alias("id"),
            page["url"].alias("url"),
            record_id.alias("name"),
        )

    first_page = col("first")
    return lookup_join(
        hashed_pages, duplicate_digests, ["payload_digest"], "left"
    ).select(
        build_page_struct(sort_key).alias("page"),
        when(first_page != sort_key, build_page_struct(first_page)).alias("original"),
        "payload_digest",
        "payload",
    )


def _write_files(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def write_records(rows: Iterator[dict]) -> Iterator[dict]:
        file_system, root = _file_system(folder)
        for first_row in rows:
            name = f"{uuid.uuid4().hex}.warc.gz"
            with file_system.open_output_stream(
                f"{root}/{name}.open", None, 1 << 20
            ) as file:
                offset = file.write(_build_warcinfo_record(name, date))
                for row in chain([first_row], rows):
                    length = file.write(_build_page_record(date, **row))
                    yield _entry(**row) | {
                        "file": name,
                        "offset": offset,
                        "length": length,
                    }
                    if (offset := offset + length) >= file_bytes:
                        break
            file_system.move(f"{root}/{name}.open", f"{root}/{name}")

    rows = chain.from_iterable(
        batch.to_pylist() for batch in split_batches_by_size(batches, _BATCH_BYTES)
    )
    return _to_record_batches(write_records(rows), _INDEX_SCHEMA)


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return warc_format.pack_record(
        fields, b"software: barloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    date: str, page: dict, original: dict | None, payload_digest: str, payload: bytes
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{uuid.UUID(page['name'], version=3).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": warc_format.encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["id"],
    }
    if not original:
        return warc_format.pack_record(
            fields, warc_format.build_http_header(len(payload)) + payload
        )
    revisit_fields = {
        "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": f"<{uuid.UUID(original['name'], version=3).urn}>",
        "WARC-Refers-To-Target-URI": warc_format.encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": original["id"],
    }
    return warc_format.pack_record(
        fields | revisit_fields, warc_format.build_http_header(len(payload))
    )


def _entry(
    page: dict, original: dict | None, payload_digest: str, payload: bytes
) -> dict:
    return {
        "page_id": page["id"],
        "url": page["url"],
        "payload_bytes": len(payload),
        "payload_digest": payload_digest,
        "record_type": "revisit" if original else "response",
        "refers_to": original and original["id"],
    }


def _read_gzip_members(
    folder: str, read_groups: Iterator[list[dict]]
) -> Iterator[tuple[dict, memoryview]]:
    file_system, root = _file_system(folder)
    for name, file_groups in groupby(read_groups, lambda group: group[0]["file"]):
        with file_system.open_input_file(f"{root}/{name}") as file:
            for group in file_groups:
                start = group[0]["offset"]
                data = memoryview(file.read_at(_end_offset(group[-1]) - start, start))
                for entry in group:
                    yield entry, data[
                        entry["offset"] - start : _end_offset(entry) - start
                    ]


def _parse_record(entry: dict, member: memoryview) -> dict:
    try:
        fields, block = warc_format.unpack_record(member)
        http_headers, payload = warc_format.split_message(block)
        record_type, header_digest = itemgetter("warc-type", "warc-payload-digest")(
            fields
        )
        actual_digest = (
            warc_format.labelled_digest(payload)
            if record_type == "response"
            else header_digest
        )
        if not actual_digest == header_digest == f"sha256:{entry['payload_digest']}":
            raise ValueError("its payload is not the one indexed")
    except (KeyError, ValueError) as error:
        raise ValueError(
            f"bad record at {entry['offset']} of {entry['file']}: {error}"
        ) from error
    page_id, refers_to = map(fields.get, ("page-id", "refers-to-page-id"))
    return {
        "page_id": page_id and int(page_id),
        "url": fields["warc-target-uri"],
        "payload_bytes": int(http_headers["content-length"]),
        "payload_digest": actual_digest.removeprefix("sha256:"),
        "record_type": record_type,
        "refers_to": refers_to and int(refers_to),
        "payload": payload if record_type == "response" else None,
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"")
        if len(buffer) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", folder), safe=":/@"))
