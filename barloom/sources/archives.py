"""Read zip archives as DataFrames.

An archives DataFrame has one row per zip file, stored inline in ``content`` or referenced by
``path`` and ``size``. In both cases, archives and the members of large archives are distributed
across tasks by byte range. Python only decompresses and pre-validates the text. The text is shuffled
in blocks of about 1 MB before Spark splits and parses it, so a single large archive or member is
still processed by the whole cluster.

Inline content that spans several byte ranges is first spilled once to the shared folder. Each task
then reads only its own members instead of receiving a copy of the whole archive.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    expr,
    length,
    lit,
    posexplode,
    regexp_extract,
    sort_array,
    split,
    struct,
    upper,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from barloom import model
from barloom.functions.symbols import (
    is_contract,
    is_delisted,
    is_payload,
    payload_ticker,
)
from barloom.functions.text import is_blank, non_empty
from barloom.plans.joins import lookup_join
from barloom.plans.scratch import materialize, scratch_path
from barloom.plans.session import spread
from barloom.plans.shipping import register_pickle_by_value
from barloom.sources import _unzip

register_pickle_by_value(_unzip)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_REQUIRED_PARTITIONS = {
    "kind": model.ARCHIVE_KINDS,
    "asset_type": model.ASSET_TYPES,
    "adjustment": model.ADJUSTMENTS,
    "timeframe": model.TIMEFRAMES,
}
_OPTIONAL_PARTITIONS = ("period", "ticker_range", "selector")


def landed_zips(
    reader: DataFrameReader | DataStreamReader, folder: str, *extra_columns: Column
) -> DataFrame:
    """Load the zip files under a folder as archives, using ``spark.read`` or ``spark.readStream``.

    Partition folders encode the request and the file name is the archive ID, for example
    ``kind=bars/asset_type=fx/adjustment=UNADJUSTED/timeframe=1day/period=full/17.zip``. Metafile
    zips are skipped. ``extra_columns`` adds columns derived from the ``binaryFile`` columns.
    """
    zips = reader.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    zips = zips.options(recursiveFileLookup=True, pathGlobFilter="*.zip").load(folder)

    def extract_partition(name: str) -> Column:
        return non_empty(regexp_extract("path", f"/{name}=([^/]*)/", 1))

    archive_id = regexp_extract("path", r"/([0-9]+)\.zip\z", 1).try_cast("bigint")
    is_valid = archive_id.isNotNull()
    for name, allowed in _REQUIRED_PARTITIONS.items():
        is_valid &= extract_partition(name).isin(*allowed)
    error_message = concat(
        lit("the path states no valid archive id, kind or bar type: "), "path"
    )
    is_archive = when(
        extract_partition("kind").isin(*model.METAFILE_KINDS), False
    ).otherwise(assert_true(is_valid, error_message).isNull())
    return zips.where(is_archive).select(
        archive_id.alias("archive_id"),
        *(
            extract_partition(name).alias(name)
            for name in (*_REQUIRED_PARTITIONS, *_OPTIONAL_PARTITIONS)
        ),
        "path",
        col("length").alias("size"),
        *extra_columns,
    )


def unzip(
    archives: DataFrame,
    keep: Sequence[str] = ("archive_id",),
    *,
    with_text: bool = True,
    or_bare: bool = False,
    plain_lines: Mapping[int, str] | None = None,
    block_chars: int = 1 << 20,
    split_bytes: int = 64 << 20,
) -> DataFrame:
    """Decompress every member into blocks of whole lines, passing through the ``keep`` columns.

    Each block has ``member``, its uncompressed size in ``bytes``, ``first_line_no``, ``text`` and
    the archive's ``width``: the field count of the first line of its first payload with a ticker.
    Every member has a block starting at line 1. The output for a corrupt zip ends with an ``error``
    row. With ``or_bare``, content without a zip signature is read as a single unnamed member. Its
    blocks keep their line endings, and their ``first_line_no`` counts bytes instead of lines.

    ``plain_lines`` maps widths to RE2 patterns. When given, a block is marked ``plain`` if each of
    its lines is empty or matches the pattern for its archive's width.
    """
    keep = list(keep)
    if "content" in archives.columns:
        spilled = _spill_large_archives(archives, keep, split_bytes)
        splits = spread(
            _split_byte_ranges(spilled, [*keep, "content", "path"], split_bytes),
            *keep,
            "split",
        )
    else:
        num_tasks = _estimate_task_count(archives, keep, split_bytes)
        splits = _split_byte_ranges(archives, [*keep, "path"], split_bytes).repartition(
            num_tasks
        )
    schema = StructType(
        [
            *(splits.schema[name] for name in keep),
            *from_arrow_schema(_unzip.BLOCK_FIELDS),
        ]
    )
    options = {"block_chars": block_chars, "with_text": with_text, "or_bare": or_bare}
    if plain_lines:
        schema.add("plain", "boolean")
        options["plain_lines"] = plain_lines
    return splits.mapInArrow(
        partial(_unzip.unzip_batches, keep=keep, **options), schema
    )


def explode_blocks(blocks: DataFrame) -> DataFrame:
    """Rebalance blocks across partitions and explode them into numbered lines, including blanks."""
    passthrough_columns = [
        name for name in blocks.columns if name not in ("first_line_no", "text")
    ]
    rebalanced = blocks.hint("rebalance", *passthrough_columns, "first_line_no")
    lines = rebalanced.select(
        "*", posexplode(split("text", "\n")).alias("offset", "line")
    )
    return lines.selectExpr(
        *passthrough_columns, "first_line_no + offset AS line_no", "line"
    )


def find_unreadable_archives(blocks: DataFrame) -> DataFrame:
    """Return one row per corrupt archive, with its ``error``."""
    return (
        blocks.where("error IS NOT NULL")
        .groupBy("archive_id")
        .agg(F.min("error").alias("error"))
    )


def payload_lines(blocks: DataFrame) -> DataFrame:
    """Return the non-blank payload lines of readable archives. Scans ``blocks`` twice."""
    readable_blocks = lookup_join(
        blocks,
        find_unreadable_archives(blocks).drop("error"),
        ["archive_id"],
        "left_anti",
    )
    payloads = readable_blocks.where(is_payload(col("member")))
    lines = explode_blocks(
        payloads.select("archive_id", "member", "first_line_no", "text")
    )
    return lines.where(~is_blank(col("line")))


def build_manifest(archives: DataFrame) -> DataFrame:
    """Aggregate payload names, count, total size and width per readable archive and ticker."""
    members = materialize(unzip(archives, with_text=False))
    payloads = (
        members.join(find_unreadable_archives(members), "archive_id", "left_anti")
        .where(is_payload(col("member")))
        .withColumn("ticker", payload_ticker(col("member")))
        .where("ticker IS NOT NULL")
    )
    return payloads.groupBy("archive_id", "ticker").agg(
        array_join(sort_array(collect_list("member")), "|").alias("members"),
        count("*").alias("payloads"),
        F.sum("bytes").alias("bytes"),
        F.max("width").alias("width"),
    )


def find_misfiled_tickers(archives: DataFrame) -> DataFrame:
    """Return the tickers that do not match their archive's request, each with its ``problem``.

    Ingestion stores a payload under the ticker in its name, regardless of the request. An
    unexpected ticker is therefore loaded silently, and can make another letter's ticker range look
    up to date even though that range was never loaded.
    """
    ticker, kind = col("ticker"), col("kind")
    problem = (
        when(~ticker.startswith(upper("ticker_range")), "wrong_letter")
        .when((kind == "delisted") & ~is_delisted(ticker), "not_delisted")
        .when((kind != "delisted") & is_delisted(ticker), "delisted")
        .when((kind == "contracts") & ~is_contract(ticker), "no_contract")
    )
    manifest = lookup_join(
        build_manifest(archives),
        archives.select("archive_id", "kind", "ticker_range"),
        ["archive_id"],
    )
    return manifest.select(
        "archive_id", "ticker", "members", problem.alias("problem")
    ).dropna()


def _spill_large_archives(
    archives: DataFrame, keep: list[str], split_bytes: int
) -> DataFrame:
    """Add ``size``, and replace ``content`` with a scratch ``path`` for zips that will be split."""
    with_size = archives.select(
        *keep, "content", length("content").cast("long").alias("size")
    )
    schema = with_size.withColumn("path", lit("")).schema.toNullable()
    folder = scratch_path(archives.sparkSession, "zips")
    return with_size.mapInArrow(
        partial(_unzip.land_batches, folder=folder, from_bytes=split_bytes), schema
    )


def _split_byte_ranges(
    archives: DataFrame, columns: list[str], split_bytes: int
) -> DataFrame:
    """Explode each archive into one row per byte range of size ``split_bytes``."""
    ranges = archives.selectExpr(
        *columns,
        f"{split_bytes}L AS split_bytes",
        f"size div {split_bytes} + 1 AS splits",
    )
    return ranges.withColumn("split", expr("explode(sequence(0, splits - 1))"))


def _estimate_task_count(archives: DataFrame, keep: list[str], split_bytes: int) -> int:
    """Estimate the number of tasks needed for each to read about ``split_bytes`` of zip data."""
    num_files, num_distinct_ids, total_size = archives.agg(
        count("*"), count_distinct(struct(*keep)), zeroifnull(F.sum("size"))
    ).first()
    if num_distinct_ids < num_files:
        raise ValueError(
            "two zip files have the same id, and would be read as one archive"
        )

    num_cores = archives.sparkSession.sparkContext.defaultParallelism
    return total_size // split_bytes + min(max(num_files, 1), num_cores)
