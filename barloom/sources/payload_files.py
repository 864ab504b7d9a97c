"""Read payloads stored as plain files in a folder, such as an archive extracted before delivery.

Unlike zip members, these files are splittable, so many tasks can read one large payload.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from barloom.model import BAR_TYPE_KEYS
from barloom.plans.joins import lookup_join
from barloom.plans.scratch import written
from barloom.sources.requests import ArchiveRequest, new_delivery_id, require_offered

_FILE_SPLIT_KEY = ["member", "split_start"]


def read_payload_folder(
    spark: SparkSession,
    folder: str,
    request: ArchiveRequest,
    delivery_id: int | None = None,
) -> DataFrame:
    """Read an extracted archive's ``.txt`` files as payload lines, numbered from 1 in each file.

    Raises ``NotOfferedError`` if loading the request is not allowed.
    """
    require_offered(spark, request)
    if delivery_id is None:
        delivery_id = new_delivery_id()
    # File names are percent-encoded except for "+", so escape it to avoid decoding it as a space.
    raw_lines = spark.read.text(str(folder), pathGlobFilter="*.txt").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS member",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS row_id",
        "make_valid_utf8(value) AS line",
    )
    # Materialize: splits depend on the available cores, so a second scan could change the row IDs.
    lines = written(raw_lines)
    return lookup_join(lines, _compute_line_offsets(lines), _FILE_SPLIT_KEY).select(
        lit(delivery_id).cast("bigint").alias("delivery_id"),
        *(lit(getattr(request, key)).alias(key) for key in BAR_TYPE_KEYS),
        "member",
        (col("row_id") + col("offset")).alias("line_no"),
        "line",
    )


def _compute_line_offsets(lines: DataFrame) -> DataFrame:
    """Compute the ``offset`` that converts row IDs to line numbers for each file split."""
    splits = lines.groupBy(_FILE_SPLIT_KEY).agg(
        count("*").alias("lines"), F.max("row_id").alias("last_row_id")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("member").orderBy("split_start")
    )
    return splits.select(
        *_FILE_SPLIT_KEY, (last_line_no - col("last_row_id")).alias("offset")
    )
