"""Utilities for processing a column on executors as size-bounded Arrow arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barloom.llm.columns import named


def map_column(
    table: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    batch_bytes: int = 4 << 20,
) -> DataFrame:
    """Apply ``func`` to a string or binary column, replacing it with the columns in ``schema``.

    Other columns pass through unless an output column has the same name. No shuffle is required.
    """
    output_schema = StructType.fromDDL(schema)
    passthrough_schema = table.drop(column, *output_schema.names).schema
    fields = [*passthrough_schema, *output_schema]
    aliases = [f"_{position}" for position in range(len(fields))]
    aliased_schema = StructType(
        [StructField(alias, field.dataType) for alias, field in zip(aliases, fields)]
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, batch_bytes):
            *passthrough_cols, values = batch.columns
            yield pa.record_batch([*passthrough_cols, *func(values)], aliases)

    input_df = table.select(*map(named, passthrough_schema.names), column).toDF(
        *aliases[: len(passthrough_schema) + 1]
    )
    return input_df.mapInArrow(map_batches, aliased_schema.toNullable()).toDF(
        *(field.name for field in fields)
    )


def deal_in_turn(table: DataFrame, number: str) -> DataFrame:
    """Repartition equal-sized groups round-robin by the integer group ID column ``number``.

    With so few groups, hash partitioning would cause skew: some partitions would be empty while
    others would be several times the average size.
    """
    spark = table.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return table.repartitionById(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), number
    )


def measure_size_and_skew(
    table: DataFrame, key: Column, size: Column
) -> tuple[int, int]:
    """Return the total size of all rows and the skew.

    Skew is the maximum total size of any one key, excluding that key's largest row.
    """
    key_sizes = table.groupBy(key).agg(
        F.sum(size).alias("total"), F.max(size).alias("largest")
    )
    [(total, skew)] = key_sizes.selectExpr(
        "sum(total)", "max(total - largest)"
    ).collect()
    return total or 0, skew or 0


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that their last column exceeds ``limit`` bytes by at most one value."""
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy()
        for start, stop in balanced_slices(sizes, limit):
            yield batch.slice(start, stop - start)


def balanced_slices(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of similar total size, each exceeding ``limit`` by at most one item."""
    offsets = sizes_to_offsets(sizes)
    num_slices = offsets[-1] // limit + 1
    starts = np.searchsorted(offsets, np.arange(num_slices) * offsets[-1] // num_slices)
    return pairwise(np.unique(np.append(starts, len(sizes))).tolist())


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and byte offsets without copying the data."""
    offsets_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a binary array, which must not contain nulls."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def utf8_values(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return texts as UTF-8 bytes, on which ``split`` and ``lower`` are ASCII-only."""
    return texts.cast(pa.large_binary()).to_pylist()
