"""Deterministically shuffle a table into shards of equal row counts using only built-in functions.

Rows are numbered globally, and a keyed Feistel permutation maps each row number to its shuffled
position. Position ``p`` is slot ``p // shards`` of shard ``p % shards``. Based on Black and
Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from collections.abc import Sequence
from itertools import accumulate
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from barloom.llm.columns import let, long_array, named
from barloom.plans.parquet import write_parquet
from barloom.plans.scratch import written

_FEISTEL_ROUNDS = 8
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_COUNTER_BITS = 33


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, replacing any columns of those names.

    Slots are contiguous from 0, and shard sizes differ by at most one row. The result depends on
    the rows and ``seed``, not on the input partitioning. Rows are numbered by ``order_by``, nulls
    first, with ties broken by a hash of the other columns. Duplicate rows get distinct slots.
    Null, empty and very long texts get no special handling. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, n_rows = assign_row_numbers(df.drop("shard", "slot"), order_by)
    permuted = numbered.select(
        "row", permute_index(col("number"), n_rows, seed).alias("position")
    )
    return permuted.selectExpr(
        "row.*", f"int(position % {shards}) AS shard", f"position div {shards} AS slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new path as Parquet, partitioned by shard.

    Reading a shard's files in name order yields its rows in slot order. Large shards are split
    across tasks.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    write_parquet(sorted_df, path, ["shard"])


def permute_index(index: Column, domain_size: int, seed: int = 0) -> Column:
    """Map ``index`` through the permutation of ``0 .. domain_size - 1`` determined by ``seed``.

    The Feistel network permutes a grid that exceeds ``domain_size`` by less than one row.
    Out-of-range results are permuted again (cycle walking). Each excess cell is visited at most
    once, so every walk terminates, and all walks together take fewer than ``domain_size`` steps.
    """
    width = isqrt(max(domain_size, 1) - 1) + 1
    height = max(-(-domain_size // width), 1)
    excess = width * height - domain_size

    def apply_round(value: Column, round_number: Column) -> Column:
        left = call_function("div", value, lit(height))
        right = value % height
        round_hash = pmod(xxhash64(lit(seed).cast("long"), round_number, right), width)
        return right * width + (left + round_hash) % width

    def apply_feistel(value: Column) -> Column:
        return aggregate(long_array(range(_FEISTEL_ROUNDS)), value, apply_round)

    def permute_if_out_of_range(value: Column, _: Column) -> Column:
        return when(value < domain_size, value).otherwise(apply_feistel(value))

    def cycle_walk(permuted: Column) -> Column:
        steps = array_repeat(lit(0), when(permuted < domain_size, 0).otherwise(excess))
        return aggregate(steps, permuted, permute_if_out_of_range)

    return let(apply_feistel(index.cast("long")), cycle_walk)


def assign_row_numbers(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return each ``row`` with its global 0-based ``number``, and the total row count.

    Each task numbers one range partition. Only the partition sizes are collected to the driver.
    """
    hashable_cols = [
        (
            named(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else named(name)
        )
        for name, dtype in df.dtypes
    ]
    # The partition id acts as a salt, letting heavily duplicated rows span several partitions.
    sort_keys = [*map(named, order_by), xxhash64(*hashable_cols), spark_partition_id()]
    names = [f"key_{i}" for i in range(len(sort_keys))]
    partitioned = (
        df.select(struct("*"), *sort_keys)
        .toDF("row", *names)
        .repartitionByRange(*names)
    )
    sorted_df = partitioned.sortWithinPartitions(*names)
    with_ids = written(
        sorted_df.select("row", monotonically_increasing_id().alias("id"))
    )
    partition_id = shiftright("id", _COUNTER_BITS).cast("int")
    local_index = col("id") % (1 << _COUNTER_BITS)
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    row_number = get(long_array(offsets), partition_id) + local_index
    return with_ids.select("row", row_number.alias("number")), offsets[-1]
