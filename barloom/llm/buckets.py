"""Self-join within hash buckets, with bounded task size regardless of bucket skew.

A large bucket is hash-partitioned into tiles, and each pair of tiles forms a cell. Any two members
are compared in exactly one cell, unless both belong to the bucket's largest ``party``: a group whose
members the caller does not need to compare with each other. A bucket dominated by one party
therefore has linear rather than quadratic cost. Pairs are only generated inside a task, one slice
at a time, and the task outputs one row per member.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from barloom.llm.batches import run_start_mask
from barloom.plans.scratch import written
from barloom.plans.session import spread


def bucket_sizes(entries: DataFrame, more_than: int) -> DataFrame:
    """Return the ``size`` of each ``bucket`` whose entry count exceeds ``more_than``."""
    sizes = entries.groupBy("bucket").agg(count("*").alias("size"))
    return written(sizes.filter(col("size") > more_than))


def with_tiles(entries: DataFrame, rows_per_tile: int) -> DataFrame:
    """Assign each ``node`` in a ``bucket`` to a ``tile``.

    ``partners`` is the number of tiles that the tile is paired with. The largest non-null ``party``
    gets the last tiles, which are not paired with each other. Buckets that contain only that party
    are dropped.
    """
    party_counts = entries.groupBy("bucket", "party").count()
    bucket_stats = party_counts.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        expr("max(struct(count, party)) FILTER (WHERE party IS NOT NULL)").alias(
            "largest"
        ),
    )
    tile_counts = bucket_stats.selectExpr(
        "bucket",
        "largest.party AS largest_party",
        f"ceil(nvl(largest.count, 0) / {rows_per_tile}) AS party_tiles",
        f"ceil((size - nvl(largest.count, 0)) / {rows_per_tile}) AS open_tiles",
    )
    tile_expr = """if(party = largest_party,
        struct(open_tiles + pmod(xxhash64(node), party_tiles) AS tile, open_tiles AS partners),
        struct(pmod(xxhash64(node), open_tiles) AS tile, open_tiles + party_tiles AS partners))"""
    candidates = entries.join(written(tile_counts.filter("open_tiles > 0")), "bucket")
    return candidates.withColumn("seat", expr(tile_expr)).select(
        *entries.drop("party").columns, "seat.*"
    )


def into_cells(entries: DataFrame) -> DataFrame:
    """Replicate each entry to the cells pairing its ``tile`` with the first ``partners`` tiles.

    The rows of each cell in a bucket are colocated in one partition and sorted by ``side``: -1 for
    the lower-numbered tile, 1 for the higher, or 0 if the cell pairs a tile with itself.
    """
    replicated = entries.withColumn(
        "partner", expr("explode(sequence(0, partners - 1))")
    )
    cell_entries = replicated.withColumns(
        {
            "cell": expr(
                "shiftleft(bigint(least(tile, partner)), 32) + greatest(tile, partner)"
            ),
            "side": expr("tinyint(sign(tile - partner))"),
        }
    ).drop("tile", "partners", "partner")
    return spread(cell_entries, "bucket", "cell").sortWithinPartitions(
        "bucket", "cell", "side"
    )


def align_batches_to_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition so that no cell is split across batches."""
    buffered = None
    for batch in filter(len, batches):
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        if last_cell_start := np.flatnonzero(cell_start_mask(buffered))[-1]:
            yield buffered.slice(0, last_cell_start)
            buffered = buffered.slice(last_cell_start)
    if buffered is not None:
        yield buffered


def cell_start_mask(batch: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask marking the first row of each cell."""
    return run_start_mask(batch["bucket"].to_numpy(), batch["cell"].to_numpy())
