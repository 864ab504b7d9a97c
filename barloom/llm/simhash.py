"""Near-duplicate document detection using SimHash fingerprints and pigeonhole blocking.

Based on Charikar (2002), and Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web
Crawling" (2007). When the 64 bits are split into ``d + k`` blocks, fingerprints within Hamming
distance ``d`` match on at least ``k`` blocks. Joining on every combination of ``k`` blocks
therefore finds every near-duplicate pair.

Near-duplicates of a single text produce skewed buckets. In those buckets, a sorted-neighbourhood
pass connects most rows in linear time. Only the remaining rows are compared against all the others.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, struct

from barloom.llm.batches import map_column, run_start_mask, utf8_values
from barloom.llm.buckets import (
    bucket_sizes,
    cell_start_mask,
    into_cells,
    align_batches_to_cells,
    with_tiles,
)
from barloom.llm.columns import document_key, long_array, sanitize_text
from barloom.llm.components import find_component_roots, union_sets, with_components
from barloom.plans.scratch import written

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_EXPECTED_COLLISIONS_PER_BUCKET = 16
_NEIGHBOUR_WINDOW_SIZE = 64

# Row indices to compare. Each chunk has at most as many pairs as the batch has rows.
_Pairs = Iterator[tuple[np.ndarray, np.ndarray]]
_Candidates = Iterator[tuple[pa.RecordBatch, _Pairs]]
_CandidateGenerator = Callable[[Iterator[pa.RecordBatch]], _Candidates]


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Replace the ``text`` column with its SimHash, a long column named ``fingerprint``.

    ASCII letters are lower-cased, and each shingle of ``shingle_words`` consecutive words is joined
    with spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than half of
    the hashes. Shorter texts form a single shingle, and null or blank texts get fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        hashes = [_simhash(text, shingle_words) for text in utf8_values(texts)]
        return [pa.array(hashes, pa.int64())]

    return map_column(
        docs.withColumn("text", sanitize_text()),
        "text",
        fingerprint_batch,
        "fingerprint long",
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum id in each connected component. It is null only if every id in the component is null.
    Null and blank texts get fingerprint zero and are clustered like any other text. Duplicate rows
    are preserved and extra columns are ignored. ``tile_rows`` limits the work per task without
    affecting the result. Long texts are not truncated, and empty input produces empty output.
    """
    clustered_df = _assign_components(
        docs.select("doc_id", "text"), shingle_words, max_distance, tile_rows
    )
    return clustered_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by `cluster_near_duplicates`.

    The row with the lowest ``doc_id`` is kept, nulls last. Exact duplicates are reduced to one row.
    """
    keyed_df = docs.select("doc_id", "text", document_key().alias("key"))
    canonical_keys_df = (
        _assign_components(keyed_df, shingle_words, max_distance, tile_rows)
        .groupBy("root")
        .agg(F.min(struct(isnull("doc_id"), "key"))["key"].alias("key"))
    )
    # Match the join key types exactly so the join and the window share one shuffle of the texts.
    join_key = document_key().cast(canonical_keys_df.schema["key"].dataType)
    rows_df = docs.select(join_key.alias("key"), struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated_df = (
        rows_df.join(canonical_keys_df, "key", "left_semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return deduplicated_df.select("row.*")


def build_block_masks(max_distance: int, count: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    Larger fingerprint counts use more and wider masks to limit random collisions per fingerprint.
    """
    for matching_blocks in range(2, 7):
        num_blocks = max_distance + matching_blocks
        if count <= _EXPECTED_COLLISIONS_PER_BUCKET << matching_blocks * (
            64 // num_blocks
        ):
            break
    bounds = [64 * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    masks = [
        sum(combination) for combination in combinations(block_masks, matching_blocks)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance <= 16:
        raise ValueError(
            "a shingle needs a word, and the distance must be 0 to 16 bits"
        )
    fingerprints_df = written(compute_fingerprints(docs, shingle_words))
    # Map-side aggregation collapses duplicates, so only distinct fingerprints are compared.
    nodes_df = written(
        fingerprints_df.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    components_df = with_components(
        nodes_df, _build_edges(nodes_df, max_distance, tile_rows)
    )
    return fingerprints_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )


def _build_edges(nodes_df: DataFrame, max_distance: int, tile_rows: int) -> DataFrame:
    """Return a sparse set of edges ``(a, b)`` that connects all near-duplicate fingerprints."""

    def verify_candidates(df: DataFrame, pairing: _CandidateGenerator) -> DataFrame:
        build_forest = partial(_build_spanning_forest, max_distance, pairing)
        return written(df.mapInArrow(build_forest, "a long, b long"))

    masks = long_array(build_block_masks(max_distance, nodes_df.count()))
    bucketed_df = nodes_df.select("node", explode(masks).alias("mask")).selectExpr(
        "node", "xxhash64(mask, node & mask) AS bucket"
    )
    skewed_buckets_df = bucket_sizes(bucketed_df, more_than=tile_rows)
    unskewed_df = bucketed_df.join(skewed_buckets_df, "bucket", "left_anti")
    edges_df = verify_candidates(
        into_cells(unskewed_df.selectExpr("*", "0 AS tile", "1 AS partners")),
        _generate_cell_pairs,
    )
    if skewed_buckets_df.isEmpty():
        return edges_df

    skewed_df = written(bucketed_df.join(skewed_buckets_df, "bucket", "left_semi"))
    sorted_df = skewed_df.repartitionByRange("bucket", "node").sortWithinPartitions(
        "bucket", "node"
    )
    neighbour_edges_df = verify_candidates(
        sorted_df,
        partial(_generate_neighbour_pairs, min(_NEIGHBOUR_WINDOW_SIZE, tile_rows)),
    )
    roots_df = written(
        find_component_roots(edges_df.union(neighbour_edges_df)).toDF("node", "party")
    )
    tiled_df = with_tiles(written(skewed_df.join(roots_df, "node", "left")), tile_rows)
    return verify_candidates(into_cells(tiled_df), _generate_cell_pairs).union(roots_df)


def _build_spanning_forest(
    max_distance: int, pairing: _CandidateGenerator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each batch's candidate pairs that are within ``max_distance``."""
    for batch, pairs in pairing(batches):
        fingerprints = batch["node"].to_numpy().view(np.uint64)
        nodes, node_indices = np.unique(batch["node"], return_inverse=True)
        roots = np.arange(len(nodes))
        for a, b in pairs:
            is_match = (
                np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
            )
            union_sets(roots, node_indices[a[is_match]], node_indices[b[is_match]])
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _generate_neighbour_pairs(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> _Candidates:
    """Pair each row with the next ``reach`` rows of its batch."""

    def generate_pairs(row_indices: np.ndarray) -> _Pairs:
        return ((row_indices[:-lag], row_indices[lag:]) for lag in range(1, reach + 1))

    return ((batch, generate_pairs(np.arange(len(batch)))) for batch in batches)


def _generate_cell_pairs(batches: Iterator[pa.RecordBatch]) -> _Candidates:
    """Pair each row with the rows of its cell's lower tile, or earlier rows in a one-tile cell."""

    def generate_pairs(is_cell_start: np.ndarray, side: np.ndarray) -> _Pairs:
        row_indices = np.arange(len(side))
        cell_start = np.maximum.accumulate(row_indices * is_cell_start)
        tile_start = np.maximum.accumulate(
            row_indices * (is_cell_start | run_start_mask(side))
        )
        candidate_counts = np.where(side == 0, row_indices, tile_start) - cell_start
        for offset in range(candidate_counts.max()):
            row_indices = row_indices[candidate_counts[row_indices] > offset]
            yield row_indices, cell_start[row_indices] + offset

    for batch in align_batches_to_cells(batches):
        yield batch, generate_pairs(cell_start_mask(batch), batch["side"].to_numpy())


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )
