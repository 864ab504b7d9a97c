"""Near-duplicate detection for embeddings using cross-polytope locality-sensitive hashing (LSH).

Based on Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular
Distance" (2015). Each hash rotates a vector with three rounds of random sign flips and fast
Hadamard transforms, then returns the nearest signed axis.

Similar vectors share most of their buckets, but each pair must be verified and counted once. Each
vector's largest bucket is therefore its *primary bucket* (``home``). A pair with the same primary
bucket is counted only there, and any other pair is counted under its smallest shared key.

The *core* of a dense primary bucket is its vectors within half the threshold angle of its centroid.
By the triangle inequality they all match each other, so they are counted instead of compared.

Embeddings with the same label often share a direction, which would make them collide without being
near-duplicates. They are hashed by their *residuals*, with that direction projected out. The
smaller the residuals of a matching pair, the wider the angle between them can be. Residual norms
are therefore binned into *shells*, each with tables tuned to the widest angle of a pair whose
larger residual falls in it. Vectors with residuals too small for any shell are hashed directly.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    transform,
    when,
)

from barloom.llm.buckets import (
    bucket_sizes,
    cell_start_mask,
    into_cells,
    align_batches_to_cells,
    with_tiles,
)
from barloom.llm.columns import let
from barloom.llm.components import union_sets, with_components
from barloom.plans.scratch import written

# Each hash uses this many rotated coordinates, so recall does not depend on the dimension.
_AXES = 64
_VECTORS_PER_CHUNK = 1024
# Safety margin on the core's cosine threshold, far larger than any rounding error.
_CORE_MARGIN = 1e-9
# Unit vectors share a direction if their mean has at least this norm, unless a dense cluster is the
# cause: at least 10% of them reaching this cosine similarity to the mean.
_SHARED_CENTROID_NORM = 0.6
_DENSE_BUCKET_COSINE = 0.97
# Per shell, outermost first: the minimum cosine between a matching pair's residuals, and the number
# of hashes to add so that eight times as many tables still give 95% recall for such a pair.
_SHELLS = ((0.87, 1), (0.81, 0), (0.7, -1))
# Sentinel key for shells in which a vector cannot have a match. No key is greater.
_NO_KEY = np.iinfo(np.int64).max
_COSINE_SQL = (
    "aggregate(zip_with(unit, centre, (x, y) -> x * y), 0D, (sum, x) -> sum + x)"
)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multi-probe LSH with ``tables`` tables, ``hashes`` axes per key and ``probes`` per table.

    With the defaults, the collision probability is over 99.9% for a pair with cosine similarity
    0.98, and below one in a million for a pair of unrelated vectors.
    """

    tables: int = 8
    hashes: int = 4
    probes: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (1 <= self.tables <= 128 and 1 <= self.probes <= self.hashes + 1 <= 9):
            raise ValueError(
                "at most 128 tables, 8 hashes, and one more probe than hashes"
            )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return ``(tables, probes)`` bucket keys per unit vector, increasing with the table index.

        The first probe is the vector's own bucket. Each additional probe uses the second nearest
        axis for one hash, starting with the hash that has the smallest margin.
        """
        padded_dim = max(_AXES, 1 << (unit_vectors.shape[1] - 1).bit_length())
        columns = np.zeros((padded_dim, len(unit_vectors)), np.float32)
        columns[: unit_vectors.shape[1]] = unit_vectors.T
        shape = (self.tables, self.hashes, 3, padded_dim, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        place_values = (2 * _AXES) ** np.arange(self.hashes)[:, None]

        keys = np.empty((len(unit_vectors), self.tables, self.probes), np.int64)
        for table, rotations in enumerate(signs):
            hash_results = (
                _nearest_axes(rotate(columns, rounds)[:_AXES]) for rounds in rotations
            )
            nearest, second, margin = map(np.array, zip(*hash_results))
            base_keys = table * (2 * _AXES) ** self.hashes + (
                nearest * place_values
            ).sum(axis=0)
            probe_order = np.argsort(margin, axis=0, kind="stable")[: self.probes - 1]
            probe_offsets = np.take_along_axis(
                (second - nearest) * place_values, probe_order, axis=0
            )
            keys[:, table] = np.vstack([base_keys, base_keys + probe_offsets]).T
        return keys

    def keys_around(
        self, unit_vectors: np.ndarray, centroids: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Return ``keys`` for all shells' tables, for vectors sharing the directions ``centroids``.

        A matching pair's residuals are no further apart than the vectors, whose distance is at most
        ``max_distance``. The sine of their angle is thus at most that over the larger residual norm.
        """
        residuals = unit_vectors - centroids * (unit_vectors * centroids).sum(
            axis=1, keepdims=True
        )
        norms = np.linalg.norm(residuals, axis=1)
        max_distance = sqrt(max(2 - 2 * min_cosine, 0))
        shell_keys, outer_radius = [], np.inf
        for shell, (cosine, extra_hashes) in enumerate(_SHELLS):
            inner_radius = max_distance / sqrt(1 - cosine**2)
            hashes = min(max(self.hashes + extra_hashes, self.probes - 1, 1), 8)
            # With eight hashes, more tables would overflow a 64-bit key.
            tables = min(8 * self.tables, 128 if hashes < 8 else 32)
            hashing = replace(self, tables=tables, hashes=hashes)
            keys = hashing._keys_where(
                residuals,
                (inner_radius - max_distance <= norms) & (norms < outer_radius),
            )
            shell_keys.append(
                np.where(keys == _NO_KEY, keys, ~(keys * len(_SHELLS) + shell))
            )
            outer_radius = inner_radius
        return np.hstack(
            [*shell_keys, self._keys_where(unit_vectors, norms < outer_radius)]
        )

    def _keys_where(self, vectors: np.ndarray, mask: np.ndarray) -> np.ndarray:
        keys = np.full((len(vectors), self.tables, self.probes), _NO_KEY)
        if mask.any():
            keys[mask] = self.keys(vectors[mask])
        return keys


def rotate(columns: np.ndarray, rounds: np.ndarray) -> np.ndarray:
    """Apply sign flips and a Hadamard transform to column vectors, once per round."""
    dim = len(columns)
    for signs in rounds:
        columns = columns * (signs * dim**-0.5)
        for step in range(dim.bit_length() - 1):
            halves = columns.reshape(1 << step, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return columns


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    hashing: CrossPolytopeLSH = CrossPolytopeLSH(),
    tile_rows: int = 256,
) -> DataFrame:
    """Match ``(vec_id, embedding, label)`` rows within a label at cosine >= ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` (its number of matches), ``component_id`` (the
    minimum id in its connected component), and ``kept`` (whether that id is its own). Every match
    is verified in double precision, by its cosine or by a bound on it. ``tile_rows`` limits the
    work per task and does not affect the result.

    A row has no matches if its label is null, or its vector is null, zero or has a null or
    non-finite component. Vectors of different dimensions never match. Duplicate rows match each
    other, and ``component_id`` is null only if every id in the component is null. Extra columns
    are ignored, and empty input gives no rows.
    """
    is_valid = expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    digest = expr(
        "struct(xxhash64(label, embedding) AS a, xxhash64(1, embedding, label) AS b)"
    )
    with_digest = vectors.select(
        "vec_id", "embedding", "label", when(is_valid, digest).alias("digest")
    )
    # Deduplicate exact copies map-side, so that only distinct vectors are hashed and compared.
    distinct = written(
        with_digest.filter("digest IS NOT NULL")
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    hashed = _compute_bucket_keys(distinct, min_cosine, hashing)
    primary_buckets = _assign_primary_buckets(hashed)
    dense_members = primary_buckets.filter(col("size") > tile_rows).join(
        distinct, "node"
    )
    core_members = _find_core_members(dense_members, min_cosine)
    verified_edges = _build_candidate_cells(
        distinct, hashed, primary_buckets, core_members, tile_rows
    ).mapInArrow(
        partial(_verify_candidates, min_cosine, hashing),
        "node long, reaches long, links long",
    )
    edges = written(verified_edges.unionByName(_build_core_edges(core_members)))
    match_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct.join(match_counts, "node", "left").selectExpr(
        "node", "first_id", "digest", "copies - 1 + nvl(links, 0) AS n_links"
    )
    components = with_components(nodes, edges.selectExpr("node AS a", "reaches AS b"))
    return with_digest.join(components, "digest", "left").selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(component_id, vec_id) AS component_id",
        "vec_id <=> nvl(component_id, vec_id) AS kept",
    )


def _compute_bucket_keys(
    distinct: DataFrame, min_cosine: float, hashing: CrossPolytopeLSH
) -> DataFrame:
    """Compute each node's bucket ``keys``, scoped to the ``space`` of its label and dimension."""
    with_space = distinct.selectExpr(
        "node", "xxhash64(label, size(embedding)) AS space", "embedding"
    )
    members = with_space.select("space", _l2_normalize("embedding").alias("unit"))
    centroids = written(
        _compute_centroids(members, "space").filter(
            col("pull") >= _SHARED_CENTROID_NORM
        )
    )
    is_near_centroid = expr(f"int({_COSINE_SQL} >= {_DENSE_BUCKET_COSINE}) AS in_crowd")
    by_space = written(
        members.join(centroids, "space").select("space", is_near_centroid)
    ).groupBy("space")
    low_density_spaces = by_space.agg(avg("in_crowd").alias("share")).filter(
        "share < 0.1"
    )
    shared_directions = written(
        centroids.join(low_density_spaces, "space").select("space", "centre")
    )
    return written(
        with_space.join(shared_directions, "space", "left").mapInArrow(
            partial(_hash, min_cosine, hashing),
            "node long, space long, keys array<long>",
        )
    )


def _compute_centroids(members: DataFrame, key: str) -> DataFrame:
    """Return the direction (``centre``) and norm (``pull``) of the mean ``unit`` per ``key``."""
    by_dimension = members.select(key, posexplode("unit")).groupBy(key, "pos")
    dimension_means = by_dimension.agg(avg("col").alias("x")).groupBy(key)
    means = dimension_means.agg(
        expr("sort_array(collect_list(struct(pos, x))).x AS mean")
    )
    return means.select(
        key, _l2_normalize("mean").alias("centre"), _l2_norm("mean").alias("pull")
    )


def _assign_primary_buckets(hashed: DataFrame) -> DataFrame:
    """Return each colliding node's shared ``buckets``, the largest (``home``), and its ``size``."""
    keys = hashed.selectExpr("node", "space", "explode(keys) AS key").filter(
        f"key < {_NO_KEY}"
    )
    entries = keys.selectExpr("node", "key", "xxhash64(space, key) AS bucket")
    return written(
        entries.join(bucket_sizes(entries, more_than=1), "bucket")
        .groupBy("node")
        .agg(
            F.max(struct("size", col("bucket").alias("home"))).alias("largest"),
            collect_list(struct("key", "bucket")).alias("buckets"),
        )
        .select("node", "largest.*", "buckets")
    )


def _find_core_members(dense_members: DataFrame, min_cosine: float) -> DataFrame:
    """Return ``node``, ``home`` and ``copies`` for vectors near their primary bucket's centroid."""
    members = written(
        dense_members.select(
            "node", "home", "copies", _l2_normalize("embedding").alias("unit")
        )
    )
    half_angle_cosine = sqrt(max(1 + min_cosine, 0) / 2)
    return written(
        members.join(written(_compute_centroids(members, "home")), "home")
        .filter(expr(_COSINE_SQL) >= half_angle_cosine + _CORE_MARGIN)
        .select("node", "home", "copies")
    )


def _l2_normalize(vector_col: str) -> Column:
    """Scale a vector to unit length, or return null if its squares could overflow or underflow."""

    def divide_by_norm(norm: Column) -> Column:
        return when(
            norm.between(1e-100, 1e100), transform(vector_col, lambda x: x / norm)
        )

    return let(_l2_norm(vector_col), divide_by_norm)


def _l2_norm(vector_col: str) -> Column:
    return F.sqrt(
        aggregate(vector_col, lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _build_core_edges(core_members: DataFrame) -> DataFrame:
    """Return each core node's match count within its core and an edge to the core's lowest node."""
    totals = written(
        core_members.groupBy("home").agg(
            F.min("node").alias("reaches"), F.sum("copies").alias("total")
        )
    )
    return core_members.join(totals, "home").selectExpr(
        "node", "reaches", "total - copies AS links"
    )


def _build_candidate_cells(
    distinct: DataFrame,
    hashed: DataFrame,
    primary_buckets: DataFrame,
    core_members: DataFrame,
    tile_rows: int,
) -> DataFrame:
    """Co-locate vectors by shared bucket. Only keys are shuffled to find those buckets."""
    memberships = written(
        primary_buckets.join(core_members.select("node", "copies"), "node", "left")
        .select("node", "home", isnotnull("copies").alias("core"), inline("buckets"))
        .withColumn("party", expr("if(core OR home != bucket, home, NULL)"))
    )
    tile_assignments = (
        with_tiles(memberships, tile_rows)
        .groupBy("node", "home", "core")
        .agg(collect_list(struct("key", "bucket", "tile", "partners")).alias("seats"))
    )
    members = tile_assignments.join(hashed, "node").join(distinct, "node")
    return into_cells(
        members.select(
            "node", "home", "core", "copies", "embedding", "keys", inline("seats")
        )
    )


def _nearest_axes(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's nearest and second nearest signed axes, and the margin between them."""
    scores = np.vstack([columns, -columns])
    vector_idx = np.arange(columns.shape[1])
    nearest = scores.argmax(axis=0)
    best_scores = scores[nearest, vector_idx]
    scores[nearest, vector_idx] = -np.inf
    second = scores.argmax(axis=0)
    return nearest, second, best_scores - scores[second, vector_idx]


def _group_by_shape(
    batch: pa.RecordBatch, array_col: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by embedding and ``array_col`` length, yielding each with its embedding matrix.

    The embeddings are rescaled so that squaring them cannot overflow.
    """
    dims, array_lengths = (
        batch[name].value_lengths().fill_null(0) for name in ("embedding", array_col)
    )
    shapes = np.asarray(dims, np.int64) << 32 | np.asarray(array_lengths)
    for shape in np.unique(shapes):
        rows = batch.filter(shapes == shape)
        matrix = np.asarray(rows["embedding"].flatten(), np.float64).reshape(
            len(rows), -1
        )
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield rows, np.ldexp(matrix, -exponents)


def _hash(
    min_cosine: float, hashing: CrossPolytopeLSH, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_CHUNK):
            for rows, matrix in _group_by_shape(
                batch.slice(start, _VECTORS_PER_CHUNK), "centre"
            ):
                unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                if len(centroids := rows["centre"].flatten().to_numpy()):
                    keys = hashing.keys_around(
                        unit_vectors, centroids.reshape(unit_vectors.shape), min_cosine
                    )
                else:
                    keys = hashing.keys(unit_vectors)
                offsets = np.arange(len(keys) + 1) * keys[0].size
                key_lists = pa.ListArray.from_arrays(offsets, keys.ravel())
                yield rows.select(["node", "space"]).append_column("keys", key_lists)


def _verify_candidates(
    min_cosine: float, hashing: CrossPolytopeLSH, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the match count and local component root of each node that has matches in a cell."""
    for batch in align_batches_to_cells(batches):
        for cells, matrix in _group_by_shape(batch, "keys"):
            nodes = cells["node"].to_numpy()
            copies = cells["copies"].to_numpy()
            roots = nodes.copy()
            match_counts = np.zeros(len(cells), np.int64)
            for cell_slice, a, b in _iter_edges_by_cell(
                cells, matrix, min_cosine, hashing
            ):
                np.add.at(match_counts[cell_slice], a, copies[cell_slice][b])
                np.add.at(match_counts[cell_slice], b, copies[cell_slice][a])
                parents = np.arange(cell_slice.stop - cell_slice.start)
                union_sets(parents, a, b)
                roots[cell_slice] = nodes[cell_slice][parents]
            edges = pa.record_batch(
                {"node": nodes, "reaches": roots, "links": match_counts}
            )
            yield edges.filter(match_counts > 0)


def _iter_edges_by_cell(
    cells: pa.RecordBatch,
    matrix: np.ndarray,
    min_cosine: float,
    hashing: CrossPolytopeLSH,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each cell's row slice and the local indices of the matching pairs counted in it."""
    norms = np.linalg.norm(matrix, axis=1)
    keys = cells["keys"].flatten().to_numpy().reshape(len(cells), -1, hashing.probes)
    side, primary_bucket, bucket, key = (
        cells[name].to_numpy() for name in ("side", "home", "bucket", "key")
    )
    is_core = cells["core"].to_numpy(zero_copy_only=False)
    for start, stop in pairwise([*np.flatnonzero(cell_start_mask(cells)), len(cells)]):
        left, right = (
            start + np.flatnonzero(side[start:stop] != excluded) for excluded in (1, -1)
        )
        is_match = (
            matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            >= min_cosine
        )
        a, b = np.nonzero(is_match if side[start] else np.triu(is_match, 1))
        a, b = left[a], right[b]
        should_count = (primary_bucket[a] == bucket[start]) & ~(is_core[a] & is_core[b])
        cross_bucket = np.flatnonzero(primary_bucket[a] != primary_bucket[b])
        should_count[cross_bucket] = ~_share_smaller_key(
            keys, key[start], a[cross_bucket], b[cross_bucket]
        )
        yield slice(start, stop), a[should_count] - start, b[should_count] - start


def _share_smaller_key(
    keys: np.ndarray, key: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    found = np.zeros(len(a), bool)
    for table in range(keys.shape[1]):
        if found.all():
            break
        keys_a = keys[a[~found], table, :, None]
        keys_b = keys[b[~found], table, None, :]
        found[~found] = ((keys_a == keys_b) & (keys_a < key)).any(axis=(1, 2))
    return found
