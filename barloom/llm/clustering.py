"""Clustering embeddings around centroids, in integers so that every cluster gets the same result.

Each vector is measured once against a few pivots, and its apex over them is written beside it. In
every round the apexes rule out most centroids, and only the others are compared exactly. A round is
one scan that shuffles nothing but each task's sums.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    expr,
    lit,
    posexplode,
    sha2,
    sqrt,
)

from barloom.llm.simplex import Simplex, distance_bounds, squared_distances
from barloom.plans.scratch import written
from barloom.sources.tables import create_small_table

# Between points no longer than this, every squared distance fits 64 bits.
_MAX_POINT_NORM = 1.5e9
_BOUNDS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class Clustering:
    """The result of `cluster_vectors`.

    ``members`` has every ``vec_id`` with its ``cluster``, its squared ``distance`` from the
    centroid, and the number of centroids that were ``compared`` exactly. ``clusters`` has a row for
    each ``cluster``: its ``centroid``, ``size`` and ``inertia``, the sum of those distances.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    clusters: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
    pivots: int = 16,
) -> Clustering:
    """Cluster the rows ``(vec_id, embedding)`` as points with the components ``floor(scale * x)``.

    Centroids start as the points with the least SHA-256 of ``seed:vec_id``. Each round assigns
    every point to its nearest centroid, on a tie the lowest numbered, and moves each centroid that
    has points to the floor of their mean. Then points are assigned once more. ``pivots`` decides
    how many comparisons are saved, never the result.

    A vector is left out if it is null, has another length than ``dimensions``, or has a null or
    non-finite component. Repeated rows each count. For a start, null ids come last and equal ids go
    by their points. Fewer points than ``clusters`` give as many clusters, and an empty table none.
    Further columns are ignored. Raises ``ValueError`` if a point is longer than 1.5e9, since
    distances would overflow; a lower ``scale`` mends that.
    """
    if min(dimensions, clusters, pivots) < 1:
        raise ValueError("there must be at least one dimension, cluster and pivot")
    points = _quantize_vectors(vectors, dimensions, scale)
    centroids = _init_centroids(points, clusters, seed).reshape(-1, dimensions)
    simplex = Simplex.spanning(centroids, min(pivots, len(centroids)))
    placed = written(
        points.mapInArrow(
            partial(_project_to_simplex, simplex),
            "vec_id long, point array<int>, apex binary",
        )
    )
    for _ in range(rounds):
        centroids = _update_centroids(placed, simplex, centroids)

    schema = "vec_id long, cluster int, distance long, compared int"
    members = written(
        placed.mapInArrow(partial(_assign_clusters, simplex, centroids), schema)
    )
    totals = members.groupBy("cluster").agg(
        count("*").alias("size"), expr("sum(distance::decimal(19, 0)) AS inertia")
    )
    numbered = [
        {"cluster": n, "centroid": each} for n, each in enumerate(centroids.tolist())
    ]
    described = create_small_table(
        vectors.sparkSession, "cluster int, centroid array<long>", numbered
    )
    described = described.join(totals, "cluster", "left")
    return Clustering(members, written(described.fillna(0, ["size", "inertia"])))


def nearest_centroids(
    points: np.ndarray,
    apexes: np.ndarray,
    centroids: np.ndarray,
    centroid_apexes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's nearest centroid, its squared distance, and how many were compared exactly.

    The centroid with the least upper bound is measured first. Only those whose lower bound does not
    exceed that distance can match or beat it.
    """
    lower, upper = distance_bounds(apexes, centroid_apexes)
    each = np.arange(len(points))
    likeliest = upper.argmin(axis=1)
    squares = np.full(lower.shape, np.iinfo(np.int64).max)
    squares[each, likeliest] = squared_distances(points, centroids[likeliest])
    rivals = lower <= np.sqrt(squares[each, likeliest])[:, None]
    rivals[each, likeliest] = False
    point, rival = np.nonzero(rivals)
    squares[point, rival] = squared_distances(points[point], centroids[rival])
    return squares.argmin(axis=1), squares.min(axis=1), rivals.sum(axis=1) + 1


def _quantize_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    usable = vectors.filter(
        f"size(embedding) = {dimensions} AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    squares = expr("aggregate(embedding, 0D, (total, x) -> total + double(x) * x)")
    [(longest,)] = usable.agg(sqrt(F.max(squares)) * scale).collect()
    if (longest or 0) > _MAX_POINT_NORM:
        raise ValueError(
            f"a point of length {longest:.3g} is too long for 64-bit distances"
        )
    return usable.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> int(floor({scale} * double(x)))) AS point",
    )


def _init_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    lot = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    drawn = points.select(lot.alias("lot"), "point").orderBy(
        asc_nulls_last("lot"), "point"
    )
    return np.array([row.point for row in drawn.take(clusters)], np.int64)


def _update_centroids(
    placed: DataFrame, simplex: Simplex, centroids: np.ndarray
) -> np.ndarray:
    """The centroids after one round. Only their own components are collected."""
    sums = placed.drop("vec_id").mapInArrow(
        partial(_sum_clusters, simplex, centroids),
        "cluster int, size long, sums array<long>",
    )
    components = (
        sums.select("cluster", "size", posexplode("sums"))
        .groupBy("cluster", "pos")
        .agg(expr("sum(col::decimal(19, 0))"), F.sum("size"))
    )
    moved = centroids.copy()
    for cluster, position, total, size in components.collect():
        moved[cluster, position] = int(total) // size
    return moved


def _project_to_simplex(
    simplex: Simplex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        apexes = simplex.apexes(_to_point_matrix(batch))
        yield batch.append_column("apex", pa.array(map(bytes, apexes), pa.binary()))


def _iter_assignments(
    simplex: Simplex, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, tuple]]:
    for batch in filter(len, batches):
        centroid_apexes = simplex.apexes(centroids)
        step = _BOUNDS_PER_CHUNK // len(centroids) + 1
        for start in range(0, len(batch), step):
            rows = batch.slice(start, step)
            apexes = np.frombuffer(b"".join(rows["apex"].to_pylist())).reshape(
                len(rows), -1
            )
            points = _to_point_matrix(rows)
            yield rows, points, nearest_centroids(
                points, apexes, centroids, centroid_apexes
            )


def _sum_clusters(
    simplex: Simplex, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sizes = np.zeros(len(centroids), np.int64)
    sums = np.zeros_like(centroids)
    for _, points, (nearest, *_) in _iter_assignments(simplex, centroids, batches):
        np.add.at(sizes, nearest, 1)
        np.add.at(sums, nearest, points)
    if len(filled := np.flatnonzero(sizes).astype(np.int32)):
        yield pa.record_batch(
            {"cluster": filled, "size": sizes[filled], "sums": [*sums[filled]]}
        )


def _assign_clusters(
    simplex: Simplex, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, _, (nearest, distances, compared) in _iter_assignments(
        simplex, centroids, batches
    ):
        yield pa.record_batch(
            {
                "vec_id": rows["vec_id"],
                "cluster": nearest.astype(np.int32),
                "distance": distances,
                "compared": compared.astype(np.int32),
            }
        )


def _to_point_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return np.asarray(rows["point"].flatten(), np.int64).reshape(len(rows), -1)
