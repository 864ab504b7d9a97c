"""Deterministic k-means that is independent of input partitioning.

MLlib seeds its centroids per partition, so its clusters change with the partitioning and may be
empty. Schedules that are shared by cluster need assignments to be stable across reruns.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    sqrt,
    xxhash64,
)

from barloom.plans.scratch import materialize

Centroids = list[list[float]]

# Round centroids to remove floating-point noise that depends on task completion order.
_CENTROID_DIGITS = 13


def with_clusters(
    points: DataFrame, num_clusters: int, tolerance: float = 0.005
) -> DataFrame:
    """Add each ``point``'s zero-based ``cluster`` and its ``distance`` to that cluster's mean.

    No cluster is empty; there are fewer than ``num_clusters`` only if there are too few distinct
    points. Lloyd's algorithm iterates until the fraction of points closer to another cluster's
    mean is at most ``tolerance``.
    """
    points = materialize(points)
    seeds = (
        points.select("point")
        .distinct()
        .orderBy(xxhash64("point"), "point")
        .take(num_clusters)
    )
    centroids = [seed.point for seed in seeds]
    if not centroids:
        return points.withColumns({"cluster": lit(0), "distance": lit(0.0)})

    # ``means`` are for the clusters assigned by ``prev_centroids``, which is None if any was empty.
    prev_centroids = means = None
    while True:
        stats = _compute_cluster_stats(points, centroids, prev_centroids or centroids)
        num_reassigned = sum(row.moved for row in stats)
        num_points = sum(row.size for row in stats)
        if prev_centroids and num_reassigned <= tolerance * num_points:
            break
        means = [row.mean for row in sorted(stats)]
        prev_centroids = centroids if len(means) == len(seeds) else None
        centroids = [
            [round(value, _CENTROID_DIGITS) for value in mean] for mean in means
        ]
        while len(centroids) < len(seeds):
            centroids.append(_farthest_point(points, centroids))

    distance = sqrt(get(_squared_distances(means), col("cluster")))
    return points.withColumn("cluster", _nearest_centroid(prev_centroids)).withColumn(
        "distance", distance
    )


def _compute_cluster_stats(
    points: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> list[Row]:
    """Collect each cluster's ``size``, ``mean`` and count of newly assigned points (``moved``)."""
    mean_cols = [expr(f"avg(point[{axis}])") for axis in range(len(centroids[0]))]
    assigned = points.withColumns(
        {
            "cluster": _nearest_centroid(centroids),
            "before": _nearest_centroid(prev_centroids),
        }
    )
    stats = assigned.groupBy("cluster").agg(
        count("*").alias("size"),
        expr("count_if(cluster != before) AS moved"),
        array(*mean_cols).alias("mean"),
    )
    return stats.collect()


def _squared_distances(centroids: Centroids) -> Column:
    centroids_sql = _array_sql(
        _array_sql(f"{value!r}D" for value in centroid) for centroid in centroids
    )
    squares_sql = "zip_with(point, centre, (p, c) -> (p - c) * (p - c))"
    return expr(
        f"transform({centroids_sql}, centre -> aggregate({squares_sql}, 0D, (a, b) -> a + b))"
    )


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _farthest_point(points: DataFrame, centroids: Centroids) -> list[float]:
    return (
        points.orderBy(desc(array_min(_squared_distances(centroids))), "point")
        .first()
        .point
    )
