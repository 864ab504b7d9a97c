from hashlib import sha256
from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql.functions import avg, lit

from barloom.llm.clustering import cluster_vectors, nearest_centroids
from barloom.llm.queries import centroid_clusters, read_corpus
from barloom.llm.simplex import Simplex, distance_bounds
from barloom.sources.tables import create_small_table
from tests.llm.helpers import sorted_tuples


def embeddings(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return create_small_table(spark, "vec_id long, embedding array<double>", records)


def digest(text):
    return sha256(text.encode()).hexdigest()


def reference_clustering(rows, dimensions, num_clusters, num_iterations=3):
    """Run integer k-means in Python; return ``(vec_id, cluster, distance)`` rows and centroids."""
    points = [
        (vec_id, [floor(64 * x) for x in vector])
        for vec_id, vector in rows
        if vector and len(vector) == dimensions
        if all(x is not None and isfinite(x) for x in vector)
    ]
    hashed_points = sorted(
        ("z" if n is None else digest(f"1:{n}"), point) for n, point in points
    )
    centroids = [point for _, point in hashed_points[:num_clusters]]

    def find_nearest_centroid(point):
        sq_distances = [
            sum((x - y) ** 2 for x, y in zip(point, centroid)) for centroid in centroids
        ]
        return sq_distances.index(min(sq_distances)), min(sq_distances)

    for _ in range(num_iterations):
        members = [[] for _ in centroids]
        for _, point in points:
            members[find_nearest_centroid(point)[0]].append(point)
        centroids = [
            [sum(axis) // len(cluster_points) for axis in zip(*cluster_points)]
            or prev_centroid
            for cluster_points, prev_centroid in zip(members, centroids)
        ]
    return [
        (vec_id, *find_nearest_centroid(point)) for vec_id, point in points
    ], centroids


def assert_matches_reference(actual, rows, dimensions, num_clusters):
    members, centroids = reference_clustering(rows, dimensions, num_clusters)
    assert sorted_tuples(actual.members.drop("compared")) == sorted_tuples(members)
    distances = [
        [dist for _, cluster, dist in members if cluster == n]
        for n in range(len(centroids))
    ]
    assert sorted(map(tuple, actual.clusters.collect())) == [
        (n, centroid, len(distances[n]), sum(distances[n]))
        for n, centroid in enumerate(centroids)
    ]


def make_edge_case_points(shape):
    rng = np.random.default_rng(len(shape))
    lattice = rng.integers(-2, 3, (400, 12))
    return {
        "spread": rng.integers(-99, 99, (400, 12)),
        "full of ties": lattice,
        "on a line": lattice[:, :1] * rng.integers(-9, 9, 12),
        "nearly flat": lattice[:, :2] @ rng.integers(-(10**6), 10**6, (2, 12))
        + lattice,
        "far from the pivots": lattice + 10**8 * (np.arange(400) > 30)[:, None],
        "all equal": np.ones((400, 12), np.int64),
    }[shape]


@pytest.mark.parametrize("pivots", [1, 4, 16])
@pytest.mark.parametrize(
    "shape",
    [
        "spread",
        "full of ties",
        "on a line",
        "nearly flat",
        "far from the pivots",
        "all equal",
    ],
)
def test_distance_bounds_hold_and_never_prune_nearest_centroid(shape, pivots):
    points = make_edge_case_points(shape)
    simplex = Simplex.spanning(points[:20], pivots)
    centroids = points[10:50]
    apexes = simplex.apexes(points)
    sq_distances = np.square(points[:, None] - centroids).sum(axis=2)
    lower, upper = distance_bounds(apexes, apexes[10:50])
    assert (lower <= np.sqrt(sq_distances)).all() and (
        np.sqrt(sq_distances) <= upper
    ).all()
    nearest, distances, _ = nearest_centroids(points, apexes, centroids, apexes[10:50])
    assert (nearest == sq_distances.argmin(axis=1)).all() and (
        distances == sq_distances.min(axis=1)
    ).all()


def test_prunes_most_centroids_and_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(12, 64))[np.arange(600) % 12] + rng.normal(size=(600, 64)) / 4
    )
    rows = list(enumerate(vectors.tolist()))
    actual = cluster_vectors(embeddings(spark, rows).repartition(7), dimensions=64)
    assert_matches_reference(actual, rows, 64, 16)
    assert actual.members.agg(avg("compared")).first()[0] < 4


def test_handles_edge_case_rows_ties_and_empty_clusters(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
    ]
    rows = [
        *enumerate(invalid),
        *[(20, [-0.01, 0.5])] * 3,
        (20, [-0.3, 0.0]),
        (21, [0.0, -0.0]),
    ]
    rows += [(None, [-2e7, 1e6]), (None, [1.0, 1.0]), (-5, [-0.01, 0.5])]
    df = embeddings(spark, rows).withColumns({"point": lit(1), "cluster": lit("x")})
    for num_clusters in (3, 16):
        assert_matches_reference(
            cluster_vectors(df, 2, num_clusters), rows, 2, num_clusters
        )


def test_empty_input_returns_no_clusters(spark):
    actual = cluster_vectors(embeddings(spark, []), dimensions=2)
    assert actual.members.collect() == actual.clusters.collect() == []


def test_rejects_vectors_whose_distances_would_overflow(spark):
    with pytest.raises(ValueError, match="too long"):
        cluster_vectors(embeddings(spark, [(1, [1e300, 0.0])]), dimensions=2)


def test_job_matches_reference_clustering(spark, data_dir):
    rows = (
        read_corpus(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    members, centroids = reference_clustering(rows, 64, 16)
    inertia = [
        sum(dist for _, cluster, dist in members if cluster == n) for n in range(16)
    ]
    digests = [digest(",".join(map(str, centroid))) for centroid in centroids]
    assert sorted_tuples(centroid_clusters(spark, data_dir)) == sorted_tuples(
        [
            (n, cluster, dist, inertia[cluster], sum(inertia), digests[cluster])
            for n, cluster, dist in members
        ]
    )
