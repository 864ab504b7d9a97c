from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from barloom.llm import embedding_dedup
from barloom.llm.embedding_dedup import (
    CrossPolytopeLSH,
    find_near_duplicate_vectors,
    rotate,
)
from barloom.llm.queries import embedding_classes, read_corpus
from barloom.sources.tables import create_small_table
from tests.llm.helpers import connected_component_ids, record_cell_rows, sorted_tuples


def embeddings(spark, rows):
    records = [dict(zip(("vec_id", "embedding", "label"), row)) for row in rows]
    return create_small_table(
        spark, "vec_id long, embedding array<float>, label int", records
    )


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def brute_force(rows):
    normalized = [
        (n, unit(np.float32(vector).astype(float)), label) for n, vector, label in rows
    ]
    edges = [
        (a, b)
        for (a, x, label_a), (b, y, label_b) in combinations(normalized, 2)
        if label_a == label_b and len(x) == len(y) and x @ y >= 0.98
    ]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = connected_component_ids([n for n, *_ in rows], edges)
    return [
        (n, degrees[n], component_ids[n], component_ids[n] == n) for n in component_ids
    ]


def test_rotation_preserves_norms_and_angles():
    rng = np.random.default_rng(0)
    columns = rng.normal(size=(64, 5))
    rotated = rotate(columns, rng.choice([-1.0, 1.0], (3, 64, 1)))
    assert np.allclose(rotated.T @ rotated, columns.T @ columns) and not np.allclose(
        rotated, columns
    )


def test_pairs_at_threshold_share_bucket_and_multiprobe_improves_recall():
    rng = np.random.default_rng(1)
    for dimension in (3, 64, 300):
        x, noise = unit(rng.normal(size=(2, 3000, dimension)))
        y = 0.98 * x + np.sqrt(1 - 0.98**2) * unit(
            noise - (noise * x).sum(1, keepdims=True) * x
        )

        def recall(lsh):
            collisions = lsh.keys(x)[..., None] == lsh.keys(y)[..., None, :]
            return collisions.any(axis=(1, 2, 3)).mean()

        assert recall(CrossPolytopeLSH()) >= 0.997 > recall(CrossPolytopeLSH(probes=1))


@pytest.mark.parametrize("longer", [1.0, 0.41, 0.4, 0.342, 0.34, 0.281, 0.279, 0.2])
def test_worst_case_residuals_share_bucket_across_shell_boundaries(longer):
    rng = np.random.default_rng(7)
    centroids = np.tile(np.eye(64)[0], (400, 1))
    direction, noise = unit(rng.normal(size=(2, 400, 64)) * (1 - centroids))
    orthogonal = unit(noise - (noise * direction).sum(1, keepdims=True) * direction)
    x = np.sqrt(1 - longer**2) * centroids + longer * direction
    # Among vectors with cosine similarity 0.98 to x, y maximizes the angle between the residuals.
    projection = np.sqrt(1 - longer**2) / 0.98
    sine = np.sqrt(1 - 0.98**2) / longer
    y = projection * centroids + np.sqrt(1 - projection**2) * (
        np.sqrt(1 - sine**2) * direction + sine * orthogonal
    )
    assert np.allclose((x * y).sum(1), 0.98)

    x_keys, y_keys = (
        CrossPolytopeLSH().keys_around(vectors, centroids, 0.98) for vectors in (x, y)
    )
    collisions = (x_keys[..., None] == y_keys[..., None, :]) & (
        x_keys[..., None] < np.iinfo(np.int64).max
    )
    assert collisions.any(axis=(1, 2, 3)).mean() >= 0.93


def test_clusters_chains_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centroid, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
    cluster = centroid + rng.normal(size=(120, 64)) * 0.0165
    chain = [
        np.cos(angle) * centroid + np.sin(angle) * orthogonal
        for angle in np.arange(1, 3, 0.15)
    ]
    vectors = [
        *cluster,
        *chain,
        *rng.normal(size=(60, 64)),
        cluster[0],
        cluster[0],
        5 * cluster[1],
    ]
    rows = [(n, vector.tolist(), int(n % 7 == 3)) for n, vector in enumerate(vectors)]
    rows += [(500, [1.0, 2.0], 0), (501, [1.0, 2.1], 0), (502, [1.0, 2.0, 0.0], 0)]
    actual = find_near_duplicate_vectors(embeddings(spark, rows), tile_rows=16)
    assert sorted_tuples(actual) == sorted_tuples(brute_force(rows))


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    cluster = unit(rng.normal(size=64)) + rng.normal(size=(150, 64)) * 0.001
    rows = [
        (n, vector.tolist(), 0) for n, vector in enumerate([*cluster, *cluster[:5]])
    ]
    cell_rows = record_cell_rows(monkeypatch, embedding_dedup)
    actual = find_near_duplicate_vectors(embeddings(spark, rows), tile_rows=16)
    assert sorted_tuples(actual) == sorted_tuples(brute_force(rows))
    assert cell_rows == [0]


def test_core_and_border_edges_are_counted_once_at_any_magnitude(spark):
    rng = np.random.default_rng(4)
    radii = np.linspace(0.002, 0.03, 200)[:, None]
    cluster = np.float32(unit(rng.normal(size=64)) + rng.normal(size=(200, 64)) * radii)
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate([*cluster, cluster[0], cluster[150]])
    ]
    scale_expr = "transform(embedding, x -> x * array(1D, 1D, 7D, 1e200D, 1e-200D)[int(vec_id % 5)])"
    df = embeddings(spark, rows).withColumn("embedding", expr(scale_expr))
    assert sorted_tuples(
        find_near_duplicate_vectors(df, tile_rows=16)
    ) == sorted_tuples(brute_force(rows))


def test_anisotropic_vectors_have_full_recall_and_linear_cost(spark, monkeypatch):
    rng = np.random.default_rng(6)
    cell_rows = record_cell_rows(monkeypatch, embedding_dedup)
    for size, num_duplicates in ((4000, 300), (16000, 1200)):
        direction, *residuals = unit(rng.normal(size=(size + 1, 64)))
        # Unrelated vectors have cosine similarity ~0.8; some get a near duplicate just above the threshold.
        x = unit(np.sqrt(0.8) * direction + np.sqrt(0.2) * np.array(residuals))
        noise = rng.normal(size=x.shape)
        y = 0.981 * x + np.sqrt(1 - 0.981**2) * unit(
            noise - (noise * x).sum(1, keepdims=True) * x
        )
        rows = [
            (n, vector.tolist(), 0)
            for n, vector in enumerate([*x, *y[:num_duplicates]])
        ]
        rows += [
            (n - 99, vector.tolist(), 1)
            for n, vector in enumerate([*residuals[:50], 2 * residuals[0]])
        ]
        actual = find_near_duplicate_vectors(embeddings(spark, rows)).filter("NOT kept")
        expected = [(size + n, 1, n, False) for n in range(num_duplicates)] + [
            (-49, 1, -99, False)
        ]
        assert (
            sorted_tuples(actual) == sorted_tuples(expected)
            and cell_rows[-1] < len(rows) / 2
        )
    assert cell_rows[1] <= 5 * cell_rows[0]


def test_job_matches_brute_force(spark, data_dir):
    rows = read_corpus(spark, data_dir, "embeddings").collect()
    assert sorted_tuples(embedding_classes(spark, data_dir)) == sorted_tuples(
        brute_force(rows)
    )


def test_job_finds_near_duplicates_injected_into_sample(spark, data_dir, tmp_path):
    rng = np.random.default_rng(5)
    rows = read_corpus(spark, data_dir, "embeddings").collect()
    for n, (_, vector, label) in enumerate(rows[:60] * 2):
        perturbed = (
            unit(np.array(vector)) + unit(rng.normal(size=len(vector))) * n / 450
        )
        rows.append((-1 - n, perturbed.tolist(), label))
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = brute_force(rows)
    assert 60 < sum(not kept for *_, kept in expected) < 120
    assert sorted_tuples(embedding_classes(spark, str(tmp_path))) == sorted_tuples(
        expected
    )


def test_invalid_rows_are_unmatched_and_duplicates_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None)]
    duplicates = [
        (30, [3e38, 1e38], 0),
        (30, [3e38, 1e38], 0),
        (None, [3e-38, 1e-38], 0),
    ]
    df = embeddings(spark, rows + duplicates).withColumns(
        {"node": lit(1), "kept": lit("x")}
    )
    assert sorted_tuples(find_near_duplicate_vectors(df)) == sorted_tuples(
        [(n, 0, n, True) for n, *_ in rows]
        + [(30, 2, 30, True)] * 2
        + [(None, 2, 30, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []
