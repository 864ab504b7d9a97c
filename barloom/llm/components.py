"""Group near-duplicates into connected components by multi-level graph contraction.

At each level, every task contracts each component of its local edges to one representative. A node
seen by several tasks connects their representatives, which gives the next level's edges.
Representatives are chosen by hash, so long chains contract as fast as stars do. No task needs all
edges of one node, which matters when a third of a corpus is a single component.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, min_by, nvl, size, xxhash64

from barloom.plans.scratch import written

_EDGES_PER_TASK = 250_000


def with_components(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Label ``nodes`` with the connected components formed by the edges ``(a, b)``.

    ``nodes`` has a unique long ``node`` and ``first_id``, the minimum id of the rows it represents.
    Adds ``root``, the component's representative node, and ``component_id``, its minimum
    ``first_id``. Every join reads materialized tables, so that Spark can split a skewed component.
    """
    roots = find_component_roots(edges.filter("a != b"), links_per_task)
    with_roots = written(
        nodes.join(roots, "node", "left").withColumn("root", nvl("root", "node"))
    )
    component_ids = written(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return with_roots.join(component_ids, "root")


def union_sets(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union indices ``a`` and ``b`` pairwise, updating ``parents`` to each set's smallest index."""
    while (is_disjoint := parents[a] != parents[b]).any():
        a = parents[a[is_disjoint]]
        b = parents[b[is_disjoint]]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents[:] = grandparents


def find_component_roots(
    edges: DataFrame, links_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to ``root``, its component's representative."""
    ranked_edges = edges.select(
        "a", "b", xxhash64("a").alias("rank_a"), xxhash64("b").alias("rank_b")
    )
    star_edges = ranked_edges.mapInArrow(
        partial(_contract_edges, links_per_task), "node long, root long"
    )
    # A node has at most one representative per contraction, regardless of its degree.
    local_roots = written(
        star_edges.groupBy("node").agg(
            min_by("root", xxhash64("root")).alias("root"),
            collect_set("root").alias("survivors"),
        )
    )
    [(edge_count,)] = local_roots.agg(F.sum(size("survivors") - 1)).collect()
    if not edge_count:
        return local_roots.select("node", "root")
    next_edges = local_roots.selectExpr(
        "explode(array_remove(survivors, root)) AS a", "root AS b"
    ).distinct()
    next_roots = find_component_roots(
        next_edges.repartition(ceil(edge_count / links_per_task), "a"), links_per_task
    )
    joined = local_roots.join(
        next_roots.selectExpr("node AS root", "root AS top"), "root", "left"
    )
    return joined.select("node", nvl("top", "root").alias("root"))


def _contract_edges(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > limit:
            yield _build_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.concat_batches(buffer))


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node in a batch of edges to the lowest-ranked node of its local component."""
    ranks = np.concatenate([edges["rank_a"], edges["rank_b"]])
    _, first_idx, inverse_idx = np.unique(ranks, return_index=True, return_inverse=True)
    nodes = np.concatenate([edges["a"], edges["b"]])[first_idx]
    parents = np.arange(len(nodes))
    union_sets(parents, *np.split(inverse_idx, 2))
    return pa.record_batch({"node": nodes, "root": nodes[parents]})
