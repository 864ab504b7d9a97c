"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from barloom.plans.scratch import written


def connected_components(edges: DataFrame, group_keys: list[str]) -> DataFrame:
    """Find each group's components from edges ``(a, b)`` and label them by their minimum node.

    Returns ``node`` and ``component`` for every node except the minimum of each component.
    """

    def materialize_edges(current_edges: DataFrame) -> DataFrame:
        return written(current_edges.filter("a > b").distinct())

    current_edges = materialize_edges(
        edges.selectExpr(*group_keys, "greatest(a, b) AS a", "least(a, b) AS b")
    )
    while not _is_star_forest(current_edges, group_keys):
        current_edges = materialize_edges(
            _small_star(
                materialize_edges(_large_star(current_edges, group_keys)), group_keys
            )
        )
    return current_edges.selectExpr(*group_keys, "a AS node", "b AS component")


def _get_min_neighbours(edges: DataFrame, group_keys: list[str]) -> DataFrame:
    return edges.groupBy(*group_keys, "a").agg(F.min("b").alias("least"))


def _large_star(edges: DataFrame, group_keys: list[str]) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _get_min_neighbours(edges, group_keys).withColumnRenamed("a", "b")
    return edges.join(min_neighbours, [*group_keys, "b"], "left").selectExpr(
        *group_keys, "a", "nvl(least, b) AS b"
    )


def _small_star(edges: DataFrame, group_keys: list[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_get_min_neighbours(edges, group_keys), [*group_keys, "a"])
    return joined.selectExpr(*group_keys, "if(b = least, a, b) AS a", "least AS b")


def _is_star_forest(edges: DataFrame, group_keys: list[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        *group_keys, "stack(2, a, true, b, false) AS (node, is_larger)"
    )
    nodes = endpoints.groupBy(*group_keys, "node").agg(
        expr("any(is_larger) AND count(*) > 1 AS inner")
    )
    return nodes.filter(col("inner")).isEmpty()
