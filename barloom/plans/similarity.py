"""Exact single-linkage clustering of sets by Jaccard similarity, without comparing all pairs.

Based on Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
With tokens sorted rarest first, sufficiently similar sets must share tokens in a short prefix.
Sets are joined on pairs of prefix tokens, which remain selective even with few distinct tokens.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    md5,
    sort_array,
    struct,
    to_json,
    unhex,
)

from barloom.plans.components import connected_components
from barloom.plans.joins import lookup_join
from barloom.plans.scratch import written

# Larger sets have too many token pairs in their prefix, so they use single-token signatures.
_MAX_PAIRWISE_SIZE = 64


def cluster_similar_sets(sets: DataFrame, least: Fraction) -> DataFrame:
    """Assign a ``group`` ID to each distinct sorted array of ``tokens``.

    Two sets are linked if their Jaccard similarity meets the threshold ``least``, which must be
    greater than 1/2.

    The first pass compares each set only with the minimum node for each of its signatures, which
    merges large groups of similar sets in linear time. The second pass checks all remaining
    candidates, skipping pairs within a signature's largest group.
    """
    if not Fraction(1, 2) < least <= 1:
        raise ValueError("the similarity must be over 1/2 and at most 1")
    distinct_sets = sets.select("tokens").distinct()
    nodes = written(distinct_sets.withColumn("node", unhex(md5(to_json("tokens")))))
    ordered = written(_sort_tokens_by_frequency(nodes))
    index, probes = (written(df) for df in _build_signatures(ordered, least))

    def merge_groups(assignments: DataFrame, edges: DataFrame) -> DataFrame:
        labels = connected_components(edges, []).toDF("group", "least")
        return assignments.join(labels, "group", "left").selectExpr(
            "node", "nvl(least, group) AS group"
        )

    representatives = written(index.groupBy("signature").agg(F.min("node").alias("b")))
    star_edges = index.join(representatives, "signature").selectExpr("node AS a", "b")
    singletons = nodes.selectExpr("node", "node AS group")
    groups = written(merge_groups(singletons, _linked(star_edges, ordered, least)))

    candidates = _find_cross_group_candidates(
        *(written(df.join(groups, "node")) for df in (index, probes)), least
    )
    edges = _linked(candidates, ordered, least).selectExpr(
        "group_a AS a", "group_b AS b"
    )
    return nodes.join(merge_groups(groups, edges), "node").drop("node")


def _sort_tokens_by_frequency(nodes: DataFrame) -> DataFrame:
    node_tokens = nodes.select("node", explode("tokens").alias("token"))
    with_counts = lookup_join(
        node_tokens, node_tokens.groupBy("token").count(), ["token"]
    )
    tokens = sort_array(collect_list(struct("count", "token")))["token"]
    return with_counts.groupBy("node").agg(
        tokens.alias("tokens"), count("*").alias("size")
    )


def _build_signatures(
    ordered: DataFrame, least: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Build index signatures (for the smaller set of a pair) and probe signatures (for the larger).

    ``reach`` is an upper bound on the overlap of two sets whose first shared tokens form the
    signature.
    """

    def build_prefix_signatures(
        ratio: Fraction, pair_filter: str, single_filter: str
    ) -> DataFrame:
        min_overlap = f"({ratio.numerator} * size + {ratio.denominator - 1}) div {ratio.denominator}"
        prefix = f"transform(slice(tokens, 1, int(size - {min_overlap} + 2)), each -> xxhash64(each))"
        prefixes = ordered.selectExpr("node", "size", f"{prefix} AS prefix")
        pairs = prefixes.filter(pair_filter).selectExpr("*", "posexplode(prefix)")
        pairs = pairs.selectExpr(
            "*", "explode(slice(prefix, 1, pos)) AS first"
        ).selectExpr(
            "node",
            "size",
            "xxhash64(first, col) AS signature",
            "size - pos + 1 AS reach",
        )
        singles = prefixes.filter(single_filter).selectExpr(
            "node", "size", "posexplode(prefix)"
        )
        return pairs.union(singles.selectExpr("node", "size", "col", "size - pos"))

    is_large = f"size > {_MAX_PAIRWISE_SIZE}"
    return (
        build_prefix_signatures(2 * least / (1 + least), f"NOT {is_large}", is_large),
        build_prefix_signatures(
            least, f"size <= {_MAX_PAIRWISE_SIZE // least}", is_large
        ),
    )


def _find_cross_group_candidates(
    index: DataFrame, probes: DataFrame, least: Fraction
) -> DataFrame:
    """Return pairs from different groups that share a signature and could meet the threshold."""
    group_counts = index.groupBy("signature", "group").count().groupBy("signature")
    largest_groups = written(
        group_counts.agg(F.max(struct("count", "group"))["group"].alias("largest"))
    )

    def build_join_side(df: DataFrame, side: str, lanes_expr: str) -> DataFrame:
        aliased_columns = (
            f"{column} AS {column}_{side}" for column in ("group", "size", "reach")
        )
        return df.join(largest_groups, "signature").selectExpr(
            "signature",
            f"explode({lanes_expr}) AS lane",
            f"node AS {side}",
            *aliased_columns,
        )

    # The largest group gets its own value of the `lane` join key, which its members do not probe.
    smaller = build_join_side(index, "a", "array(group = largest)")
    larger = build_join_side(
        probes, "b", "if(group = largest, array(false), array(false, true))"
    )
    numerator = least.numerator
    denominator = least.denominator
    return (
        smaller.join(larger, ["signature", "lane"])
        .filter(
            f"""group_a != group_b AND (size_a < size_b OR size_a = size_b AND a < b)
            AND {numerator + denominator} * least(reach_a, reach_b) >= {numerator} * (size_a + size_b)"""
        )
        .select("a", "b", "group_a", "group_b")
    )


def _linked(pairs: DataFrame, ordered: DataFrame, least: Fraction) -> DataFrame:
    # Materialize before deduplicating so that Spark can split the join that generates the pairs.
    pairs = written(pairs.filter("a != b")).distinct()
    columns = pairs.columns
    for side in "ab":
        pairs = pairs.join(ordered.toDF(side, f"tokens_{side}", f"size_{side}"), side)
    numerator = least.numerator
    denominator = least.denominator
    overlap = "size(array_intersect(tokens_a, tokens_b))"
    return pairs.filter(
        f"{numerator + denominator} * {overlap} >= {numerator} * (size_a + size_b)"
    ).select(columns)
