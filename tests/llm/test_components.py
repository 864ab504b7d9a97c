import random

from barloom.llm.components import with_components
from barloom.sources.tables import create_small_table
from tests.llm.helpers import connected_component_ids


def test_labels_chains_stars_and_isolated_nodes_across_multiple_levels(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(300)] + [(650, n) for n in range(400, 700)]
    edges += [(rng.randrange(700, 950), rng.randrange(700, 950)) for _ in range(150)]
    rng.shuffle(edges)
    nodes_df = spark.range(1000).selectExpr("id AS node", "id AS first_id")
    edges_df = create_small_table(
        spark, "a long, b long", [{"a": a, "b": b} for a, b in edges]
    )
    actual = with_components(nodes_df, edges_df, links_per_task=100).select(
        "node", "component_id"
    )
    assert dict(actual.collect()) == connected_component_ids(range(1000), edges)
