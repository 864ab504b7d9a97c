import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from barloom.llm import simhash
from barloom.llm.queries import simhash_classes
from barloom.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from barloom.plans.session import session_settings
from tests.llm.helpers import (
    documents,
    connected_component_ids,
    get_executed_plan,
    generate_prose,
    record_cell_rows,
    load_sample_texts,
    sorted_tuples,
    words,
)


def reference_simhash(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [tokens[i : i + 4] for i in range(max(len(tokens) - 3, 1))] if tokens else []
    )
    hashes = np.uint64(
        [xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_clusters(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return [
        (n, fingerprints[n], component_id)
        for n, component_id in connected_component_ids(fingerprints, edges).items()
    ]


def test_job_matches_brute_force(spark, data_dir):
    expected = [
        (n, f"{bits:016x}", component_id)
        for n, bits, component_id in reference_clusters(load_sample_texts(data_dir))
    ]
    assert sorted_tuples(simhash_classes(spark, data_dir)) == sorted_tuples(expected)


def test_tiling_preserves_near_duplicate_clusters(spark):
    base_words = words(generate_prose(1, 150))
    near_duplicates = [
        " ".join([*base_words[:i], f"w{n}", *base_words[i + 1 :]])
        for n, i in enumerate([*range(150)] * 2)
    ]
    edge_cases = [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É two",
        "é two",
        "a b c d e",
        generate_prose(2, 150_000),
    ]
    texts = dict(enumerate(near_duplicates + edge_cases))
    actual = cluster_near_duplicates(
        documents(spark, texts.items()), tile_rows=8
    ).collect()
    assert sorted_tuples(
        [(n, bits % 2**64, component_id) for n, bits, component_id in actual]
    ) == sorted_tuples(reference_clusters(texts))
    assert 1 < len({row.component_id for row in actual if row.doc_id < 300}) < 200


def test_connected_cluster_skips_pairwise_comparison(spark, monkeypatch):
    texts = {
        n: f"{generate_prose(1, 100)} w{n} {generate_prose(2, 100)}" for n in range(500)
    }
    cell_rows = record_cell_rows(monkeypatch, simhash)
    actual = cluster_near_duplicates(
        documents(spark, texts.items()), tile_rows=16
    ).collect()
    assert sorted_tuples(
        [(n, bits % 2**64, component_id) for n, bits, component_id in actual]
    ) == sorted_tuples(reference_clusters(texts))
    num_fingerprints = len({row.fingerprint for row in actual})
    assert num_fingerprints > 30 and cell_rows[-1] < num_fingerprints


@pytest.mark.parametrize("count", [1, 10**8, 10**10, 10**13])
@given(flipped=st.sets(st.integers(0, 63), max_size=4))
def test_similar_fingerprints_match_under_some_mask_at_any_corpus_size(count, flipped):
    difference = sum(1 << bit for bit in flipped)
    assert any(mask & difference == 0 for mask in build_block_masks(4, count))


def test_deduplication_keeps_one_row_per_cluster(spark):
    a, b, c, d = (generate_prose(seed, 40) for seed in range(4))
    rows = [
        (3, a),
        (2, a),
        (2, a),
        (None, a),
        (2, b),
        (None, c),
        (None, d),
        (8, ""),
        (7, None),
    ]
    docs = documents(spark, rows).withColumns(
        {"key": lit(1), "fingerprint": lit("mine")}
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_executed_plan(deduplicated).split("LeftSemi")[0]
    expected = [(2, a), (2, b), (None, c), (None, d), (7, None)]
    assert sorted_tuples(deduplicated.select("doc_id", "text")) == sorted_tuples(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
