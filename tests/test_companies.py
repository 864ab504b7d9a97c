"""Tests for linking listings by company name similarity. All companies are fictional."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from barloom.plans import similarity
from barloom.plans.similarity import cluster_similar_sets
from tests.builders import daily, listing, rows


def compute_groups(spark, token_sets, min_similarity) -> set[frozenset]:
    tokens_df = spark.createDataFrame(
        [(sorted(token_set),) for token_set in token_sets], "tokens array<int>"
    )
    groups = {}
    for tokens, group in (
        cluster_similar_sets(tokens_df, min_similarity)
        .select("tokens", "group")
        .collect()
    ):
        groups.setdefault(group, set()).add(frozenset(tokens))
    return set(map(frozenset, groups.values()))


def reference_groups(token_sets, min_similarity) -> set[frozenset]:
    groups = {token_set: frozenset([token_set]) for token_set in token_sets}
    for a, b in combinations(groups, 2):
        if groups[a] != groups[b] and len(a & b) >= min_similarity * len(a | b):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return set(groups.values())


@pytest.mark.parametrize("least", [Fraction(7, 10), Fraction(5, 9)])
def test_groups_match_all_pairs_jaccard_reference(spark, least):
    rng, token_sets = random.Random(0), []
    for size in [1, 2, 3, 7, 10, 17, 30, 55, 64, 70, 90, 130] * 4:
        base_tokens = rng.sample(range(3 * size + 9), size)
        for _ in range(8):
            sampled_tokens = rng.sample(base_tokens, size - rng.randint(0, size // 3))
            token_sets.append(
                frozenset(
                    sampled_tokens
                    + rng.sample(range(400), rng.randint(0, size // 4 + 1))
                )
            )
    expected = reference_groups(token_sets, least)
    assert 40 < len(expected) < len(set(token_sets)) - 30
    assert compute_groups(spark, token_sets, least) == expected


def test_many_similar_sets_are_grouped_without_all_pairs_comparison(spark, monkeypatch):
    comparison_counts = []

    def count_comparisons(pairs_df, *args, original_linked=similarity._linked):
        comparison_counts.append(
            pairs_df.filter("a != b").select("a", "b").distinct().count()
        )
        return original_linked(pairs_df, *args)

    monkeypatch.setattr(similarity, "_linked", count_comparisons)
    similar_sets = [frozenset([*range(20), 100 + i]) for i in range(500)]
    assert compute_groups(spark, similar_sets, Fraction(7, 10)) == {
        frozenset(similar_sets)
    }
    assert sum(comparison_counts) <= len(similar_sets)


def test_company_history_spans_ticker_changes(job):
    listings = [
        listing(
            "OLD",
            "Northwind Trading Corp",
            "2020-01-01",
            "2020-01-02",
            is_delisted=True,
        ),
        listing("NEW", "NORTHWIND TRADINGS, Inc.", "2020-01-03", "2020-01-05"),
        listing("NEW", "Northwind Tradings Group", "2020-01-04", "2020-01-09"),
        listing("OLD", "Southgate Mining", "2020-01-03", "2020-01-09"),
        listing("X", "", "2020-01-01", "2020-01-09"),
        listing("Y", "", "2020-01-01", "2020-01-09"),
        listing("Z", "Holdings, Inc.", "2020-01-01", "2020-01-09"),
    ]
    bars = daily("2020-01-01", [1, 1], ticker="OLD-DELISTED")
    bars += daily("2020-01-02", [1] * 5, ticker="NEW")
    bars += [
        bar
        for ticker in ("OLD", "X", "Y", "Z")
        for bar in daily("2020-01-05", [1], ticker=ticker)
    ]
    histories_df = job("company_histories", listings=listings, bars=bars)
    assert rows(histories_df, "latest_ticker", "rows", "tickers") == [
        ("NEW", 6, 2),
        ("OLD", 1, 1),
        ("X", 1, 1),
        ("Y", 1, 1),
        ("Z", 1, 1),
    ]
