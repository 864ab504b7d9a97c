import random
import re
from collections import Counter
from importlib.resources import files

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from barloom.llm import phrase_graph as graphs
from barloom.llm.collocations import find_collocations, score_phrases, get_top_phrases
from barloom.llm.phrase_graph import count_phrases, build_phrase_graph
from barloom.llm.queries import read_corpus, strongest_phrases
from barloom.plans.joins import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from barloom.plans.session import session_settings
from barloom.sources.tables import create_small_table
from tests.llm.helpers import run_documents_sql, sorted_tuples


def make_corpus(spark, rows):
    return create_small_table(
        spark,
        "lang string, text string",
        [{"lang": lang, "text": text} for lang, text in rows],
    )


def reference_counts(rows, min_count, max_words=5):
    counts = Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for stop in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:stop])
                    ] += 1
    return {phrase: count for phrase, count in counts.items() if count >= min_count}


def reference_ranking(rows, min_count, top_k, absorb_percent=100):
    counts = reference_counts(rows, min_count)
    rows_by_lang = {}
    absorbed = {
        (lang, words[start:stop])
        for (lang, words), count in counts.items()
        for start in range(len(words))
        for stop in range(start, len(words) + 1)
        if stop - start < len(words)
        and 100 * count >= absorb_percent * counts[lang, words[start:stop]]
    }
    for (lang, words), count in counts.items():
        if len(words) > 1 and (lang, words) not in absorbed:
            total_words = counts[lang, ()]
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 1000 * count * total_words // (pair[0] * pair[1]),
            )
            row = (
                " ".join(words),
                count,
                left,
                right,
                total_words,
                1000 * count * total_words // (left * right),
            )
            rows_by_lang.setdefault(lang, []).append(row)
    return [
        (lang, rank, *row)
        for lang, lang_rows in rows_by_lang.items()
        for rank, row in enumerate(
            sorted(lang_rows, key=lambda r: (-r[5], -r[1], r[0].encode())), 1
        )
        if rank <= top_k
    ]


def generate_repetitive_texts(seed, num_texts=80):
    """Generate texts from a tiny vocabulary so graph paths often intersect, cycle and terminate."""
    rng = random.Random(seed)
    tokens = [
        "a ",
        "A ",
        "b\t",
        "c  ",
        "É ",
        "é ",
        "\U0001f600 ",
        "ａ ",
        "x\xa0y ",
        ". ",
        "\x0b",
    ]
    weights = [9, 3, 6, 4, 1, 1, 1, 1, 1, 2, 1]
    rows = [
        (
            rng.choice(["en", "en", "und", None, ""]),
            "".join(rng.choices(tokens, weights, k=size)),
        )
        for size in rng.choices(range(60), k=num_texts)
    ]
    return rows + rows[:9] + [("en", "one two three four five six seven, one two")] * 6


def as_rows(counts):
    return [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts.items()
    ]


def test_unary_paths_end_at_branches_or_segment_boundaries(spark):
    texts = ["A b c d e f g. x y", "a b c d e f g", "c d e z!", "p q r s", "p q r"]
    graph = build_phrase_graph(
        make_corpus(spark, [("en", text) for text in texts]).coalesce(1), longest=3
    )
    assert sorted_tuples(graph.select("path", "weight", "ends")) == [
        ("a b c d", 2, 0),
        ("c d e", 3, 0),
        ("d e f g", 2, 2),
        ("d e z", 1, 1),
        ("p q r", 2, 1),
        ("q r s", 1, 1),
        ("x y", 1, 1),
    ]


@pytest.mark.parametrize(
    ("longest", "block_bytes", "range_edges"),
    [(5, 1 << 20, 1 << 19), (5, 300, 40), (2, 99, 1)],
)
def test_phrase_counts_match_reference_for_any_partitioning(
    spark, longest, block_bytes, range_edges
):
    rows = generate_repetitive_texts(range_edges)
    graph = build_phrase_graph(
        make_corpus(spark, rows).repartition(3), longest, block_bytes
    )
    actual = count_phrases(graph, 3, longest, range_edges)
    assert sorted_tuples(actual) == sorted_tuples(
        as_rows(reference_counts(rows, 3, longest))
    )


def test_graph_union_counts_both_corpora(spark):
    old_rows = generate_repetitive_texts(1)
    new_rows = generate_repetitive_texts(2)
    graph = build_phrase_graph(make_corpus(spark, old_rows)).union(
        build_phrase_graph(make_corpus(spark, new_rows))
    )
    assert sorted_tuples(count_phrases(graph, 5)) == sorted_tuples(
        as_rows(reference_counts(old_rows + new_rows, 5))
    )


@pytest.mark.parametrize("shape", ["of the w{0}", "w{0} w{1} said."])
def test_frequent_words_do_not_skew_range_partitions(spark, monkeypatch, shape):
    rng, range_sizes = random.Random(3), []
    rows = [
        ("en", " ".join(shape.format(*rng.sample(range(900), 2)) for _ in range(50)))
        for _ in range(200)
    ]

    def record_range_sizes(df, range_col, original=graphs.deal_in_turn):
        range_sizes.extend(
            size
            for _, size in df.groupBy(range_col).agg(F.sum(F.size("weights"))).collect()
        )
        return original(df, range_col)

    monkeypatch.setattr(graphs, "deal_in_turn", record_range_sizes)
    actual = count_phrases(
        build_phrase_graph(make_corpus(spark, rows)), 12, range_edges=600
    )
    assert sorted_tuples(actual) == sorted_tuples(as_rows(reference_counts(rows, 12)))
    assert max(range_sizes) < sum(range_sizes) / 15


@pytest.mark.parametrize("percent", [100, 60])
def test_scores_and_ranks_match_reference_with_salted_joins(spark, percent):
    rows = generate_repetitive_texts(4)
    with session_settings(
        spark, {BROADCAST_BYTES_SETTING: "0", ROWS_PER_TASK_SETTING: "20"}
    ):
        scored = find_collocations(
            make_corpus(spark, rows), min_count=3, absorb_percent=percent
        )
        actual = sorted_tuples(get_top_phrases(scored.drop("cut"), 50))
    assert actual == sorted_tuples(reference_ranking(rows, 3, 50, percent))


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    total_words = 10**15 + 37
    phrase_count = 10**12 + 1
    word_count = 3 * 10**12 + 7
    counts_by_phrase = {
        "": total_words,
        "x": word_count,
        "x x": word_count - 1,
        "x x x": phrase_count,
    }
    counts = spark.createDataFrame(
        [
            ("en", phrase, len(phrase.split()), count)
            for phrase, count in counts_by_phrase.items()
        ],
        "lang string, phrase string, words int, count long",
    )
    [row] = score_phrases(counts).filter("phrase = 'x x x'").collect()
    assert (row.score, row.cut, row.l) == (
        1000 * phrase_count * total_words // (word_count * (word_count - 1)),
        1,
        word_count,
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, None),
        ("en", ""),
        ("en", " ., \n"),
        (None, "la " * 300_000),
        ("und", "la la"),
    ]
    docs = make_corpus(spark, rows).withColumns(
        {"path": lit(1), "weight": lit("x"), "a": lit(0)}
    )
    actual = get_top_phrases(find_collocations(docs).drop("cut"), 9)
    assert sorted_tuples(actual) == sorted_tuples(reference_ranking(rows, 100, 9))
    assert get_top_phrases(find_collocations(make_corpus(spark, [])), 9).collect() == []


def test_job_matches_python_and_sql_references(spark, data_dir):
    actual = strongest_phrases(spark, data_dir)
    assert dict(actual.dtypes) == {
        "lang": "string",
        "phrase": "string",
    } | dict.fromkeys(["rank", "a", "l", "r", "n", "score"], "bigint")
    expected = reference_ranking(
        read_corpus(spark, data_dir).select("lang", "text").collect(), 100, 2000
    )
    statement = (files("barloom.llm") / "sql/strongest_phrases.sql").read_text()
    assert len(expected) > 50
    assert (
        sorted_tuples(actual)
        == sorted_tuples(expected)
        == sorted_tuples(run_documents_sql(statement, data_dir))
    )
