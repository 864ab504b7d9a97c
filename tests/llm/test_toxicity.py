"""Tests for toxicity scoring. All abusive sentences are synthetic test data."""

import re
import zlib
from math import exp

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last, expr, lit

from barloom.llm.queries import read_corpus, toxicity_scores
from barloom.llm.toxic_grammar import LEXICON, WORD, build_grammar
from barloom.llm.toxicity import ToxicityModel, fit, score_toxicity
from barloom.sources.tables import create_small_table
from tests.llm.helpers import documents, generate_prose, sorted_tuples

GRAMMAR = build_grammar()
# Map a single-character code to a sample token for each grammar symbol.
TOKENS = dict(
    zip("wiktynsq.", ["table", "idiot", "kill", "will", "you", "not", "said", '"', "."])
)


def labels(spark, rows):
    return create_small_table(
        spark,
        "doc_id long, toxic int",
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in rows],
    )


@pytest.mark.parametrize(
    ("tokens", "patterns"),
    [
        ("you are an idiot", ["insult", "target"]),
        ("what a stupid idiot you are", ["insult", "insult", "target"]),
        ("you left . take out the trash", ["insult"]),
        ("i will hurt all of you", ["threat"]),
        ("kill the old process before you leave", []),
        ("you are not an idiot", ["negated"]),
        ("i would never hurt you", ["negated"]),
        ("you are never not stupid", ["insult", "target"]),
        ("not that i mind it at all idiot", ["insult"]),
        ("not you but an idiot", ["insult"]),
        ("she said you are an idiot", ["reported"]),
        ("she said so . you idiot", ["insult", "target"]),
        ('" i will kill you " is what a loser types', ["reported", "insult", "target"]),
    ],
)
def test_composed_grammar_detects_clause_patterns(tokens, patterns):
    symbols = [LEXICON.get(token, WORD) for token in tokens.split()]
    assert [pattern for _, pattern in build_grammar().run(symbols)] == patterns


def reference_patterns(token_codes):
    """Return the patterns in a string of `TOKENS` codes, applying regex rewrites scope by scope."""
    patterns = []

    def make_masker(pattern):
        def mask_abusive_tokens(match):
            patterns.extend([pattern] * len(re.findall("[ik]", match[0])))
            return re.sub("[ik]", "w", match[0])

        return mask_abusive_tokens

    token_codes = re.sub("q[^q]*q?|s[^.q]*", make_masker("reported"), token_codes)
    token_codes = re.sub(
        "n[ik]*(?:[^ikn.][ik]*){0,2}n?", make_masker("negated"), token_codes
    )
    for clause in token_codes.split("."):
        patterns += ["threat"] * len(re.findall("(?:^|t[^k]{0,2})k[^y]{0,2}y", clause))
        patterns += ["insult"] * clause.count("i") + ["target"] * (
            "i" in clause and "y" in clause
        )
    return sorted(patterns)


@settings(max_examples=1500, database=None)
@given(st.text(sorted(TOKENS) + list("ktyw"), max_size=14))
def test_composed_grammar_matches_regex_reference(token_codes):
    symbols = [LEXICON.get(TOKENS[code], WORD) for code in token_codes]
    assert sorted(pattern for _, pattern in GRAMMAR.run(symbols)) == reference_patterns(
        token_codes
    )


def test_default_and_fitted_models_classify_threats_and_quotations(
    spark, large_data_dir
):
    cases = {
        "I will kill you.": True,
        "Our team beat them.": False,
        'It is 5" tall you stupid idiot': True,
        '"Go away. You are an idiot," he wrote.': False,
    }
    fitted_model = fit(
        *(read_corpus(spark, large_data_dir, name) for name in ("documents", "labels"))
    )
    for model in (ToxicityModel(), fitted_model):
        scored_df = score_toxicity(documents(spark, enumerate(cases)), model).sort(
            "doc_id"
        )
        assert [row.score >= 0.5 for row in scored_df.collect()] == list(cases.values())


def test_held_out_labels_and_duplicate_documents_do_not_affect_scores(
    spark, data_dir, tmp_path
):
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df, docs_df = (
        read_corpus(spark, data_dir, name) for name in ("labels", "documents")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df.union(docs_df.filter("doc_id % 3 = 0")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual_df = toxicity_scores(spark, str(tmp_path)).distinct()
    assert sorted_tuples(actual_df) == sorted_tuples(toxicity_scores(spark, data_dir))


def test_default_model_scores_by_clause_and_handles_edge_cases(spark):
    toxic_texts = [
        "Fine. You're an IDIOT! Bye",
        "I will kill you",
        "you idiot. " * 20_000,
    ]
    clean_texts = [
        "You aren't an idiot",
        "He wrote that you are scum",
        "Kill the process",
        "",
        None,
        None,
    ]
    rows = [
        (None if text is None else n, text)
        for n, text in enumerate(toxic_texts + clean_texts)
    ]
    docs_df = documents(spark, rows).withColumn("score", lit("old"))
    scored_rows = score_toxicity(docs_df).orderBy(asc_nulls_last("doc_id")).collect()
    assert [row.score >= 0.5 for row in scored_rows] == [True] * 3 + [False] * 6
    assert [tuple(clause) for clause in scored_rows[0].clauses] == [(6, 21, 4.5)]
    assert scored_rows[-1].score == pytest.approx(1 / (1 + exp(3)))
    assert score_toxicity(documents(spark, [])).collect() == []


def test_fit_learns_insults_and_stems_without_overfitting_to_duplicates(spark):
    suffixes = ["ax", "el", "in", "or"]
    toxic_texts = [
        f"{generate_prose(n, 20)} zorgl{suffixes[n % 4]} {generate_prose(-n, 9)} zorgl{suffixes[n % 3]}"
        for n in range(30)
    ]
    texts = (
        toxic_texts
        + [toxic_texts[0].replace("the", "quuxly", 1)] * 30
        + [generate_prose(n, 30) for n in range(99, 400)]
    )
    label_rows = [(n, int(n < 60)) for n in range(len(texts))] + [
        (0, 0),
        (None, 1),
        (70, None),
    ]
    model = fit(documents(spark, enumerate(texts)), labels(spark, label_rows))
    assert model.insults["zorgl*"] > 0.9 and all(
        term.startswith("zorg") for term in model.insults
    )
    unseen_df = documents(
        spark, [(0, "a zorglum and zorglish text"), (1, "a quuxly quuxly text")]
    )
    assert [
        r.score >= 0.5
        for r in score_toxicity(unseen_df, model).sort("doc_id").collect()
    ] == [True, False]


def test_fit_returns_default_model_for_single_class_labels(spark):
    docs_df = documents(spark, [(1, "words"), (2, None)])
    assert (
        fit(docs_df, labels(spark, [(1, 0), (2, 1)]))
        == fit(docs_df, labels(spark, []))
        == ToxicityModel()
    )


def test_held_out_precision_and_recall_are_at_least_90_percent(spark, large_data_dir):
    scores = {
        row.doc_id: row for row in toxicity_scores(spark, large_data_dir).collect()
    }
    assert len(scores) == read_corpus(spark, large_data_dir).count()
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    label_rows = read_corpus(spark, large_data_dir, "labels").collect()
    pairs = [
        (row.toxic, scores[row.doc_id].predicted)
        for row in label_rows
        if scores[row.doc_id].held_out
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.9 * (
        true_positives + pairs.count((1, 0))
    ) and true_positives >= 0.9 * (true_positives + pairs.count((0, 1)))
