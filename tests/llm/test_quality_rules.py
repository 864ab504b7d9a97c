import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from barloom.llm.quality_rules import QualityRule, assess_quality, filter_by_quality
from barloom.llm.queries import quality_verdicts, read_corpus
from tests.llm.helpers import (
    documents,
    get_executed_plan,
    generate_prose,
    load_sample_texts,
    sorted_tuples,
    words,
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_job_matches_reference_counts_and_labels(spark, data_dir):
    results = {row.doc_id: row for row in quality_verdicts(spark, data_dir).collect()}
    for doc_id, text in load_sample_texts(data_dir).items():
        row = results[doc_id]
        assert tuple(row[column] for column in COUNTS) == reference_counts(text)
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = read_corpus(spark, data_dir, "labels").collect()
    assert sum(results[row.doc_id].kept == row.quality for row in labels) >= 0.97 * len(
        labels
    )


def test_edge_case_texts_match_reference_counts(spark):
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e y y",
        "é😀 x <b>\n\n \né😀 x <b>\né😀 x <b>\r\n ",
        "so it goes " * 40_000,
        generate_prose(1, 100_000),
    ]
    actual = assess_quality(documents(spark, enumerate(texts))).select(
        "doc_id", "quality.*"
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert sorted_tuples(actual.select("doc_id", *COUNTS)) == expected


def test_each_rule_flags_only_its_own_violation(spark):
    valid_text = generate_prose(2, 80)
    lines = [generate_prose(seed, 12) for seed in range(8)]
    cases = {
        None: valid_text,
        "n_words": generate_prose(2, 9),
        "mean_word_length": " ".join(
            word if word == "the" else word * 4 for word in words(valid_text)
        ),
        "symbol_ratio": valid_text.replace("the ", "the ##"),
        "stop_word_ratio": valid_text.replace(" the", ""),
        "shouted_word_ratio": valid_text.upper(),
        "repeat_word_ratio": f"{valid_text} {generate_prose(2, 20)}",
        "dup_line_ratio": "\nhome\nhome\nhome\n".join(lines),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}... " for line in lines),
    }
    results = (
        assess_quality(documents(spark, enumerate(cases.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.quality.failed_rules for row in results] == [
        [rule_name] if rule_name else [] for rule_name in cases
    ]


def test_filter_uses_inclusive_bounds_and_preserves_columns(spark):
    rows = [(1, "a b #"), (1, "a b #"), (None, "a b c #"), (2, "a #"), (3, None)]
    docs = documents(spark, rows).withColumns({"quality": lit("mine"), "row": lit(0)})
    filtered = filter_by_quality(
        docs, [QualityRule("n_words", least=2), QualityRule("symbol_ratio", most=1 / 3)]
    )
    assert filtered.columns == docs.columns
    assert sorted_tuples(filtered.select("doc_id", "quality")) == [
        (1, "mine"),
        (1, "mine"),
        (None, "mine"),
    ]
    assert filter_by_quality(documents(spark, [])).collect() == []


def test_rules_run_in_scan_stage_and_split_each_text_once(spark, data_dir):
    for df in (
        quality_verdicts(spark, data_dir),
        filter_by_quality(read_corpus(spark, data_dir)),
    ):
        plan_above_scan = get_executed_plan(df).split("FileScan")[0]
        assert not re.search("Exchange|Python|Arrow", plan_above_scan)
        assert plan_above_scan.count("array_remove(split(") == 1


def test_unknown_metric_raises_value_error(spark):
    with pytest.raises(ValueError, match="typos"):
        assess_quality(documents(spark, []), [QualityRule("typos", most=1)])
