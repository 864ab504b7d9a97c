import random
from importlib.resources import files
from math import inf

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from barloom.llm import substring_dedup
from barloom.llm.queries import repeated_passages
from barloom.llm.substring_dedup import remove_repeated_windows
from tests.llm.helpers import (
    documents,
    generate_prose,
    run_documents_sql,
    sorted_tuples,
    words,
)


def brute_force(rows, window_size):
    def sliding_windows(text):
        tokens = words(text)
        return [
            tuple(tokens[i : i + window_size])
            for i in range(len(tokens) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in sliding_windows(text):
            min_doc_ids[window] = min(
                min_doc_ids.get(window, inf), inf if doc_id is None else doc_id
            )
    for doc_id, text in rows:
        current_id = inf if doc_id is None else doc_id
        removed_positions = {
            i + n
            for i, w in enumerate(sliding_windows(text))
            if min_doc_ids[w] < current_id
            for n in range(window_size)
        }
        remaining_words = [
            word for i, word in enumerate(words(text)) if i not in removed_positions
        ]
        yield doc_id, len(words(text)), len(removed_positions), remaining_words


def test_repeated_passages_matches_reference_sql(spark, data_dir):
    query = (files("barloom.llm") / "sql/repeated_passages.sql").read_text()
    actual = sorted_tuples(repeated_passages(spark, data_dir))
    assert actual == sorted_tuples(run_documents_sql(query, data_dir))
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in actual)


@pytest.mark.parametrize(
    "options", [{"sketch_bits": 1}, {"sketch_bits": 22}, {"fan_out": 4}]
)
def test_result_is_independent_of_sketch_saturation_and_fan_out(spark, options):
    rng = random.Random(3)
    rows = [
        (n, " ".join(rng.choices("abcdeAé", k=rng.randrange(40))))
        for n in range(-5, 120)
    ]
    rows += [(n, "one hot passage in many documents") for n in range(200, 280)]
    rows += [
        (300, None),
        (301, ""),
        (None, "p q r s"),
        (None, "p q r s"),
        (None, rows[7][1]),
    ]
    rows += [
        (400, "t u v w"),
        (400, "t u v w"),
        (500, generate_prose(1, 120_000)),
        (501, generate_prose(1, 130_000)),
    ]
    docs_df = documents(spark, rows).withColumns({"block": lit("x"), "n_words": lit(0)})
    actual = remove_repeated_windows(docs_df, window_words=4, **options).collect()
    assert sorted_tuples(
        [(*row[:3], words(row.text)) for row in actual]
    ) == sorted_tuples([*brute_force(rows, 4)])


def test_skewed_duplicate_rows_are_distributed_across_blocks(spark, monkeypatch):
    max_block_sizes = []

    def record_block_sizes(key_col, df, original_by=substring_dedup._by):
        if key_col == "block":
            max_block_sizes.extend(
                df.groupBy(key_col).count().agg(F.max("count")).first()
            )
        return original_by(key_col, df)

    monkeypatch.setattr(substring_dedup, "_by", record_block_sizes)
    rows = [(50, generate_prose(3, 20) + " " + generate_prose(70, 20))] * 900
    rows += [(n, generate_prose(n, 20)) for n in range(100)]
    docs_df = documents(spark, rows).withColumn("hash", lit("x"))
    actual = remove_repeated_windows(docs_df, block_bytes=8000).collect()
    assert sorted_tuples(
        [(*row[:3], words(row.text)) for row in actual]
    ) == sorted_tuples([*brute_force(rows, 13)])
    assert max(max_block_sizes) < len(rows) / 10


def test_routing_batches_many_windows_per_message_at_100_tb():
    slices, strides = substring_dedup._plan_routing(10**14 // (8 << 20), fan_out=8192)
    block = pa.table(
        {"block": [7], "doc_id": [1], "text": [" ".join(map(str, range(1_200_000)))]}
    )
    messages = substring_dedup._BlockWindows(13, slices, strides[0], block).sketch()
    assert len(strides) == 2 and len(messages) < 1_200_000 / 300


def test_preserves_line_breaks_in_remaining_text(spark):
    rows = [(1, " a b c a b c"), (2, "title\n\na\tb c\nend\n")]
    actual_df = remove_repeated_windows(documents(spark, rows), window_words=3)
    assert sorted_tuples(actual_df) == [
        (1, 6, 0, " a b c a b c"),
        (2, 5, 3, "title\n\nend\n"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(documents(spark, [])).collect() == []
