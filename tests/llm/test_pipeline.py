from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from barloom.llm.vocabulary import resolve_tokenizer_path
from barloom.plans.scratch import written
from tests.llm.helpers import documents, generate_prose, sorted_tuples


def test_each_stage_consumes_previous_stage_output(spark):
    unique_texts = {n: generate_prose(n, 60) for n in range(12)}
    rows = [
        (n, f"{text}\nAll rights reserved.", f"site{n}")
        for n, text in unique_texts.items()
    ]
    # The password is fake.
    secret_text = f"{generate_prose(20, 40)} password=made.up.value"
    rows += [
        (20, secret_text, None),
        (20, secret_text, None),
        (21, unique_texts[3].title(), "a"),
        (None, generate_prose(22, 30), "a"),
    ]
    rows += [
        (30, None, "a"),
        (31, "", "a"),
        (32, "too short", "a"),
        (33, "buy now " * 50_000, "a"),
    ]
    docs = documents(spark, rows).withColumns(
        {"row": lit(1), "key": lit(2), "quality": lit(3)}
    )

    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    input_dtypes, counts = docs.dtypes, []
    for _, stage in cleaning_stages:
        docs = written(stage(spark, docs, "unused"))
        counts.append(docs.count())
        assert docs.dtypes == input_dtypes
    assert counts == [16, 16, 14, 14]
    expected = {
        None: generate_prose(22, 30),
        **unique_texts,
        20: secret_text.replace("made.up.value", "[SECRET]"),
    }
    expected[0] += "\nAll rights reserved."
    assert sorted_tuples(docs.select("doc_id", "text", "n_chars")) == sorted_tuples(
        [(doc_id, text, len(text)) for doc_id, text in expected.items()]
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    pieces = sorted(
        packing_stage(spark, docs, "unused")
        .select("sequence_id", "offset", "ids")
        .collect()
    )
    assert np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist() == [
        token_id
        for text in expected.values()
        for token_id in [*tokenizer.encode(text).ids, 1]
    ]


@pytest.mark.parametrize(
    ("name", "doc_ids"),
    [
        ("quality_rules", [3, 3, 4, None]),
        ("line_dedup", [1, 2, 3, 3, 4, None]),
        ("simhash_near_dedup", [1, 3, 4, None]),
        ("secret_scans", [1, 2, 3, 3, 4, None]),
        ("packing", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_unfiltered_edge_case_rows(spark, name, doc_ids):
    rows = [
        (1, None),
        (2, ""),
        *[(3, generate_prose(3, 20))] * 2,
        (4, generate_prose(4, 60_000)),
        (None, generate_prose(5, 20)),
    ]
    colliding_columns = (
        "row",
        "key",
        "copy",
        "quality",
        "site",
        "root",
        "run",
        "ids",
        "start",
        "a.b",
    )
    docs = documents(spark, rows).withColumns(dict.fromkeys(colliding_columns, lit(0)))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    assert name == "packing" or result.dtypes == docs.dtypes
    assert [
        doc_id
        for (doc_id,) in sorted_tuples(result.filter("start = 0").select("doc_id"))
    ] == doc_ids


def test_cli_writes_padded_sequences(spark, tmp_path):
    documents(spark, [(1, generate_prose(1, 1000))]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "out")])
    lengths = [
        len(row.ids) for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ]
    assert lengths == [4 * 2048] * 2


def test_empty_corpus_returns_no_rows_and_retains_only_final_stage_output(
    spark, tmp_path
):
    def list_stage_outputs() -> set[Path]:
        return set(
            Path(spark.conf.get("spark.checkpoint.dir")).glob("barloom-stage-*/*")
        )

    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    existing_outputs = list_stage_outputs()
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert [folder.name for folder in list_stage_outputs() - existing_outputs] == [
        "packing"
    ]
    assert (tmp_path / "documents.parquet").exists()
