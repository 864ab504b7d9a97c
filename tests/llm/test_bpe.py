import json
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from barloom.llm.bpe import decode, encode, token_ids
from barloom.llm.queries import token_round_trip
from barloom.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from barloom.sources.tables import create_small_table
from tests.llm.helpers import (
    documents,
    generate_prose,
    load_sample_texts,
    sorted_tuples,
)

BYTES = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"
FRAGMENTS = [
    *"aaeSsdtm19 \n\t'.!-",
    *[
        "  ",
        "'re",
        "'LL",
        "'ve",
        "the",
        "====",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
    *[" ", " ", "\x1c", "\x85", "é", "İ", "ΟΣ", "ẞ", "½", "٣", "語", "😀", "\x00"],
]


@cache
def both(name):
    return Vocabulary(resolve_tokenizer_path(name)), Tokenizer.from_file(
        resolve_tokenizer_path(name)
    )


def assert_same_ids(name, texts):
    vocabulary, tokenizer = both(name)
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids.tolist() for ids in token_ids(pa.array(texts), vocabulary)] == expected


@pytest.mark.parametrize("name", [BYTES, WORD_ENDS])
@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_token_ids_match_reference_tokenizer(name, texts):
    assert_same_ids(name, texts)


@pytest.mark.parametrize("name", [BYTES, WORD_ENDS])
def test_encodes_long_runs_and_characters_across_unicode_planes(name):
    sampled_chars = [
        chr(code) for code in range(0, 0x32000, 3) if not 0xD800 <= code < 0xE000
    ]
    runs = [
        unit * count
        for unit in ("a", "ab", " ", "0", "=", "\n")
        for count in (7, 64, 20_001)
    ]
    assert_same_ids(name, ["a".join(sampled_chars), "1".join(sampled_chars), *runs])


def test_job_digests_match_reference_tokenizer(spark, data_dir):
    _, tokenizer = both(BYTES)
    expected = []
    for doc_id, text in load_sample_texts(data_dir).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            sha256(data).hexdigest() for data in (np.array(ids, "<u4"), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted_tuples(token_round_trip(spark, data_dir)) == sorted_tuples(expected)


def test_round_trips_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a<|endoftext|> b"),
        (3, "é😀"),
        (3, "é😀"),
        (4, generate_prose(1, 10**5)),
    ]
    docs = documents(spark, rows).withColumns(
        {"ids": lit(5), "_0": lit(6), "a.b": lit(7)}
    )
    path = resolve_tokenizer_path(BYTES)
    decoded = decode(encode(docs, path), path).select("doc_id", "text", "_0", "`a.b`")
    assert sorted_tuples(decoded) == sorted_tuples(
        [(doc_id, text or "", 6, 7) for doc_id, text in rows]
    )
    assert decode(encode(documents(spark, []), path), path).collect() == []


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference_tokenizer(spark):
    _, tokenizer = both(BYTES)
    id_lists = [
        tokenizer.encode("😀語").ids[1:],
        [10**6, 64],
        *np.random.default_rng(0).integers(0, 300, (50, 9)),
    ]
    rows = [
        {"n": n, "ids": np.array(ids, "<u4").tobytes()}
        for n, ids in enumerate(id_lists)
    ]
    df = create_small_table(spark, "n int, ids binary", [*rows, {"n": -1}])
    expected = {
        n: tokenizer.decode(list(ids), skip_special_tokens=False)
        for n, ids in enumerate(id_lists)
    }
    assert dict(decode(df, resolve_tokenizer_path(BYTES)).collect()) == expected | {
        -1: ""
    }


def test_rejects_unsupported_tokenizer_layout(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(BYTES)).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="layout"):
        Vocabulary(str(tmp_path / "other.json"))
