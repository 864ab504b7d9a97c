import zlib
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from barloom.llm.packing import (
    PackingConfig,
    find_min_cost_cuts,
    pack_documents,
    packed_sequences,
    assemble_sequences,
)
from barloom.llm.queries import packed_pieces
from barloom.llm.vocabulary import resolve_tokenizer_path
from barloom.plans.session import session_settings
from tests.llm.helpers import (
    documents,
    get_executed_plan,
    generate_prose,
    load_sample_texts,
    sorted_tuples,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("word_bpe_49k.json")


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def validate_and_sort_pieces(pieces, max_length):
    """Return pieces in training order, asserting each sequence is contiguous and fits max_length."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for _, group in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(*((piece.offset, piece.length) for piece in group))
        *starts, total = accumulate(lengths, initial=0)
        assert list(offsets) == starts and total <= max_length and min(lengths) > 0
    return pieces


@settings(database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=40)
)
def test_min_cost_cuts_match_quadratic_dynamic_programming(steps):
    positions = list(accumulate(gap for gap, _ in steps))
    penalties = dict(zip(positions, (penalty for _, penalty in steps)))
    min_cost = {0: 0}
    for b in positions:
        min_cost[b] = min(
            min_cost[a] + 10 - (b - a) + penalties[b] for a in min_cost if b - a <= 10
        )
    cuts = find_min_cost_cuts(positions, list(penalties.values()), 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= 10
    assert (
        sum(10 - (b - a) + penalties[b] for a, b in pairwise(cuts))
        == min_cost[positions[-1]]
    )


def test_job_packs_each_token_once_in_order_with_little_padding(spark, data_dir, path):
    texts = load_sample_texts(data_dir)
    ids_by_doc = dict(zip(texts, reference_token_ids(path, texts.values())))
    pieces = validate_and_sort_pieces(packed_pieces(spark, data_dir).collect(), 2048)
    positions = [
        (p.doc_id, i) for p in pieces for i in range(p.start, p.start + p.length)
    ]
    assert positions == [
        (doc_id, i)
        for doc_id in sorted(ids_by_doc)
        for i in range(len(ids_by_doc[doc_id]))
    ]
    for piece in pieces:
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    assert len(positions) > 0.98 * 2048 * len({piece.sequence_id for piece in pieces})


def test_cuts_prefer_document_then_sentence_boundaries(spark, path):
    rows = [
        (1, "a b . c d e ."),
        (2, "a b c . d e f g . h i j k ."),
        (3, "a b c d e f g h"),
    ]
    pieces = pack_documents(documents(spark, rows), path, 1, PackingConfig(10, 1, 50))
    actual = pieces.select("sequence_id", "doc_id", "start", "length")
    assert sorted_tuples(actual) == [
        (0, 1, 0, 8),
        (1, 2, 0, 9),
        (2, 2, 9, 6),
        (3, 3, 0, 9),
    ]
    sequence = (
        assemble_sequences(pieces, 10, padding_id=7).orderBy("sequence_id").first()
    )
    assert sequence.n_tokens == 8
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *reference_token_ids(path, [rows[0][1]])[0],
        7,
        7,
    ]


def test_edge_case_rows_across_runs_pack_identically_for_any_partitioning(spark, path):
    rows = [
        (None, "first"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "on and " * 30_000),
    ]
    rows += [(n, generate_prose(n, n % 50)) for n in range(5, 400)]
    docs = documents(spark, rows).withColumns({"run": lit("x"), "ids": lit(0)})
    pieces, repartitioned_pieces = (
        validate_and_sort_pieces(
            pack_documents(df, path, 1, PackingConfig(128), run_bytes=4000).collect(),
            128,
        )
        for df in (docs, docs.repartition(3))
    )
    stream = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    assert stream == [
        token_id
        for ids in reference_token_ids(path, [text for _, text in rows])
        for token_id in ids
    ]
    assert (
        pieces == repartitioned_pieces
        and len({piece.sequence_id >> 32 for piece in pieces}) > 5
    )


def test_null_ids_and_duplicate_rows_do_not_skew_runs(spark, path):
    rows = [(None, generate_prose(n, 30)) for n in range(300)] + [
        (7, generate_prose(7, 30))
    ] * 300
    rows += [(n, generate_prose(n, 30)) for n in range(8, 308)]
    docs = documents(spark, rows).withColumns({"place": lit("x"), "tie": lit(0)})
    pieces, repartitioned_pieces = (
        validate_and_sort_pieces(
            pack_documents(df, path, 1, PackingConfig(128), run_bytes=6000).collect(),
            128,
        )
        for df in (docs, docs.repartition(3))
    )
    assert pieces == repartitioned_pieces
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert [piece.doc_id for piece in first_pieces] == [doc_id for doc_id, _ in rows]
    assert max(Counter(piece.sequence_id >> 32 for piece in first_pieces).values()) < 75
    stream = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4")
    packed = np.split(
        stream, np.cumsum([piece.doc_tokens for piece in first_pieces])[:-1]
    )
    assert sorted(map(list, packed)) == sorted(
        reference_token_ids(path, [text for _, text in rows])
    )


@pytest.mark.parametrize("stretch_tokens", [1, 700])
def test_small_token_chunks_preserve_tokens_and_packing_efficiency(
    spark, path, stretch_tokens
):
    rows = [(n, generate_prose(n, n * 7 % 190)) for n in range(200)]
    ids_by_doc = reference_token_ids(path, [text for _, text in rows])
    docs = documents(spark, rows)
    pieces = validate_and_sort_pieces(
        pack_documents(
            docs, path, 1, PackingConfig(512), stretch_tokens=stretch_tokens
        ).collect(),
        512,
    )
    assert [
        (p.doc_id, i) for p in pieces for i in range(p.start, p.start + p.length)
    ] == [
        (doc_id, i)
        for doc_id, token_ids in enumerate(ids_by_doc)
        for i in range(len(token_ids))
    ]
    for p in pieces:
        assert (
            np.frombuffer(p.ids, "<u4").tolist()
            == ids_by_doc[p.doc_id][p.start : p.start + p.length]
        )
        assert p.doc_tokens == len(ids_by_doc[p.doc_id])
    baseline_count = (
        pack_documents(docs, path, 1, PackingConfig(512))
        .select("sequence_id")
        .distinct()
        .count()
    )
    assert len({piece.sequence_id for piece in pieces}) <= 1.03 * baseline_count


def test_empty_input_returns_no_rows(spark, path):
    assert pack_documents(documents(spark, []), path, 1).collect() == []


def test_packed_sequences_match_assembled_sequences_with_single_shuffle(spark, path):
    texts = [
        generate_prose(1, 300),
        None,
        "",
        "Short.",
        "Short.",
        generate_prose(2, 40),
    ]
    docs = documents(spark, enumerate(texts))
    config = PackingConfig(length=64)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        sequences = packed_sequences(docs, path, 1, config, padding_id=7)
        assert get_executed_plan(sequences).count("Exchange") == 1
        assert sorted_tuples(sequences) == sorted_tuples(
            assemble_sequences(pack_documents(docs, path, 1, config), 64, padding_id=7)
        )
    assert packed_sequences(documents(spark, []), path, 1).collect() == []
