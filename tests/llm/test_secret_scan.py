"""All credentials in these tests are fake."""

import base64
import bz2
import gzip
import lzma
import random
import re
import tracemalloc
import zlib
from hashlib import sha256
from urllib.parse import quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size

from barloom.llm import secret_scan
from barloom.llm.queries import secret_spans
from barloom.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from barloom.llm.wrappings import Layer
from tests.llm.helpers import (
    documents,
    generate_prose,
    load_sample_texts,
    sorted_tuples,
)

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *"=:\"' é😀%\\",
    "Token",
    "API_KEY",
    "ſecret",
    "AKIA",
    "ABCD1234",
    "0a1b2c3d4e5f",
    "x",
    "%3D",
]

ENCODERS = {
    "url": lambda data: quote_plus(data).encode(),
    "percent": lambda data: b"".join(b"%%%02X" % byte for byte in data),
    "unicode": lambda data: b"".join(b"\\u%04x" % byte for byte in data),
    "html": lambda data: b"".join(b"&#%d;" % byte for byte in data),
    "base64": base64.b64encode,
    "url-safe": lambda data: base64.urlsafe_b64encode(data).rstrip(b"="),
    "mime": lambda data: base64.encodebytes(b"." * 50 + data),
    "utf-16": lambda data: base64.b64encode(data.decode().encode("utf-16")),
    "gzip": lambda data: base64.b64encode(gzip.compress(data, mtime=0)),
    "zlib": lambda data: base64.b64encode(zlib.compress(data)),
    "bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "xz": lambda data: base64.b64encode(lzma.compress(data, preset=0)),
    "zstd": lambda data: base64.b64encode(zstandard.compress(data)),
}


def reference_spans(text, with_names=False):
    spans = [
        (kind, *match.span(0 if with_names else group))
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=500, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_plaintext_secrets_match_reference_patterns(text):
    assert [
        span[:3] for span in find_secrets(text) if not span.depth
    ] == reference_spans(text)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=4))
def test_detects_secret_in_nested_encodings_and_maps_span_to_source(layers):
    data = b'password = "made.up"'
    for layer in layers:
        data = ENCODERS[layer](data)
    spans = find_secrets(f"é😀 {data.decode()} after")
    assert any(span.kind == "assign" and span.depth for span in spans)
    assert all(3 <= span.start < span.end <= 3 + len(data) for span in spans)


@pytest.mark.parametrize(
    ("text", "covered"),
    [
        ("é q=token%3Dab%43def&x=1", "ab%43def"),
        ("token%253Dab%2543def x", "ab%2543def"),
        ("ｔｏｋｅｎ＝ａｂｃ​def, x", "ａｂｃ​def"),
        ('{\\"secret\\": \\"abc\\/def\\"}', "abc\\/def"),
        ("id_" + base64.b64encode(b"token=abcdef and more").decode(), "YWJjZGVm"),
    ],
)
def test_span_covers_only_encoded_value(text, covered):
    assert [text[span.start : span.end] for span in find_secrets(text)] == [covered]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sampled_from(["gzip", "zlib", "bzip2", "xz", "zstd"]),
    st.integers(0, 60),
    st.binary(),
)
def test_truncated_or_corrupt_stream_does_not_abort_scan(codec, prefix_length, suffix):
    stream = (
        base64.b64decode(ENCODERS[codec](b"nothing to see in here"))[:prefix_length]
        + suffix
    )
    text = f"x^2 {base64.b64encode(stream).decode()} token=made.up"
    assert find_secrets(text)[-1] == ("assign", len(text) - 7, len(text), 0)


@settings(max_examples=500, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_with_names_returns_full_match_spans(text):
    spans = find_secrets(text, with_names=True)
    assert [span[:3] for span in spans if not span.depth] == reference_spans(
        text, with_names=True
    )


def test_stream_ending_mid_character_does_not_shift_later_spans():
    # A handcrafted stored (uncompressed) zlib block that becomes invalid partway through the emoji.
    text = f"%78%01%00%00%11%ff%eetoken=made.up;{'😀' * 3000}, secret=made.up"
    spans = find_secrets(text)
    assert any(span.depth for span in spans)
    assert [span[:3] for span in spans if not span.depth] == reference_spans(text)


def test_decompression_bomb_is_reported_as_opaque():
    text = "see " + base64.b64encode(bz2.compress(bytes(20_000_000))).decode()
    assert [span[:3] for span in find_secrets(text, 1 << 20)] == [
        ("opaque", 4, len(text))
    ]


def test_deeply_nested_escapes_do_not_flag_surrounding_text():
    clean_text = generate_prose(1, 20_000)
    assert find_secrets(f"{clean_text} &{'amp;' * 250} {clean_text}") == []
    text = f"{clean_text} token&{'amp;' * 250}equals;made.up {clean_text}"
    assert [text[span.start : span.end] for span in find_secrets(text)] == ["made.up"]
    text = f"{clean_text} &{'amp;' * 3000} token%3Dmade.up {clean_text}"
    escape_chain, trailing_secret = (
        text[span.start : span.end] for span in find_secrets(text)
    )
    assert re.fullmatch("&(amp;)+", escape_chain) and trailing_secret == "made.up"


def test_detects_password_at_end_of_44_mb_payload_with_bounded_memory():
    log = b"".join(
        b"%d request served, no errors to report in this line\n" % n
        for n in range(800_000)
    )
    text = (
        "log: " + base64.b64encode(gzip.compress(log + b"password=made.up", 1)).decode()
    )
    tracemalloc.start()
    spans, (_, peak_bytes) = find_secrets(text), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(log) > 44e6 and peak_bytes < len(log) / 2
    assert [span[:3] for span in spans] == [("assign", 5, len(text))]


@pytest.mark.parametrize(
    "inner", [lambda data: data, base64.b64encode, base64.encodebytes]
)
def test_encoded_payload_spanning_chunks_is_not_truncated(inner):
    noise = random.Random(0).randbytes(1_500_000)
    data = b"some words, " * 60_000 + inner(gzip.compress(noise + b" token=made.up "))
    assert {span.kind for span in find_secrets(ENCODERS["gzip"](data).decode())} == {
        "assign"
    }


@pytest.mark.parametrize("gap", ["\n", "\r\n", "\n    ", " \n\t", "\\n", "\\r\\n  "])
@pytest.mark.parametrize("width", [1, 7, 20, 56, 64])
def test_multiline_base64_is_decoded_at_any_width_and_indentation(gap, width):
    for offset in range(60):
        data = b"." * offset + b"AKIA" + b"X7" * 8 + b" and more"
        for encoded in map(base64.b64encode, (data, gzip.compress(data, mtime=0))):
            lines = [
                encoded[i : i + width].decode() for i in range(0, len(encoded), width)
            ]
            assert "access" in [
                span.kind for span in find_secrets(f"key\n\n{gap.join(lines)}\nend")
            ]


def test_numeric_lines_are_not_flagged_as_secrets():
    assert find_secrets("123456\n" * 9) == []


def test_stream_exceeding_memory_limit_is_reported_as_opaque():
    stream = bytearray(lzma.compress(b"token=made.up " * 9, preset=0))
    # Patch the block header to request a 1 GiB dictionary, then recompute its checksum.
    stream[16] = 36
    stream[20:24] = zlib.crc32(stream[12:20]).to_bytes(4, "little")
    text = f"see {base64.b64encode(stream).decode()}"
    assert [span[:3] for span in find_secrets(text + " there")] == [
        ("opaque", 4, len(text))
    ]


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def decode_reversed(data):
        yield Layer(
            data[::-1], lambda start, end: (len(data) - end, len(data) - start), (0, 1)
        )

    monkeypatch.setattr(secret_scan, "DECODERS", [decode_reversed])
    assert find_secrets("fedcba=nekot") == [("assign", 0, 6, 1)]


def test_job_reports_only_expected_plaintext_spans(spark, data_dir):
    expected = []
    for doc_id, text in load_sample_texts(data_dir).items():
        spans = reference_spans(text, with_names=True)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS]
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized, 0)
        )
    assert sorted_tuples(secret_spans(spark, data_dir)) == sorted_tuples(expected)


def test_job_reports_both_encoded_and_plaintext_spans(spark, tmp_path):
    encoded_secrets = [
        encode(b"token=made.up").decode() for encode in ENCODERS.values()
    ]
    rows = [
        (n, f"secret: made.up, {text} end") for n, text in enumerate(encoded_secrets)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for row in secret_spans(spark, str(tmp_path)).collect():
        assert (row.n_assign, row.base_sha256) == (
            1,
            sha256(b"assign:0:15").hexdigest(),
        )
        assert row.spans.startswith("assign:0:15,assign:") and row.n_wrapped


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    long_text = generate_prose(1, 100_000)
    cases = [
        (
            1,
            f'é token="{"ab12" * 8}" and passwd%3Dmade.up',
            'é token="[SECRET]" and passwd%3D[SECRET]',
        ),
        *[(None, None, None)] * 2,
        (2, "", ""),
        (3, f"{long_text} AKIA{'X' * 16}", f"{long_text} [SECRET]"),
    ]
    docs = documents(spark, [case[:2] for case in cases]).withColumns(
        {"row": lit(1), "secrets": lit(2)}
    )
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert sorted_tuples(redacted.select("doc_id", "text")) == sorted_tuples(
        [case[::2] for case in cases]
    )
    counts = scan_secrets(docs).select("doc_id", size("secrets"))
    assert sorted_tuples(counts) == [(1, 3), (2, 0), (3, 1), (None, 0), (None, 0)]
    assert scan_secrets(documents(spark, [])).collect() == []
