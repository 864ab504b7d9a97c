"""Detect and redact credentials, including those inside nested encodings.

A worklist is seeded with the text. Each entry is scanned and passed to every decoder, and decoded
layers are added to the worklist until no new ones appear. Matches are mapped back through the
layers to character spans in the source text.
"""

import re
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, struct

from barloom.llm.batches import map_column
from barloom.llm.columns import sanitize_text
from barloom.llm.streams import CompressedStream
from barloom.llm.wrappings import DECODERS, Layer, Span, decompress_chunks, as_layer

# A value assigned to a sensitive key, a cloud access key, a long hex string, and content that
# exceeds the decoding limits (such as a decompression bomb).
SECRET_KINDS = ("assign", "access", "hex", "opaque")

_ASSIGNMENT_PATTERN = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile(rb"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(rb"[0-9a-f][0-9a-f]{23,}")
_CONTINUATION_BYTES = range(0x80, 0xC0)

# gzip and zlib expand by at most a quarter of this ratio, so a stream of any size is read in full.
_MAX_EXPANSION_RATIO = 4200
_MAX_DECODE_BYTES = 256 << 20
# Memory budget for enclosing layers, on top of 16 times the text size, and the minimum size charged
# per layer. This allows about 2,000 nested layers.
_MAX_NESTED_BYTES = 128 << 20
_LAYER_BYTES = 64 << 10
_MAX_SEEN_LAYERS = 100_000

_SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "depth": pa.int32(),
        }
    )
)


class Secret(NamedTuple):
    """A secret's half-open span in code points and the minimum nesting depth it was found at."""

    kind: str
    start: int
    end: int
    depth: int


def scan_secrets(
    docs: DataFrame, unwrap_bytes: int = _MAX_DECODE_BYTES, *, with_names: bool = False
) -> DataFrame:
    """Replace ``text`` with ``secrets``, an array of `Secret` ordered by start, kind and end.

    An assignment's span covers its value, and starts at the sensitive key if ``with_names`` is set.
    Null or empty text has no secrets, long texts are not truncated, and empty input produces empty
    output. Rows are scanned independently, so duplicates are preserved. Other columns pass through,
    except an existing ``secrets`` column.

    A decompression bomb is reported as ``opaque`` over its own span only, and scanning resumes
    after it. This applies to a compressed stream that expands beyond about 4,000 times its size
    plus ``unwrap_bytes``, needs a window over 128 MiB or contains an unbroken run over 32 MiB, and
    to content nested thousands of layers deep.
    """

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        scan_text = partial(
            find_secrets, unwrap_bytes=unwrap_bytes, with_names=with_names
        )
        return [
            pa.array([scan_text(text) for text in texts.to_pylist()], _SECRETS_TYPE)
        ]

    schema = "secrets array<struct<kind: string, start: long, end: long, depth: int>>"
    return map_column(
        docs.withColumn("text", sanitize_text()), "text", scan_batch, schema
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    unwrap_bytes: int = _MAX_DECODE_BYTES,
) -> DataFrame:
    """Replace the spans `scan_secrets` finds in ``text`` with ``placeholder``, merging overlaps.

    All rows and other columns are preserved, and null text stays null.
    """

    def redact_text(text: str) -> str:
        parts, cursor = [], 0
        for secret in find_secrets(text, unwrap_bytes):
            if secret.start >= cursor:
                parts += [text[cursor : secret.start], placeholder]
            cursor = max(cursor, secret.end)
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [text and redact_text(text) for text in texts.to_pylist()], pa.string()
            )
        ]

    passthrough = struct("*").withField("text", lit(""))
    rows = docs.select(passthrough.alias("row"), make_valid_utf8("text").alias("text"))
    redacted = map_column(rows, "text", redact_batch, "text string")
    row = col("row").withField("text", col("text"))
    return redacted.select(row.alias("row")).select("row.*")


def find_secrets(
    text: str, unwrap_bytes: int = _MAX_DECODE_BYTES, *, with_names: bool = False
) -> list[Secret]:
    """Return the secrets in a single text, as reported by `scan_secrets`."""
    plain = text.encode()
    depths: dict[tuple[str, int, int], int] = {}
    for kind, span, depth in _scan_layers(plain, unwrap_bytes, with_names):
        span = _align_to_char_boundaries(plain, *span)
        depths[kind, *span] = min(depth, depths.get((kind, *span), depth))

    byte_offsets = sorted({0, *(offset for _, *span in depths for offset in span)})
    char_lengths = (len(plain[a:b].decode()) for a, b in pairwise(byte_offsets))
    char_pos = dict(zip(byte_offsets, accumulate(char_lengths, initial=0)))
    secrets = [
        Secret(kind, char_pos[a], char_pos[b], depth)
        for (kind, a, b), depth in depths.items()
    ]
    return sorted(secrets, key=lambda s: (s.start, SECRET_KINDS.index(s.kind), s.end))


def _align_to_char_boundaries(plain: bytes, start: int, end: int) -> Span:
    """Widen a byte span to UTF-8 boundaries, since a compressed stream may end mid-character."""
    while start < len(plain) and plain[start] in _CONTINUATION_BYTES:
        start -= 1
    while end < len(plain) and plain[end] in _CONTINUATION_BYTES:
        end += 1
    return start, end


class _WorklistEntry(NamedTuple):
    """A layer with its pending ``inner`` layers, nesting depth and cumulative bytes ``held``."""

    layer: Layer
    inner: Iterator[Layer]
    depth: int
    held: int


def _scan_layers(
    plain: bytes, unwrap_bytes: int, with_names: bool
) -> Iterator[tuple[str, Span, int]]:
    """Scan all layers depth-first, so the worklist is always the path back to the source text."""
    worklist = [
        _WorklistEntry(as_layer(plain), iter([as_layer(plain)]), -1, -16 * len(plain))
    ]
    seen: dict[tuple[bytes, Span], int] = {}
    # Worklist index of the outermost compressed stream, and the total bytes decoded from it.
    stream_idx, decoded_bytes = 0, 0
    while worklist:
        parent = worklist[-1]
        stream_idx = stream_idx if stream_idx < len(worklist) else 0
        if (layer := next(parent.inner, None)) is None:
            worklist.pop()
        elif isinstance(payload := layer.inside, CompressedStream):
            if not stream_idx:
                stream_idx, decoded_bytes = len(worklist), 0
            worklist.append(
                parent._replace(layer=layer, inner=decompress_chunks(payload))
            )
        elif payload is None or parent.held > _MAX_NESTED_BYTES:
            yield "opaque", _map_to_source_span(worklist, *layer.own), parent.depth + 1
        elif stream_idx and _is_decompression_bomb(
            worklist[stream_idx], decoded_bytes - unwrap_bytes
        ):
            yield "opaque", _map_to_source_span(worklist, *layer.own), parent.depth + 1
            del worklist[stream_idx:]
        elif payload:
            decoded_bytes += len(payload)
            children = chain.from_iterable([decoder(payload) for decoder in DECODERS])
            retained_bytes = parent.held + max(len(payload), _LAYER_BYTES)
            worklist.append(
                entry := _WorklistEntry(
                    layer, children, parent.depth + 1, retained_bytes
                )
            )
            if entry.depth and not _is_unvisited_layer(seen, worklist):
                worklist.pop()
                continue
            for kind, span in _find_pattern_matches(payload, with_names):
                yield kind, _map_to_source_span(worklist, *span), entry.depth


def _is_decompression_bomb(stream: _WorklistEntry, excess_bytes: int) -> bool:
    start, end = stream.layer.inside.span
    return excess_bytes > _MAX_EXPANSION_RATIO * (end - start)


def _is_unvisited_layer(
    seen: dict[tuple[bytes, Span], int], worklist: list[_WorklistEntry]
) -> bool:
    """Mark the top layer as seen and return whether it is new or at a shallower depth than before.

    The same payload from the same source span indicates a cycle or a second path to the same layer.
    """
    payload = worklist[-1].layer.inside
    depth = worklist[-1].depth
    layer_key = (
        blake2b(payload).digest(),
        _map_to_source_span(worklist, 0, len(payload)),
    )
    if seen.get(layer_key, depth + 1) <= depth:
        return False
    if len(seen) == _MAX_SEEN_LAYERS:
        seen.clear()
    seen[layer_key] = depth
    return True


def _find_pattern_matches(
    data: bytes, with_names: bool
) -> Iterator[tuple[str, tuple[int, int]]]:
    for match in _ASSIGNMENT_PATTERN.finditer(data.lower()):
        if len(match[1]) >= _MIN_VALUE_LENGTH:
            yield "assign", match.span(0 if with_names else 1)
    for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
        for match in pattern.finditer(data):
            yield kind, match.span()


def _map_to_source_span(worklist: list[_WorklistEntry], start: int, end: int) -> Span:
    for entry in reversed(worklist):
        start, end = entry.layer.locate(start, end)
    return start, end
