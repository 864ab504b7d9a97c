"""Decoders for encodings that can hide a secret. Each removes one layer of encoding.

A decoder yields a `Layer` for each byte range it can decode, and copies only that range.
"""

import binascii
import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

from barloom.llm.streams import (
    CompressedStream,
    MemoryLimitExceededError,
    find_compressed_streams,
)

Span = tuple[int, int]
Locate = Callable[[int, int], Span]


class Layer(NamedTuple):
    """Decoded content (``inside``) and a mapping from its spans to encoded spans (``locate``).

    ``inside`` is None if the content cannot be decoded in bounded memory. ``own`` is the encoded
    span to report in that case.
    """

    inside: bytes | CompressedStream | None
    locate: Locate
    own: Span


_ESCAPE = re.compile(
    rb"""
      % (?: (?P<percent> [0-9A-Fa-f]{2} ) | u (?P<wide> [0-9A-Fa-f]{4} ) )
    | \\ (?: \\? (?P<code> u[0-9A-Fa-f]{4} | U[0-9A-Fa-f]{8} | u\{[0-9A-Fa-f]{1,6}\} )
           | \\? x (?P<byte> [0-9A-Fa-f]{2} )
           | (?P<quoted> ["'/\\] ) )
    | & (?P<entity> \#[0-9]{1,7} | \#[xX][0-9A-Fa-f]{1,6} | amp | quot | apos | colon | equals ) ;
    | \+ (?P<space> (?= %3[ADad] ) | (?<= %3[ADad]\+ ) )
    | \xef (?P<fullwidth> [\xbc\xbd][\x80-\xbf] (?<! \xbc\x80 ) )
    | \xe2\x80[\x8b-\x8d] | \xe2\x81\xa0 | \xef\xbb\xbf | \xc2\xad    # characters without width
    """,
    re.VERBOSE,
)
# Delimiters that secrets and encoded runs never cross, unless an escape is within the margin.
_BREAK = (
    rb"[,()<>\[\]|!?*\xc3-\xe1\xe3-\xee]|\x00\x00|(?<=[^\W_])(?<!\\[nrt]) (?=[^\W_])"
)
_NEXT_BREAK = re.compile(_BREAK)
_LAST_BREAK = re.compile(rb"(?s).*(?=%s)" % _BREAK)
_BREAK_SEARCH_MARGIN = 64

# A literal or escaped line break, with any indentation. Base64 may be wrapped at any width.
_LINE_WRAP = re.compile(rb"[ \t]*+(?:[\r\n]|\\++[rn])(?:\s|\\++[rnt])*+")
_BASE64 = re.compile(
    rb"(?<![\w+/-])(?:[\w+/-]{16,}+|[\w+/-]++(?=%s[\w+/-]))(?:%s[\w+/-]++)*+={0,2}"
    % (_LINE_WRAP.pattern, _LINE_WRAP.pattern)
)
# The base64-encoded length of the shortest secret.
_MIN_RUN_LENGTH = 16
_URL_SAFE_TO_STANDARD = bytes.maketrans(b"-_", b"+/")
_UTF16 = re.compile(rb"(?:[\s!-~]\x00){11,}[\s!-~]?")

_CHUNK_BYTES = 1 << 20
_OVERLAP_BYTES = 64 << 10
_MAX_CHUNK_BYTES = 32 << 20


def unescaped(data: bytes) -> Iterator[Layer]:
    """Decode URL, backslash and HTML escapes, and normalise full-width and zero-width characters.

    Each group of escapes is decoded with its surrounding text, up to the nearest delimiters.
    """
    end = 0
    while first := _ESCAPE.search(data, end):
        begin = _find_previous_break(data, end, first.start() - _BREAK_SEARCH_MARGIN)
        last = first
        end = _find_next_break(data, first.end() + _BREAK_SEARCH_MARGIN)
        for escape in _ESCAPE.finditer(data, first.end()):
            if escape.start() >= end + _BREAK_SEARCH_MARGIN:
                break
            if (last := escape).end() + _BREAK_SEARCH_MARGIN > end:
                end = _find_next_break(data, last.end() + _BREAK_SEARCH_MARGIN)
        escapes = _ESCAPE.finditer(data, first.start(), end)
        yield Layer(
            *_replace_matches(data, begin, end, escapes, _decode_escape),
            (first.start(), last.end()),
        )


def from_base64(data: bytes) -> Iterator[Layer]:
    """Decode standard or URL-safe base64 at all four alignments, since text may precede it."""
    for match in _BASE64.finditer(data):
        begin, end = match.span()
        if end - begin < _MIN_RUN_LENGTH:
            continue
        line_breaks = list(_LINE_WRAP.finditer(data, begin, end))
        # A trailing word after a different style of line break is not part of the base64 block.
        if len(line_breaks) > 1 and line_breaks[-1][0] != line_breaks[-2][0]:
            if re.fullmatch(rb"[A-Za-z][a-z]{3,14}", data[line_breaks[-1].end() : end]):
                end = line_breaks.pop().start()
        run, locate = _replace_matches(data, begin, end, line_breaks, lambda _: b"")
        for shift in range(4):
            encoded = run[shift:].rstrip(b"=").translate(_URL_SAFE_TO_STANDARD)
            decodable = encoded[:-1] if len(encoded) % 4 == 1 else encoded
            locate_in_run = partial(_to_encoded_span, shift, len(run), 3, 4)
            yield Layer(
                binascii.a2b_base64(decodable + b"=="),
                _compose_locators(locate_in_run, locate),
                (begin, end),
            )


def from_utf16(data: bytes) -> Iterator[Layer]:
    """Decode runs of ASCII characters encoded as UTF-16, in either byte order."""
    if b"\x00" in data:
        for match in _UTF16.finditer(data):
            yield Layer(
                match[0][::2],
                partial(_to_encoded_span, *match.span(), 1, 2),
                match.span(),
            )


def inflated(data: bytes) -> Iterator[Layer]:
    """Yield a layer per compressed stream. Decoded spans map to all stream bytes read so far."""
    for stream in find_compressed_streams(data):
        yield Layer(stream, lambda *_, stream=stream: stream.span, stream.span)


DECODERS = (unescaped, from_base64, from_utf16, inflated)


def decompress_chunks(stream: CompressedStream) -> Iterator[Layer]:
    """Decompress a stream into overlapping chunks without splitting encoded runs or nested streams.

    Any longer than ``_MAX_CHUNK_BYTES`` must be split, signalled by a layer with ``inside=None``.
    """
    buffer, flush_threshold = b"", _CHUNK_BYTES
    try:
        for piece in stream.pieces():
            if len(buffer := buffer + piece) < flush_threshold:
                continue
            chunk_end = _find_previous_break(buffer, 0, len(buffer))
            next_start = _find_previous_break(buffer, 0, chunk_end - _OVERLAP_BYTES)
            if nested_starts := [
                s.start for s in find_compressed_streams(buffer) if s.is_genuine()
            ]:
                chunk_end = next_start = max(nested_starts)
            if not next_start and len(buffer) >= _MAX_CHUNK_BYTES:
                yield as_layer(None)
                chunk_end, next_start = len(buffer), len(buffer) - _OVERLAP_BYTES
            if next_start:
                yield as_layer(buffer[:chunk_end])
            buffer = buffer[next_start:]
            flush_threshold = min(max(2 * len(buffer), _CHUNK_BYTES), _MAX_CHUNK_BYTES)
    except MemoryLimitExceededError:
        yield as_layer(None)
    yield as_layer(buffer)


def as_layer(data: bytes | None) -> Layer:
    """Wrap bytes in a layer with an identity span mapping."""
    return Layer(data, lambda start, end: (start, end), (0, len(data or b"")))


def _find_next_break(data: bytes, position: int) -> int:
    match = _NEXT_BREAK.search(data, position)
    return match.start() if match else len(data)


def _find_previous_break(data: bytes, lower_bound: int, position: int) -> int:
    match = _LAST_BREAK.match(data, lower_bound, max(position, lower_bound))
    return match.end() if match else lower_bound


def _decode_escape(escape: re.Match[bytes]) -> bytes:
    kind = escape.lastgroup
    if kind in ("percent", "byte"):
        return binascii.a2b_hex(escape[kind])
    if kind in ("wide", "code"):
        return chr(min(int(escape[kind].strip(b"uU{}"), 16), 0x10FFFF)).encode(
            errors="replace"
        )
    if kind == "entity":
        return html.unescape(escape[0].decode()).encode()
    if kind == "fullwidth":
        return unicodedata.normalize("NFKC", escape[0].decode()).encode()
    return b" " if kind == "space" else escape["quoted"] or b""


def _compose_locators(inner: Locate, outer: Locate) -> Locate:
    return lambda start, stop: outer(*inner(start, stop))


def _to_encoded_span(
    begin: int, end: int, inner: int, outer: int, start: int, stop: int
) -> Span:
    """Map a decoded span to whole encoded blocks, where ``outer`` bytes decode to ``inner``."""
    return begin + start // inner * outer, min(
        begin + (stop + inner - 1) // inner * outer, end
    )


def _replace_matches(
    data: bytes,
    begin: int,
    end: int,
    matches: Iterable[re.Match[bytes]],
    replace_fn: Callable[[re.Match[bytes]], bytes],
) -> tuple[bytes, Locate]:
    """Return ``data[begin:end]`` with matches replaced, and a mapping back to source spans."""
    output = bytearray()
    edits = [(0, 0, begin, begin)]
    for match in matches:
        output += data[edits[-1][3] : match.start()]
        start = len(output)
        output += replace_fn(match)
        edits.append((start, len(output), *match.span()))
    output += data[edits[-1][3] : end]

    def to_source_span(pos: int) -> Span:
        _, stop, src_start, src_end = edits[
            bisect_right(edits, pos, key=lambda edit: edit[0]) - 1
        ]
        return (
            (src_start, src_end)
            if pos < stop
            else (src_end + pos - stop, src_end + pos - stop + 1)
        )

    return bytes(output), lambda start, stop: (
        to_source_span(start)[0],
        to_source_span(stop - 1)[1],
    )
