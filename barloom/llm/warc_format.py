"""Serialise and parse WARC 1.1 (ISO 28500) records, with one gzip member per record."""

import re
import zlib
from collections.abc import Mapping
from hashlib import sha256
from urllib.parse import quote

# The standard profile URI for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_WBITS = zlib.MAX_WBITS + 16
_HEADER_TERMINATOR = b"\r\n\r\n"
_UNSAFE_URI_CHARS = re.compile(r'[^!-~]+|[<>"]')


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Build a gzipped record, adding the block's digest and length and omitting None fields."""
    block_fields = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in (fields | block_fields).items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]),
        4,
        _GZIP_WBITS,
    )


def unpack_record(member: bytes | memoryview) -> tuple[dict[str, str], bytes]:
    """Return a record's fields (by lowercase name) and block. Raises ``ValueError`` if corrupt."""
    try:
        fields, body = split_message(zlib.decompress(member, _GZIP_WBITS))
    except zlib.error as error:
        raise ValueError(f"no intact gzip member: {error}") from error
    block = body.removesuffix(_HEADER_TERMINATOR)
    if fields.get("warc-block-digest") != labelled_digest(block):
        raise ValueError("the block does not have the digest that its record states")
    return fields, block


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into header fields and body, skipping the start line."""
    header, _, body = message.partition(_HEADER_TERMINATOR)
    fields = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP 200 response header for an HTML payload of the given size."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % payload_bytes
    )


def encode_target_uri(url: str | None) -> str:
    """Percent-encode characters that are unsafe in a header. A missing URL is ``about:blank``."""
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def labelled_digest(data: bytes) -> str:
    """Return the SHA-256 digest in WARC's ``algorithm:value`` format."""
    return f"sha256:{sha256(data).hexdigest()}"
