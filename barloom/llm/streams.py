"""Detection and incremental decompression of compressed streams embedded in binary data."""

import bz2
import lzma
import re
import zlib
from collections.abc import Iterator

import zstandard

# Magic bytes for each format. A zlib header followed by plain text, such as x^2, is not matched.
_MAGIC_PATTERNS = {
    "gzip": re.compile(rb"\x1f\x8b\x08"),
    "zlib": re.compile(rb"\x78[\x01\x5e\x9c\xda](?=[\s!-~]{0,16}[^\s!-~])"),
    "bzip2": re.compile(rb"BZh[1-9]1AY&SY"),
    "xz": re.compile(rb"\xfd7zXZ\x00"),
    "zstd": re.compile(rb"\x28\xb5\x2f\xfd"),
}
_MAX_WINDOW_BYTES = 128 << 20
_INPUT_CHUNK_BYTES = 4096
_OUTPUT_CHUNK_BYTES = 1 << 20


class MemoryLimitExceededError(Exception):
    """Raised when a stream requires a larger window than any preset of its format uses."""


class CompressedStream:
    """A candidate compressed stream in format ``name``, beginning at byte offset ``start``."""

    def __init__(self, data: bytes, start: int, name: str):
        self._data = data
        self.start = start
        self._name = name
        self._position = start

    @property
    def span(self) -> tuple[int, int]:
        """The byte range consumed so far."""
        return self.start, max(self._position, self.start + 1)

    def pieces(self) -> Iterator[bytes]:
        """Yield decompressed chunks until the stream ends or is found truncated or corrupt."""
        try:
            yield from filter(
                None, self._zstd() if self._name == "zstd" else self._others()
            )
        except (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError) as error:
            if "memory" in str(error).lower():
                self._position = len(self._data)
                raise MemoryLimitExceededError from error

    def is_genuine(self) -> bool:
        """Return whether the first chunk decompresses, which is very unlikely for random bytes.

        This consumes the stream.
        """
        try:
            return any(self.pieces())
        except MemoryLimitExceededError:
            return True

    def read(self, size: int) -> bytes:
        """Read up to ``size`` compressed bytes, like a file object."""
        chunk = self._data[self._position : self._position + size]
        self._position += len(chunk)
        return chunk

    def _zstd(self) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor(max_window_size=_MAX_WINDOW_BYTES)
        return decompressor.read_to_iter(self, _INPUT_CHUNK_BYTES, _OUTPUT_CHUNK_BYTES)

    def _others(self) -> Iterator[bytes]:
        if self._name == "bzip2":
            decompressor = bz2.BZ2Decompressor()
        elif self._name == "xz":
            decompressor = lzma.LZMADecompressor(memlimit=_MAX_WINDOW_BYTES)
        else:
            decompressor = zlib.decompressobj(
                zlib.MAX_WBITS + 16 * (self._name == "gzip")
            )
        output_chunk = b""
        while not decompressor.eof:
            if len(output_chunk) == _OUTPUT_CHUNK_BYTES:
                # Drain unconsumed input: zlib returns it, while bz2 and lzma buffer it internally.
                input_chunk = getattr(decompressor, "unconsumed_tail", b"")
            elif not (input_chunk := self.read(_INPUT_CHUNK_BYTES)):
                return
            output_chunk = decompressor.decompress(input_chunk, _OUTPUT_CHUNK_BYTES)
            self._position -= len(decompressor.unused_data)
            yield output_chunk


def find_compressed_streams(data: bytes) -> Iterator[CompressedStream]:
    """Yield a candidate stream for each match of gzip, zlib, bzip2, xz or Zstandard magic bytes."""
    for codec, pattern in _MAGIC_PATTERNS.items():
        for match in pattern.finditer(data):
            yield CompressedStream(data, match.start(), codec)
