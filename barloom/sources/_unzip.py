"""Executor-side zip reading: decompress archive members into line-aligned blocks."""

import io
import lzma
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO, TextIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

BLOCK_FIELDS = pa.schema(
    [
        ("member", pa.string()),
        ("bytes", pa.int64()),
        ("width", pa.int32()),
        ("first_line_no", pa.int64()),
        ("text", pa.string()),
        ("error", pa.string()),
    ]
)

DEFAULT_WIDTH = 6

# Zip magic bytes: a local file header, or the end-of-central-directory record if the zip is empty.
_ZIP_SIGNATURES = (b"PK\x03\x04", b"PK\x05\x06")
_BLOCKS_PER_BATCH = 64
PAYLOAD_WITH_TICKER = re.compile(r"(?!\.?_)[^/_]*_[^/]*\.txt")
_LINE_END = re.compile(rb"[\r\n]")
_UNDECODABLE_BYTE = re.compile("[\udc80-\udcff]")
CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local or remote path to a file system and a path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def _open_path(path: str) -> BinaryIO:
    """Open a local or remote file for random access."""
    file_system, fs_path = locate(path)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    return open(fs_path, "rb") if is_local else file_system.open_input_file(fs_path)


def land_batches(
    batches: Iterator[pa.RecordBatch], folder: str, from_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Offload each ``content`` of at least ``from_bytes`` bytes to a file and add its ``path``.

    Each task attempt writes to unique files and emits a path only after the file is complete.
    """
    for batch in batches:
        is_large = pc.greater_equal(batch["size"], from_bytes).fill_null(False)
        content = batch["content"]
        paths = [None] * len(batch)
        for index in pc.indices_nonzero(is_large).to_pylist():
            paths[index] = f"{folder}/{uuid.uuid4().hex}"
            file_system, fs_path = locate(paths[index])
            file_system.create_dir(fs_path.rpartition("/")[0])
            with file_system.open_output_stream(fs_path, compression=None) as file:
                file.write(content[index].as_buffer())
        if any(paths):
            content = pc.if_else(is_large, None, content)
        output_batch = batch.set_column(
            batch.schema.get_field_index("content"), "content", content
        )
        yield output_batch.append_column("path", pa.array(paths, pa.string()))


def unzip_batches(
    batches: Iterator[pa.RecordBatch],
    keep: list[str],
    block_chars: int,
    with_text: bool,
    or_bare: bool,
    plain_lines: Mapping[int, str] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Expand rows that contain a zip, or reference a byte range of one, into ``BLOCK_FIELDS`` rows."""
    for batch in batches:
        row_indices, blocks = [], []
        for index in range(batch.num_rows):
            [archive] = batch.slice(index, 1).to_pylist()
            for block in _iter_archive_blocks(archive, block_chars, or_bare):
                if with_text or block["first_line_no"] == 1:
                    row_indices.append(index)
                    blocks.append(block if with_text else {**block, "text": ""})
                if len(blocks) == _BLOCKS_PER_BATCH:
                    yield _append_block_columns(
                        batch.select(keep).take(row_indices), blocks, plain_lines
                    )
                    row_indices, blocks = [], []
        if blocks:
            yield _append_block_columns(
                batch.select(keep).take(row_indices), blocks, plain_lines
            )


def _append_block_columns(
    kept: pa.RecordBatch, blocks: list[dict], plain_lines: Mapping[int, str] | None
) -> pa.RecordBatch:
    block_batch = pa.RecordBatch.from_pylist(blocks, BLOCK_FIELDS)
    if plain_lines:
        block_batch = block_batch.append_column(
            "plain", _match_plain_blocks(block_batch, plain_lines)
        )
    return pa.record_batch(
        kept.columns + block_batch.columns, kept.schema.names + block_batch.schema.names
    )


def _match_plain_blocks(
    blocks: pa.RecordBatch, plain_lines: Mapping[int, str]
) -> pa.Array:
    """Flag blocks in which every line is empty or matches the pattern for the block's width."""
    is_plain = pa.repeat(False, len(blocks))
    for width, pattern in plain_lines.items():
        matched = pc.match_substring_regex(
            blocks["text"], rf"\A(?:(?:{pattern})?\n)*(?:{pattern})?\z"
        )
        is_plain = pc.if_else(pc.equal(blocks["width"], width), matched, is_plain)
    return is_plain.fill_null(False)


def _iter_archive_blocks(
    archive: dict, block_chars: int, or_bare: bool
) -> Iterator[dict]:
    in_memory = archive.get("path") is None
    # Disk and network errors do not imply corruption. Let them propagate so the task is retried.
    corruption_errors = (
        (*CORRUPTION_ERRORS, OSError) if in_memory else CORRUPTION_ERRORS
    )
    with (
        io.BytesIO(archive["content"]) if in_memory else _open_path(archive["path"])
    ) as file:
        if or_bare and file.read(4) not in _ZIP_SIGNATURES:
            start = archive["split"] * archive["split_bytes"]
            yield from _iter_bare_file_blocks(
                file, start, start + archive["split_bytes"], block_chars
            )
            return
        try:
            zip_file = zipfile.ZipFile(file)
            if any(info.header_offset < 0 for info in zip_file.infolist()):
                raise zipfile.BadZipFile("its start is missing")
            width = _detect_payload_width(zip_file)
            for info in zip_file.infolist():
                if _get_split_index(info, archive) == archive["split"]:
                    member = {
                        "member": info.filename,
                        "bytes": info.file_size,
                        "width": width,
                    }
                    for block in iter_line_blocks(zip_file.open(info), block_chars):
                        yield member | block
        except corruption_errors as error:
            yield {
                "first_line_no": 1,
                "text": "",
                "error": f"{type(error).__name__}: {error}",
            }


def _get_split_index(info: zipfile.ZipInfo, archive: dict) -> int:
    return info.header_offset // archive["split_bytes"] % archive["splits"]


def _open_text(content: BinaryIO) -> TextIO:
    """Open a binary stream as UTF-8 text, normalising CRLF and CR line endings to LF."""
    return io.TextIOWrapper(content, encoding="utf-8", errors="surrogateescape")


def iter_line_blocks(content: BinaryIO, block_chars: int) -> Iterator[dict]:
    """Yield a member's text in line-aligned blocks. An empty member yields one empty block."""
    line_no = 1
    with _open_text(content) as stream:
        blocks = iter(lambda: stream.read(block_chars) + stream.readline(), "")
        for text in chain([next(blocks, "")], blocks):
            yield {"first_line_no": line_no, "text": _replace_undecodable_bytes(text)}
            line_no += text.count("\n")


def _iter_bare_file_blocks(
    file: BinaryIO, start: int, stop: int, block_bytes: int
) -> Iterator[dict]:
    """Yield blocks of the lines that start within a byte range, preserving line endings.

    ``first_line_no`` holds the block's 1-based byte offset.
    """
    stop = min(stop, file.seek(0, io.SEEK_END))
    position = _find_line_end(file, start - 1) if start else 0
    while position < stop:
        end = _find_line_end(file, min(position + block_bytes, stop) - 1)
        file.seek(position)
        encoding = "utf-8" if position else "utf-8-sig"
        text = file.read(end - position).decode(encoding, "surrogateescape")
        yield {"first_line_no": position + 1, "text": _replace_undecodable_bytes(text)}
        position = end


def _find_line_end(file: BinaryIO, position: int) -> int:
    """Return the offset just past the first CR or LF at or after ``position``, or EOF if none."""
    file.seek(position)
    while chunk := file.read(4096):
        if match := _LINE_END.search(chunk):
            return position + match.end()
        position += len(chunk)
    return position


def _replace_undecodable_bytes(text: str) -> str:
    return text if text.isascii() else _UNDECODABLE_BYTE.sub("\ufffd", text)


def _detect_payload_width(zip_file: zipfile.ZipFile) -> int:
    for name in sorted(filter(PAYLOAD_WITH_TICKER.fullmatch, zip_file.namelist())):
        with _open_text(zip_file.open(name)) as stream:
            for line in stream:
                if line.strip(" \t\n"):
                    return line.count(",") + 1
    return DEFAULT_WIDTH
