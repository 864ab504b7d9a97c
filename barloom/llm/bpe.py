"""Vectorised byte-pair encoding (BPE) using an inverted index of pair positions.

Instead of merging word by word, each task concatenates the distinct pieces (pre-tokens) of its
texts and indexes the positions of every mergeable pair by merge rank. It then processes the indexed
ranks in ascending order, merging all occurrences of a pair at once and indexing the new pairs.

Token IDs are stored in a binary column as little-endian uint32, the format that trainers read.
"""

import re
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.llm.batches import (
    binary_array,
    binary_buffers,
    balanced_slices,
    map_column,
    sizes_to_offsets,
)
from barloom.llm.columns import sanitize_text
from barloom.llm.vocabulary import NO_MERGE, Vocabulary

ID_TYPE = np.dtype("<u4")
_CHUNK_CHARS = 1 << 18
_NO_ID = -1


class _Segments(NamedTuple):
    """Layout of the plain-text segments between special tokens.

    Each segment has a piece count and an optional trailing token ID in ``closers``. ``text_ends``
    holds the index of each text's last segment.
    """

    piece_counts: np.ndarray
    closers: np.ndarray
    text_ends: list[int]


def encode(
    docs: DataFrame, tokenizer_path: str, index_bytes: int = 6 << 20
) -> DataFrame:
    """Replace ``text`` with its token ``ids``, matching the output of the tokenizers library.

    No special tokens are added, but any that appear in a text are mapped to their IDs. There is no
    truncation or padding, even for very long texts, and null or empty text produces no IDs. Rows
    are encoded independently, so duplicates are kept. Empty input produces empty output. Other
    columns pass through, except an existing ``ids`` column.

    A partition with more than ``index_bytes`` of text is indexed in batches to bound task memory.
    """
    vocabulary = Vocabulary(tokenizer_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [ids.tobytes() for ids in token_ids(texts, vocabulary)], pa.binary()
            )
        ]

    sanitized_docs = docs.withColumn("text", sanitize_text())
    return map_column(sanitized_docs, "text", encode_batch, "ids binary", index_bytes)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, including special tokens.

    Null ``ids`` decode to an empty string, unknown IDs are skipped, and invalid UTF-8 is replaced
    with U+FFFD. Other columns pass through, except an existing ``text`` column. Empty input
    produces empty output.
    """
    token_bytes = Vocabulary(tokenizer_path).spellings

    def decode_batch(packed_ids: pa.Array) -> list[pa.Array]:
        data, offsets = binary_buffers(packed_ids.fill_null(b""))
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("ids must be whole 32-bit integers")
        ids = np.minimum(data.view(ID_TYPE), len(token_bytes) - 1)
        text_bytes, token_offsets = binary_buffers(token_bytes.take(ids))
        texts = binary_array(
            text_bytes, token_offsets[offsets // ID_TYPE.itemsize]
        ).to_pylist()
        return [
            pa.array([text.decode(errors="replace") for text in texts], pa.string())
        ]

    return map_column(encoded, "ids", decode_batch, "text string")


def token_ids(
    texts: pa.Array, vocabulary: Vocabulary, eos_id: int = _NO_ID
) -> Iterator[np.ndarray]:
    """Yield the token IDs of each text, with ``eos_id`` appended if given.

    Only the merge step needs all texts at once, and it uses only their distinct pieces.
    Pre-tokenisation and output assembly run one small slice at a time.
    """
    slices = balanced_slices(pc.binary_length(texts).to_numpy(), _CHUNK_CHARS)
    pieces, layouts = zip(
        *(
            _pretokenise(texts[lo:hi].to_pylist(), vocabulary, eos_id)
            for lo, hi in slices
        )
    )
    chunk_offsets = sizes_to_offsets([len(chunk) for chunk in pieces])
    pieces = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
    # Arrow's pool would otherwise retain freed memory, making it unavailable to NumPy.
    pa.default_memory_pool().release_unused()
    piece_ids = _encode_pieces(pieces.dictionary, vocabulary)

    for (start, stop), (piece_counts, trailing_ids, text_ends) in zip(
        pairwise(chunk_offsets), layouts
    ):
        data, offsets = binary_buffers(piece_ids.take(pieces.indices[start:stop]))
        segment_ends = offsets[np.cumsum(piece_counts)] // ID_TYPE.itemsize
        has_trailing_id = trailing_ids != _NO_ID
        ids = np.insert(
            data.view(ID_TYPE),
            segment_ends[has_trailing_id],
            trailing_ids[has_trailing_id],
        )
        yield from np.split(
            ids, (segment_ends + np.cumsum(has_trailing_id))[text_ends[:-1]]
        )


def merge_pairs(symbols: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply BPE merges and return the resulting token IDs.

    ``symbols`` must start and end with the separator ``vocabulary.size`` and is modified in place.
    """
    next_pos = np.arange(1, len(symbols) + 1, dtype=np.int32)
    prev_pos = next_pos - 2
    pair_ranks = np.full(len(symbols), NO_MERGE, np.int32)
    positions_by_rank: dict[int, list[np.ndarray]] = {}
    rank_heap: list[int] = []

    def index_pairs(positions: np.ndarray) -> None:
        pair_ranks[positions] = ranks = vocabulary.ranks(
            symbols[positions], symbols[next_pos[positions]]
        )
        entries = np.sort(((ranks << 32) | positions)[ranks != NO_MERGE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        boundaries = (np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()
        for start, stop in pairwise(
            [0, *boundaries, len(positions)] if len(positions) else []
        ):
            if (rank := int(ranks[start])) not in positions_by_rank:
                heappush(rank_heap, rank)
            positions_by_rank.setdefault(rank, []).append(positions[start:stop])

    for start in range(0, len(symbols) - 1, _CHUNK_CHARS):
        index_pairs(np.arange(start, min(start + _CHUNK_CHARS, len(symbols) - 1)))
    while rank_heap:
        rank = heappop(rank_heap)
        positions = np.sort(np.concatenate(positions_by_rank.pop(rank))).astype(np.intp)
        # Filter out stale positions left in the index by earlier merges.
        positions = _select_non_overlapping(
            positions[pair_ranks[positions] == rank], next_pos
        )
        if len(positions):
            removed = next_pos[positions]
            symbols[positions] = vocabulary.merged_ids[rank]
            symbols[removed], pair_ranks[removed] = _NO_ID, NO_MERGE
            next_pos[positions] = successors = next_pos[removed]
            prev_pos[successors] = positions
            predecessors = prev_pos[positions]
            index_pairs(
                np.concatenate(
                    [positions, predecessors[pair_ranks[predecessors] != rank]]
                )
            )
    return symbols[symbols != _NO_ID]


def _select_non_overlapping(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in ``aaaa``, by keeping every other one from the left."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_start) % 2 == 0]


def _pretokenise(
    texts: list[str], vocabulary: Vocabulary, eos_id: int
) -> tuple[pa.Array, _Segments]:
    special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
    )
    segments, trailing_ids, text_ends = [], [], []
    for text in texts:
        parts = special_pattern.split(text)
        segments += parts[::2]
        trailing_ids += [*map(vocabulary.special_ids.get, parts[1::2]), eos_id]
        text_ends.append(len(segments) - 1)
    pieces, piece_counts = vocabulary.pieces(segments)
    return pieces, _Segments(piece_counts, np.array(trailing_ids), text_ends)


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    data, offsets = binary_buffers(pieces)
    symbols = vocabulary.byte_ids[data]
    symbols[offsets[1:] - 1] = vocabulary.last_byte_ids[data[offsets[1:] - 1]]
    merged = merge_pairs(np.insert(symbols, offsets, vocabulary.size), vocabulary)
    is_separator = merged == vocabulary.size
    piece_offsets = np.flatnonzero(is_separator) - np.arange(len(offsets))
    return binary_array(
        merged[~is_separator].astype(ID_TYPE), piece_offsets * ID_TYPE.itemsize
    )
