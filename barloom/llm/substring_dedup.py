"""Cross-document substring deduplication with a count-min sketch prefilter.

Documents are partitioned into blocks, and the window fingerprint space into the same number of
shards. That number scales with the corpus, so each block and sketch shard fits in one task, and
nothing is broadcast or collected. Blocks and shards exchange messages in two rounds:

1. Each block sends its count-min sketch in sparse form, at four bytes per window. Each shard sums
   the sketches and responds with one bit per entry, set if the estimated count is at least two.
2. Each block sends the distinct 128-bit fingerprints of those candidates, each with its minimum
   document id. Each shard groups them exactly and responds with a bit, set if a lower id has it.

A count-min sketch never underestimates (Cormode and Muthukrishnan, 2005), so no duplicate is
missed.

With a very large number of shards, a block would have only one or two windows per shard. Messages
are then routed over several hops, as in a butterfly network, with each hop resolving one digit of
the shard id. A relay merges incoming messages, forwards them as a block would, and routes the
responses back.
"""

import re
from collections.abc import Callable
from functools import partial
from itertools import compress
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    nvl,
    octet_length,
    pmod,
    xxhash64,
)

from barloom.llm.batches import (
    binary_array,
    binary_buffers,
    deal_in_turn,
    sizes_to_offsets,
    run_start_mask,
    measure_size_and_skew,
    utf8_values,
)
from barloom.llm.columns import sanitize_text
from barloom.plans.scratch import written

# Odd multipliers that hash an entry to its counter in each row of the sketch.
_SKETCH_HASH_MULTIPLIERS = np.uint64(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93]
)
_ADDRESS_BITS = 31
_ROW_BYTES = 64
_NO_ID = np.iinfo(np.int64).max
_WORD_WITH_WHITESPACE = re.compile(rb"\S+\s*")

_RESPONSE_SCHEMA = "sender int, receiver int, exact boolean, marks binary"


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = 13,
    block_bytes: int = 8 << 20,
    sketch_bits: int = 22,
    fan_out: int = 8192,
) -> DataFrame:
    """Remove every word covered by a word window that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and repeats within a single document do not count. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text`` for every row. Retained words
    keep their trailing whitespace.

    Null text is treated as empty, long texts are not truncated, and empty input produces empty
    output. Rows with the same id are not deduplicated against each other, null ids sort last, and
    extra columns are ignored. ``block_bytes``, ``sketch_bits`` (log2 of each shard's sketch width)
    and ``fan_out`` (the maximum number of messages per block or relay) affect only performance.
    The defaults use one hop for up to 64 GiB of text, and two for up to 512 TiB.
    """
    if window_words < 1 or fan_out < 2:
        raise ValueError("a window needs a word, and a message at least two ways to go")
    hashed_df, total_bytes = _add_partition_hash(docs, block_bytes)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks, strides = _plan_routing(
        max(total_bytes // block_bytes + 1, 4 * parallelism), fan_out
    )
    build_windows = partial(_BlockWindows, window_words, num_blocks, strides[0])
    blocks_df = hashed_df.select(
        pmod("hash", num_blocks).cast("int").alias("block"),
        col("doc_id").cast("long"),
        sanitize_text().alias("text"),
    )
    grouped_blocks = _by("block", blocks_df)

    sketch_responses_df = _exchange_messages(
        partial(
            grouped_blocks.applyInArrow, lambda block: build_windows(block).sketch()
        ),
        lambda stride: f"entries array<{'int' if stride == 1 else 'long'}>",
        _SketchRelay,
        lambda messages: _flag_candidate_duplicates(messages, sketch_bits),
        strides,
    )
    exact_responses_df = _exchange_messages(
        partial(
            grouped_blocks.cogroup(_by("sender", sketch_responses_df)).applyInArrow,
            lambda block, responses: build_windows(block).suspects(responses),
        ),
        lambda _: "high array<long>, low array<long>, holder array<long>",
        partial(_CandidateRelay, num_blocks),
        lambda messages: _flag_exact_duplicates(messages),
        strides,
    )
    return grouped_blocks.cogroup(
        _by("sender", sketch_responses_df.union(exact_responses_df))
    ).applyInArrow(
        lambda block, responses: build_windows(block).cleaned(responses),
        "doc_id long, n_words long, n_removed long, text string",
    )


def _add_partition_hash(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with a ``hash`` column for block assignment, and their total size in bytes.

    If identical rows would overflow a block, the hash is salted with the row position. A retried
    task may see its rows in a different order, so salted rows are materialized before use.
    """
    hashed_df = docs.select("doc_id", "text", xxhash64("doc_id", "text").alias("hash"))
    row_bytes = nvl(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
    total_bytes, hot_key_bytes = measure_size_and_skew(
        hashed_df, col("hash"), row_bytes
    )
    if hot_key_bytes > block_bytes:
        salted_hash = xxhash64("hash", monotonically_increasing_id())
        hashed_df = written(hashed_df.withColumn("hash", salted_hash))
    return hashed_df, total_bytes


def _plan_routing(blocks: int, fan_out: int) -> tuple[int, list[int]]:
    """Return a shard count of at least ``blocks``, and each hop's stride (digit place value)."""
    hops = 1
    while fan_out**hops < blocks:
        hops += 1
    radix = min(ceil(blocks ** (1 / hops)), fan_out)
    return radix**hops, [radix**hop for hop in reversed(range(hops))]


def _exchange_messages(
    send: Callable[[str], DataFrame],
    get_payload_schema: Callable[[int], str],
    build_relay: Callable,
    respond: Callable[[pa.Table], pa.Table],
    strides: list[int],
) -> DataFrame:
    """Route the messages produced by ``send`` to their shards and return the responses."""
    stride, *remaining_strides = strides
    grouped_messages = _by(
        "receiver", send(f"sender int, receiver int, {get_payload_schema(stride)}")
    )
    if not remaining_strides:
        return grouped_messages.applyInArrow(respond, _RESPONSE_SCHEMA)
    forward = partial(
        grouped_messages.applyInArrow,
        lambda messages: build_relay(remaining_strides[0], messages).onward(),
    )
    responses_df = _exchange_messages(
        forward, get_payload_schema, build_relay, respond, remaining_strides
    )
    return grouped_messages.cogroup(_by("sender", responses_df)).applyInArrow(
        lambda messages, responses: build_relay(remaining_strides[0], messages).back(
            responses
        ),
        _RESPONSE_SCHEMA,
    )


def _by(number: str, table: DataFrame) -> GroupedData:
    return deal_in_turn(table, number).groupBy(number)


class _BlockWindows:
    """A block's word windows. Messages list them in fingerprint order, regardless of row order."""

    def __init__(self, size: int, num_shards: int, stride: int, block: pa.Table):
        self.size = size
        self.stride = stride
        self.block = block
        self.number = block["block"][0].as_py()
        self.texts = utf8_values(block["text"])
        hashes = [
            b"".join(map(xxhash.xxh3_128_digest, text.split())) for text in self.texts
        ]
        self.n_words = np.array([len(digests) // 16 for digests in hashes])
        self.word_offsets = sizes_to_offsets(self.n_words)

        window_counts = np.maximum(self.n_words - size + 1, 0)
        skipped_words = self.word_offsets - sizes_to_offsets(window_counts)
        self.starts = np.arange(window_counts.sum()) + np.repeat(
            skipped_words[:-1], window_counts
        )
        self.holders = np.repeat(
            block["doc_id"].fill_null(_NO_ID).to_numpy(), window_counts
        )
        hash_halves = np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 2).T
        self.high, self.low = (
            _hash_windows(half.copy(), size)[self.starts] for half in hash_halves
        )
        self.places = _compute_routing_keys(self.high, num_shards)

    def sketch(self) -> pa.Table:
        """Build per-shard messages of sketch addresses, flagging those seen more than once."""
        routing_keys, counts = np.unique(self.places, return_counts=True)
        return _build_sketch_messages(self.number, self.stride, routing_keys, counts)

    def suspects(self, responses: pa.Table) -> pa.Table:
        """Build per-shard messages of distinct candidate windows and their minimum document ids."""
        candidates, _, group_starts, min_doc_ids = self._suspected(responses)
        high, low = (
            half[candidates[group_starts]].view(np.int64)
            for half in (self.high, self.low)
        )
        routing_keys = self.places[candidates[group_starts]]
        return _build_messages(
            self.number,
            self.stride,
            routing_keys,
            high=high,
            low=low,
            holder=min_doc_ids,
        )

    def cleaned(self, responses: pa.Table) -> pa.Table:
        """Return the block's documents without windows that occur under a lower id in any block."""
        candidates, group_ids, group_starts, min_doc_ids = self._suspected(responses)
        is_remote_duplicate = _read_response_flags(
            responses, self.stride, self.places[candidates[group_starts]], exact=True
        )
        duplicate_starts = self.starts[
            candidates[
                is_remote_duplicate[group_ids]
                | (min_doc_ids[group_ids] < self.holders[candidates])
            ]
        ]
        is_removed = np.zeros(self.word_offsets[-1], bool)
        for offset in range(self.size):
            is_removed[duplicate_starts + offset] = True

        n_removed = np.diff(sizes_to_offsets(is_removed)[self.word_offsets])
        texts = list(self.texts)
        for row in np.flatnonzero(n_removed):
            keep_mask = ~is_removed[self.word_offsets[row] : self.word_offsets[row + 1]]
            texts[row] = b"".join(
                compress(_WORD_WITH_WHITESPACE.findall(texts[row]), keep_mask.tolist())
            )
        columns = {
            "doc_id": self.block["doc_id"],
            "n_words": self.n_words,
            "n_removed": n_removed,
        }
        return pa.table({**columns, "text": pa.array(texts, pa.string())})

    def _suspected(self, responses: pa.Table) -> tuple[np.ndarray, ...]:
        routing_keys, key_indices = np.unique(self.places, return_inverse=True)
        candidates = np.flatnonzero(
            _read_response_flags(responses, self.stride, routing_keys, exact=False)[
                key_indices
            ]
        )
        order, *groups = _group_fingerprints(
            self.high[candidates], self.low[candidates], self.holders[candidates]
        )
        return candidates[order], *groups


class _SketchRelay:
    """An intermediate hop that merges sketches from several blocks for a subset of shards."""

    def __init__(self, stride: int, messages: pa.Table):
        self.stride, self.inbox = stride, messages
        entries = _flatten_to_numpy(messages["entries"])
        self.places, self.place = np.unique(entries >> 1, return_inverse=True)
        self.counts = np.bincount(self.place, (entries & 1) + 1)

    def onward(self) -> pa.Table:
        relay_id = self.inbox["receiver"][0].as_py()
        return _build_sketch_messages(relay_id, self.stride, self.places, self.counts)

    def back(self, responses: pa.Table) -> pa.Table:
        is_candidate = _read_response_flags(
            responses, self.stride, self.places, exact=False
        )
        return _build_responses(self.inbox, is_candidate[self.place], exact=False)


class _CandidateRelay:
    """An intermediate hop that deduplicates several blocks' candidates for a subset of shards."""

    def __init__(self, num_shards: int, stride: int, messages: pa.Table):
        self.stride, self.inbox = stride, messages
        high, low, self.holders = (
            _flatten_to_numpy(messages[name]) for name in ("high", "low", "holder")
        )
        order, group_ids, group_starts, self.least = _group_fingerprints(
            high.view(np.uint64), low, self.holders
        )
        self.group = group_ids[np.argsort(order)]
        self.high = high[order[group_starts]]
        self.low = low[order[group_starts]]
        self.places = _compute_routing_keys(self.high.view(np.uint64), num_shards)

    def onward(self) -> pa.Table:
        columns = {"high": self.high, "low": self.low, "holder": self.least}
        return _build_messages(
            self.inbox["receiver"][0].as_py(), self.stride, self.places, **columns
        )

    def back(self, responses: pa.Table) -> pa.Table:
        is_remote_duplicate = _read_response_flags(
            responses, self.stride, self.places, exact=True
        )
        is_duplicate = is_remote_duplicate[self.group] | (
            self.least[self.group] < self.holders
        )
        return _build_responses(self.inbox, is_duplicate, exact=True)


def _compute_routing_keys(high: np.ndarray, num_shards: int) -> np.ndarray:
    """Return keys with the shard id in the high bits and the sketch address in the low bits.

    Each address maps to one counter in every row of the shard's sketch.
    """
    return high // np.uint64(2**64 // (num_shards << _ADDRESS_BITS) + 1)


def _build_sketch_messages(
    sender: int, stride: int, routing_keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    # On the last hop the receiver is the shard itself, so only the address is sent.
    entries = ((routing_keys << 1) | (counts > 1)).astype(
        np.int32 if stride == 1 else np.int64
    )
    return _build_messages(sender, stride, routing_keys, entries=entries)


def _build_messages(
    sender: int, stride: int, routing_keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Split ``columns`` into one row per next-hop receiver. ``routing_keys`` must be ascending."""
    prefixes, sizes = np.unique(
        (routing_keys >> _ADDRESS_BITS) // stride, return_counts=True
    )
    receivers = (prefixes * stride + sender % stride).astype(np.int32)
    list_columns = {
        k: pa.ListArray.from_arrays(sizes_to_offsets(sizes), v)
        for k, v in columns.items()
    }
    return pa.table(
        {
            "sender": np.full_like(receivers, sender),
            "receiver": receivers,
            **list_columns,
        }
    )


def _hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` word hashes, using a fixed odd weight per position."""
    window_hashes = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for offset in range(size):
        weight = np.uint64(xxhash.xxh64_intdigest(b"", offset) | 1)
        window_hashes += hashes[offset : offset + len(window_hashes)] * weight
    return window_hashes


def _group_fingerprints(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort and group equal fingerprints.

    Returns the sort order, the group ids in that order, and each group's start index and minimum
    document id.
    """
    order = np.lexsort([low, high])
    is_group_start = run_start_mask(high[order], low[order])
    group_starts = np.flatnonzero(is_group_start)
    return (
        order,
        np.cumsum(is_group_start) - 1,
        group_starts,
        np.minimum.reduceat(doc_ids[order], group_starts),
    )


def _flag_candidate_duplicates(sketches: pa.Table, sketch_bits: int) -> pa.Table:
    """Merge the blocks' sketches for one shard and flag entries with an estimated count >= 2."""
    entries = _flatten_to_numpy(sketches["entries"]).view(np.uint32)
    addresses = (entries >> 1).astype(np.uint64)
    counts = (entries & 1) + 1
    is_candidate = np.ones(len(entries), bool)
    for multiplier in _SKETCH_HASH_MULTIPLIERS:
        counter_indices = ((addresses * multiplier) >> (64 - sketch_bits)).view(
            np.int64
        )
        is_candidate &= (np.bincount(counter_indices, counts) >= 2)[counter_indices]
    return _build_responses(sketches, is_candidate, exact=False)


def _flag_exact_duplicates(candidates: pa.Table) -> pa.Table:
    """Flag the candidates in one shard that also occur in another block under a lower id."""
    doc_ids = _flatten_to_numpy(candidates["holder"])
    order, group_ids, _, min_doc_ids = _group_fingerprints(
        _flatten_to_numpy(candidates["high"]),
        _flatten_to_numpy(candidates["low"]),
        doc_ids,
    )
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = min_doc_ids[group_ids] < doc_ids[order]
    return _build_responses(candidates, is_duplicate, exact=True)


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy()


def _build_responses(messages: pa.Table, flags: np.ndarray, exact: bool) -> pa.Table:
    """Build one response per message, with one bit per entry in the original order."""
    sizes = pc.list_value_length(messages.columns[-1]).to_numpy()
    byte_offsets, bit_indices = _bit_layout(sizes)
    padded_flags = np.zeros(8 * byte_offsets[-1], bool)
    padded_flags[bit_indices] = flags
    is_exact = np.full(len(messages), exact)
    packed_flags = binary_array(np.packbits(padded_flags), byte_offsets)
    return pa.table(
        [*messages.columns[:2], is_exact, packed_flags],
        ["sender", "receiver", "exact", "marks"],
    )


def _read_response_flags(
    responses: pa.Table, stride: int, routing_keys: np.ndarray, exact: bool
) -> np.ndarray:
    """Unpack one round's response flags for the entries sent with ``routing_keys``."""
    round_responses = responses.filter(pc.equal(responses["exact"], exact)).sort_by(
        "receiver"
    )
    _, bit_indices = _bit_layout(
        np.unique((routing_keys >> _ADDRESS_BITS) // stride, return_counts=True)[1]
    )
    packed_flags, _ = binary_buffers(round_responses["marks"].combine_chunks())
    return np.unpackbits(packed_flags).view(bool)[bit_indices]


def _bit_layout(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the response byte offsets and each entry's bit index for the given message sizes."""
    byte_offsets = sizes_to_offsets((sizes + 7) // 8)
    entry_offsets = sizes_to_offsets(sizes)
    return byte_offsets, np.arange(entry_offsets[-1]) + np.repeat(
        (8 * byte_offsets - entry_offsets)[:-1], sizes
    )
