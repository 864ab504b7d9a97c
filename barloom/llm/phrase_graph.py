"""Count the phrases (n-grams) in a corpus using a weighted de Bruijn graph.

Only the highest-order n-grams are extracted from the text. Each is an *edge* from its prefix node
to its suffix node, weighted by frequency. A shorter phrase occurs either as the prefix of a longer
one or at the end of a text segment. Its count is therefore its total outgoing weight plus its
segment-final occurrences, applied recursively down to unigrams.

Most nodes have one incoming and one outgoing edge. These chains are compacted into paths that store
each word once, so the graph is about the size of the text rather than five times larger.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nvl,
    octet_length,
)

from barloom.llm.batches import (
    binary_array,
    binary_buffers,
    split_batches_by_size,
    deal_in_turn,
    sizes_to_offsets,
    run_start_mask,
)
from barloom.llm.columns import sanitize_text
from barloom.plans.scratch import written
from barloom.plans.session import session_settings

UNKNOWN_LANGUAGE = "und"

_PIECE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_ASCII_UPPERCASE = bytes(range(ord("A"), ord("Z") + 1))
_NORMALIZATION_TABLE = bytes.maketrans(
    _ASCII_UPPERCASE + b"\t" + _PIECE_DELIMITERS,
    _ASCII_UPPERCASE.lower() + b" " + b"\n" * len(_PIECE_DELIMITERS),
)

# An edge key concatenates a few hash bits per word, so edges with a common prefix sort together.
_KEY_BITS = 63
_SAMPLES_PER_RANGE = 32
# Range bounds are sent to every task, so cap their size at 8 MiB.
_MAX_RANGES = 1 << 20
_BATCH_BYTES = 4 << 20


def build_phrase_graph(
    docs: DataFrame, longest: int = 5, block_bytes: int = 4 << 20
) -> DataFrame:
    """Build the graph of ``longest``-word phrases in ``text`` for each ``lang``.

    ASCII letters are lowercased. Punctuation and line breaks delimit segments; spaces and tabs
    delimit words. Each row holds a unary ``path`` of words, the ``weight`` of each of its edges,
    and ``ends``, the number of segments ending there. A segment too short to form an edge becomes a
    path that only contributes end counts.

    Edges are aggregated and paths compacted per ``block_bytes`` of text, without a shuffle. An edge
    may therefore appear in several rows, and the union of two graphs is the graph of both corpora.
    """
    if not 2 <= longest <= 9:
        raise ValueError("the longest phrase must have 2 to 9 words")
    lang = nvl(make_valid_utf8("lang"), lit(UNKNOWN_LANGUAGE))
    return docs.select(lang.alias("lang"), sanitize_text().alias("text")).mapInArrow(
        partial(_build_block_graphs, longest, block_bytes),
        "lang string, weight long, ends long, path string",
    )


def count_phrases(
    graph: DataFrame, min_count: int, longest: int = 5, range_edges: int = 1 << 19
) -> DataFrame:
    """Count the phrases that occur at least ``min_count`` times in each language.

    Returns ``lang``, ``phrase``, ``words`` and ``count``. The empty phrase is included and holds
    the total word count. ``longest`` must match the value used to build the graph.

    Edges are shuffled once into ranges of about ``range_edges`` edges, co-locating those with a
    common prefix. A very frequent phrase can span several ranges. Rare phrases are pruned within
    each range, while partial counts at range boundaries are merged afterwards, so counts are exact.
    """
    graph = written(graph.select("lang", "weight", "ends", "path"))
    packed_edges = graph.mapInArrow(
        partial(
            _partition_edges, longest, _sample_range_bounds(graph, longest, range_edges)
        ),
        "range int, lang string, weights array<long>, edges binary",
    )
    partial_counts = (
        deal_in_turn(packed_edges, "range")
        .sortWithinPartitions("range", "lang")
        .mapInArrow(
            partial(_sum_counts_by_range, longest, min_count, 2 * range_edges),
            "lang string, phrase string, words int, count long",
        )
    )
    counts = partial_counts.groupBy("lang", "phrase", "words").agg(
        F.sum("count").alias("count")
    )
    small_batch_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    with session_settings(graph.sparkSession, small_batch_conf):
        return written(counts.filter(col("count") >= min_count))


class _EncodedWords:
    """The words of an array of lines, flattened and dictionary-encoded as 1-based ``ids``."""

    def __init__(self, lines: pa.Array):
        tokens = pc.split_pattern(lines.cast(pa.binary()), " ")
        non_empty = pc.greater(pc.binary_length(tokens.flatten()), 0)
        encoded = tokens.flatten().filter(non_empty).dictionary_encode()
        self.spellings = encoded.dictionary
        self.ids = encoded.indices.to_numpy() + 1
        self.line = tokens.value_parent_indices().filter(non_empty).to_numpy()
        self.bounds = sizes_to_offsets(np.bincount(self.line, minlength=len(lines)))

    def left(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of words from each position to the end of its line."""
        return self.bounds[self.line[positions] + 1] - positions

    def at(self, positions: np.ndarray, sizes: np.ndarray, offset: int) -> np.ndarray:
        """Return the word id at ``offset`` in each phrase, or 0 if the phrase is too short."""
        return np.where(
            offset < sizes, self.ids.take(positions + offset, mode="clip"), 0
        )

    def keys(
        self, positions: np.ndarray, sizes: np.ndarray, longest: int
    ) -> np.ndarray:
        """Compute a sort key for each phrase that depends only on its words."""
        bits = _KEY_BITS // longest
        hashes = [
            xxhash.xxh64_intdigest(word) >> 64 - bits
            for word in self.spellings.to_pylist()
        ]
        hash_by_id = np.array([0, *hashes])
        keys = np.zeros(len(positions), np.int64)
        for offset in range(longest):
            keys = keys << bits | hash_by_id[self.at(positions, sizes, offset)]
        return keys

    def extended(self, phrase_ids: np.ndarray, next_word_ids: np.ndarray) -> np.ndarray:
        """Assign 0-based ids to distinct (phrase, next word) pairs in order of first occurrence."""
        pairs = phrase_ids.astype(np.int64) * (len(self.spellings) + 1) + next_word_ids
        return pa.array(pairs).dictionary_encode().indices.to_numpy()

    def spelt(self, positions: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Decode each phrase to its space-separated words."""
        bounds = sizes_to_offsets(sizes)
        word_indices = np.repeat(positions - bounds[:-1], sizes) + np.arange(bounds[-1])
        return _join_parts(
            self.spellings.take(self.ids[word_indices] - 1), bounds, b" "
        )


def _build_block_graphs(
    longest: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for lang, block in _group_by_language(split_batches_by_size(batches, block_bytes)):
        data, offsets = binary_buffers(block["text"])
        texts = binary_array(data.tobytes().translate(_NORMALIZATION_TABLE), offsets)
        words = _EncodedWords(pc.split_pattern(texts, "\n").flatten())
        if len(words.ids):
            yield _build_language_batch(lang, _compact_unary_paths(words, longest))


def _compact_unary_paths(words: _EncodedWords, longest: int) -> dict:
    """Aggregate a block's edges and merge those that meet at a non-branching node.

    Such edges are adjacent wherever they occur, so each path can be read from its first
    occurrence.
    """
    positions = np.arange(len(words.ids))
    remaining = words.left(positions)
    node_ids = words.ids
    for offset in range(1, longest - 1):
        node_ids = words.extended(node_ids, words.at(positions, remaining, offset))
    positions = positions[(remaining >= longest) | run_start_mask(words.line)]
    remaining = remaining[positions]
    edge_ids = words.extended(
        node_ids[positions], words.at(positions, remaining, longest - 1)
    )
    weights = np.bincount(edge_ids)
    end_counts = np.bincount(edge_ids[remaining <= longest], minlength=len(weights))

    positions = positions[_first_occurrences(edge_ids)]
    node_counts = np.bincount(node_ids)[node_ids[positions]]
    is_start = run_start_mask(
        positions - np.arange(len(positions)), words.line[positions], weights
    )
    first = np.flatnonzero(is_start | (node_counts != weights))
    last = np.append(first[1:], len(positions)) - 1
    sizes = last - first + np.minimum(words.left(positions[last]), longest)
    paths = words.spelt(positions[first], sizes).cast(pa.string())
    return {"weight": weights[first], "ends": end_counts[last], "path": paths}


def _expand_edges(
    paths: pa.RecordBatch, longest: int
) -> tuple[_EncodedWords, np.ndarray, np.ndarray, np.ndarray]:
    """Expand paths into edges and shorter segment-final phrases.

    Returns the encoded words and the position, size and weight of each phrase.
    """
    words = _EncodedWords(paths["path"])
    remaining = words.left(np.arange(len(words.ids)))
    path_weights, end_counts = (
        paths[name].to_numpy()[words.line] for name in ("weight", "ends")
    )
    weights = np.where(remaining >= longest, path_weights, end_counts)
    positions = np.flatnonzero(weights)
    return (
        words,
        positions,
        np.minimum(remaining[positions], longest),
        weights[positions],
    )


def _sample_range_bounds(
    graph: DataFrame, longest: int, range_edges: int
) -> np.ndarray:
    """Sample the paths to find boundary keys that split the edges into roughly equal ranges."""
    [(total_bytes,)] = graph.agg(F.sum(octet_length("path") + 1)).collect()
    # A word plus its space averages about six bytes, and nearly every word starts an edge.
    fraction = _SAMPLES_PER_RANGE / max(
        range_edges, (total_bytes or 0) / 6 / _MAX_RANGES
    )

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in filter(len, batches):
            words, positions, sizes, _ = _expand_edges(paths, longest)
            yield pa.record_batch({"key": words.keys(positions, sizes, longest)})

    sampled = written(
        graph.sample(min(fraction, 1.0), seed=0).mapInArrow(compute_keys, "key long")
    )
    numbered = sampled.orderBy("key").withColumn(
        "number", monotonically_increasing_id()
    )
    bounds = numbered.filter(col("number") % min(_SAMPLES_PER_RANGE, range_edges) == 0)
    return np.unique(bounds.select("key").limit(_MAX_RANGES).toArrow()["key"])


def _partition_edges(
    longest: int, bounds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand paths into edges and pack each range's edges into one newline-delimited row.

    Duplicate edges are pre-aggregated because many paths may end in the same word.
    """
    for lang, paths in _group_by_language(_rebatch(batches, _BATCH_BYTES)):
        words, positions, sizes, weights = _expand_edges(paths, longest)
        keys = words.keys(positions, sizes, longest)
        order = np.argsort(keys)
        sorted_edges = positions[order], sizes[order]
        distinct = run_start_mask(
            *(words.at(*sorted_edges, offset) for offset in range(longest))
        )
        weights = np.add.reduceat(weights[order], np.flatnonzero(distinct))
        order = order[distinct]
        range_ids = bounds.searchsorted(keys[order], "right").astype(np.int32)
        offsets = np.append(np.flatnonzero(run_start_mask(range_ids)), len(range_ids))
        yield pa.record_batch(
            {
                "range": range_ids[offsets[:-1]],
                "lang": pa.repeat(lang, len(offsets) - 1),
                "weights": pa.ListArray.from_arrays(offsets, weights),
                "edges": _join_parts(
                    words.spelt(positions[order], sizes[order]), offsets, b"\n"
                ),
            }
        )


def _sum_counts_by_range(
    longest: int, min_count: int, most_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate counts per range, processing ranges over ``most_edges`` in unpruned chunks."""
    current_key = None
    buffer = []
    n_edges = 0
    threshold = min_count
    for batch in batches:
        group_keys = zip(batch["range"].to_pylist(), batch["lang"].to_pylist())
        for i, (key, size) in enumerate(
            zip(group_keys, batch["weights"].value_lengths().tolist())
        ):
            if buffer and key != current_key:
                yield from _count_prefixes(
                    pa.concat_batches(buffer), longest, threshold
                )
                buffer, n_edges, threshold = [], 0, min_count
            elif buffer and n_edges + size > most_edges:
                yield from _count_prefixes(
                    pa.concat_batches(buffer), longest, threshold := 1
                )
                buffer, n_edges = [], 0
            current_key, n_edges = key, n_edges + size
            buffer.append(batch.slice(i, 1))
    if buffer:
        yield from _count_prefixes(pa.concat_batches(buffer), longest, threshold)


def _count_prefixes(
    batch: pa.RecordBatch, longest: int, least: int
) -> Iterator[pa.RecordBatch]:
    """Count edge prefixes, keeping those that reach ``least`` or may span a range boundary."""
    words = _EncodedWords(pc.split_pattern(batch["edges"], "\n").flatten())
    positions = words.bounds[:-1]
    sizes = np.diff(words.bounds)
    weights = batch["weights"].flatten().to_numpy()
    keys = words.keys(positions, sizes, longest)
    key_bounds = np.array([keys.min(), keys.max()])
    prefix_ids = np.zeros(len(positions), np.int32)
    for length in range(longest + 1):
        first = _first_occurrences(prefix_ids)
        counts = np.zeros(len(first), np.int64)
        np.add.at(counts, prefix_ids, weights)
        suffix_bits = _KEY_BITS // longest * (longest - length)
        keep = (counts >= least) | np.isin(
            keys[first] >> suffix_bits, key_bounds >> suffix_bits
        )
        lengths = np.full(keep.sum(), length, np.int32)
        phrases = words.spelt(positions[first[keep]], lengths).cast(pa.string())
        yield _build_language_batch(
            batch["lang"][0],
            {"phrase": phrases, "words": lengths, "count": counts[keep]},
        )
        # A phrase cannot be more frequent than its prefix, so skip extensions of pruned prefixes.
        mask = keep[prefix_ids] & (sizes > length)
        positions = positions[mask]
        sizes = sizes[mask]
        weights = weights[mask]
        keys = keys[mask]
        prefix_ids = words.extended(prefix_ids[mask], words.ids[positions + length])


def _first_occurrences(ids: np.ndarray) -> np.ndarray:
    """Return the first index of each id, assuming ids were assigned in first-occurrence order."""
    return np.flatnonzero(run_start_mask(np.maximum.accumulate(ids)))


def _join_parts(parts: pa.Array, bounds: np.ndarray, separator: bytes) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(bounds, parts), separator)


def _rebatch(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split or coalesce batches to about ``target_bytes`` each."""
    buffer = []
    for batch in split_batches_by_size(batches, target_bytes):
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in filter(len, batches):
        langs = batch["lang"].dictionary_encode()
        codes = langs.indices.to_numpy()
        grouped = batch.take(np.argsort(codes, kind="stable"))
        for lang, (start, stop) in zip(
            langs.dictionary, pairwise(sizes_to_offsets(np.bincount(codes)))
        ):
            yield lang, grouped.slice(start, stop - start)


def _build_language_batch(lang: pa.Scalar, columns: dict) -> pa.RecordBatch:
    batch = pa.record_batch(columns)
    return batch.add_column(0, "lang", pa.repeat(lang, len(batch)))
