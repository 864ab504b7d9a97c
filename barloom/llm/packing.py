"""Packing documents, in their order, into training sequences that end at natural boundaries.

The corpus is cut into runs of consecutive ids, and the text is shuffled once, by run. Within a run
a dynamic program picks the cuts with the least padding and truncation penalties in total.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    get,
    lit,
    nvl,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barloom.llm.batches import (
    binary_array,
    split_batches_by_size,
    deal_in_turn,
    sizes_to_offsets,
    measure_size_and_skew,
)
from barloom.llm.bpe import ID_TYPE, token_ids
from barloom.llm.columns import long_array, sanitize_text
from barloom.llm.sharding import assign_row_numbers
from barloom.llm.vocabulary import Vocabulary
from barloom.plans.scratch import written

# A larger corpus gets longer runs, so that their bounds never take more than 512 KiB.
_MAX_RUNS = 1 << 16
_SAMPLES_PER_RUN = 16
_ROW_BYTES = 16
# Text is tokenised in parts of this size, within which each distinct word is merged only once.
_TOKENISE_BYTES = 20 << 20
_CONCAT_BATCH_TOKENS = 1 << 20
_SENTENCE_END = r"""([.!?]["')\]]* ?|\n)$"""

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """The length of a sequence, and what a cut inside a document costs, in tokens of padding."""

    length: int = 2048
    sentence_cut_penalty: int = 16
    word_cut_penalty: int = 64

    def __post_init__(self) -> None:
        if self.length < 1 or min(self.sentence_cut_penalty, self.word_cut_penalty) < 0:
            raise ValueError(
                "a sequence needs a token, and a penalty cannot be negative"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    layout: PackingConfig = PackingConfig(),
    run_bytes: int = 4 << 20,
    stretch_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenise every text, close it with ``end_id``, and cut the whole into sequences.

    Returns a row for each piece of a document in a sequence: ``doc_id``, its ``start`` in the
    document, ``length``, ``doc_tokens``, ``sequence_id``, its ``offset`` there, and its ``ids``.
    Sequence ids rise with ``doc_id``, with gaps between runs, and do not depend on partitioning.
    A task plans ``stretch_tokens`` at a time, and carries the open sequence into the next stretch.

    Cuts fall at the end of a document or a sentence, or, at a higher penalty, at regular places in
    a long sentence; so a text of any length fits and no token is dropped. A null or empty text is
    ``end_id`` alone. Null ids come first, equal ids in the order of a hash of their text. Repeated
    rows are each packed, and many rows of one id are shared among tasks like any others. Further
    columns are ignored, and an empty table gives no pieces.
    """
    runs = _assign_runs(docs, run_bytes).select(
        "run", col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    ordered = deal_in_turn(runs, "run").sortWithinPartitions(
        "run", "doc_id", xxhash64("text")
    )
    return ordered.mapInArrow(
        partial(_pack_runs, Vocabulary(tokenizer_path), end_id, layout, stretch_tokens),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Join the pieces of `pack` into ``sequence_id``, ``n_tokens`` and padded ``ids``."""
    parts = sort_array(collect_list(struct("offset", "ids")))["ids"]
    joined = aggregate(parts, lit(b""), lambda head, part: concat(head, part))
    padding = lit(np.array(padding_id, ID_TYPE).tobytes())
    padded = rpad(joined, length * ID_TYPE.itemsize, padding)
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("ids")
    )


def packed_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    layout: PackingConfig = PackingConfig(),
    padding_id: int = 0,
) -> DataFrame:
    """The `sequences` of `pack`, joined in the task that cut them, so that no id is shuffled."""
    pieces = pack_documents(docs, tokenizer_path, end_id, layout).select(
        "sequence_id", "ids"
    )
    return pieces.mapInArrow(
        partial(_concat_and_pad, layout.length, padding_id),
        "sequence_id long, n_tokens long, ids binary",
    )


def find_min_cost_cuts(
    places: Sequence[int], penalties: Sequence[int], length: int, open_end: bool = False
) -> list[int]:
    """The cuts, from 0 to the last of the ascending ``places``, of least padding and penalties.

    Cutting at ``b`` after ``a`` costs ``length - (b - a)`` and the penalty of ``b``. So the best
    ``a`` is the one within reach with the least ``cost + a``, whatever ``b`` is. A queue that rises
    in that sum has it at its front, which makes the search linear. Ties go to the later ``a``.

    With ``open_end`` more tokens follow, so the last cut is the cheapest within reach of the end.
    """
    queue = deque([(0, 0, None)])
    for place, penalty in zip(places, penalties):
        while queue[0][1] < place - length:
            queue.popleft()
        best = queue[0]
        total = best[0] + length + penalty
        while queue[-1][0] >= total:
            queue.pop()
        queue.append((total, place, best))

    cuts, cut = [], (
        min(queue, key=lambda cut: cut[0] - cut[1]) if open_end else queue[-1]
    )
    while cut:
        _, place, cut = cut
        cuts.append(place)
    return cuts[::-1]


def _assign_runs(docs: DataFrame, run_bytes: int) -> DataFrame:
    """The rows with a ``run``, a number that rises with their place in the order of packing.

    The id serves as that place, unless the rows of one id would overfill a run. All rows are then
    numbered, at the cost of one more shuffle, so that a run may end between any two of them.
    """
    size = (nvl(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES).alias("size")
    placed = docs.selectExpr("doc_id", "text", "doc_id AS place")
    sizes = written(placed.select("place", size))
    total, flood = measure_size_and_skew(sizes, col("place"), col("size"))
    run_bytes = max(run_bytes, total // _MAX_RUNS)
    if flood > run_bytes:
        tied = docs.select("doc_id", "text", xxhash64(sanitize_text()).alias("tie"))
        numbered, _ = assign_row_numbers(tied, ["doc_id", "tie"])
        placed = numbered.selectExpr("row.doc_id", "row.text", "number AS place")
        sizes = placed.select("place", size)
    return placed.withColumn("run", _run_number(sizes, run_bytes))


def _run_number(sizes: DataFrame, run_bytes: int) -> Column:
    """A number that rises with ``place`` about once in ``run_bytes`` of ``size``.

    The bounds come from a sample by hash, weighted by size, so they are the same on every cluster.
    """
    spacing = run_bytes // _SAMPLES_PER_RUN + 1
    sampled = sizes.filter(pmod(xxhash64("place"), spacing) < col("size"))
    places = np.unique(sampled.select("place").dropna().toArrow()["place"])
    firsts = places[_SAMPLES_PER_RUN::_SAMPLES_PER_RUN]

    def halve(passed: Column, step: Column) -> Column:
        first = get(long_array(firsts), (passed + step - 1).cast("int"))
        return when(first <= col("place"), passed + step).otherwise(passed)

    steps = long_array(1 << bit for bit in reversed(range(len(firsts).bit_length())))
    return aggregate(steps, lit(0).cast("long"), halve).cast("int")


class _PendingDocument(NamedTuple):
    """The ``ids`` of a document that no sequence has yet, and the number ``placed`` before them."""

    run: int
    doc_id: int | None
    ids: np.ndarray
    placed: int = 0


def _pack_runs(
    vocabulary: Vocabulary,
    end_id: int,
    layout: PackingConfig,
    stretch_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    closes = np.asarray(pc.match_substring_regex(vocabulary.spellings, _SENTENCE_END))
    for run, docs in groupby(
        _tokenise_documents(vocabulary, end_id, batches), attrgetter("run")
    ):
        stretch, added, next_id = [], 0, run << 32
        for doc in docs:
            if added >= stretch_tokens:
                pieces, stretch, next_id = _plan_sequences(
                    stretch, closes, layout, next_id, open_end=True
                )
                added = 0
                yield pieces
            stretch.append(doc)
            added += len(doc.ids)
        yield _plan_sequences(stretch, closes, layout, next_id, open_end=False)[0]


def _tokenise_documents(
    vocabulary: Vocabulary, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_PendingDocument]:
    for batch in split_batches_by_size(batches, _TOKENISE_BYTES):
        ids = token_ids(batch["text"], vocabulary, end_id)
        yield from map(
            _PendingDocument, batch["run"].to_pylist(), batch["doc_id"].to_pylist(), ids
        )


def _plan_sequences(
    docs: list[_PendingDocument],
    closes: np.ndarray,
    layout: PackingConfig,
    first_id: int,
    open_end: bool,
) -> tuple[pa.RecordBatch, list[_PendingDocument], int]:
    """The pieces up to the last cut, what is left behind it, and the id of the next sequence."""
    _, doc_ids, tokens, placed = zip(*docs)
    ids = np.concatenate(tokens)
    doc_bounds = sizes_to_offsets([len(each) for each in tokens])
    sentence_ends = np.flatnonzero(closes.take(ids, mode="clip")) + 1
    places, penalties = _find_candidate_cuts(doc_bounds, sentence_ends, layout)
    cuts = np.array(find_min_cost_cuts(places, penalties, layout.length, open_end))
    bounds = np.union1d(cuts, doc_bounds[doc_bounds < cuts[-1]])
    starts = bounds[:-1]
    doc, sequence = (
        each.searchsorted(starts, "right") - 1 for each in (doc_bounds, cuts)
    )
    pieces = pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc),
            "start": starts - (doc_bounds[:-1] - placed)[doc],
            "length": np.diff(bounds),
            "doc_tokens": (np.diff(doc_bounds) + placed)[doc],
            "sequence_id": first_id + sequence,
            "offset": starts - cuts[sequence],
            "ids": binary_array(ids, bounds * ID_TYPE.itemsize),
        }
    )
    left = [
        each._replace(ids=each.ids[taken:], placed=each.placed + taken)
        for each, taken in zip(docs, np.maximum(cuts[-1] - doc_bounds, 0).tolist())
        if taken < len(each.ids)
    ]
    return pieces, left, first_id + len(cuts) - 1


def _concat_and_pad(
    length: int, padding_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Padded sequences, from pieces that come in order. A sequence may straddle batches."""
    pieces = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    whole = (
        (number, np.frombuffer(b"".join(ids for _, ids in own), ID_TYPE))
        for number, own in groupby(pieces, itemgetter(0))
    )
    while some := list(islice(whole, max(_CONCAT_BATCH_TOKENS // length, 1))):
        numbers, tokens = zip(*some)
        sizes = np.array([len(each) for each in tokens])
        padded = np.full((len(some), length), padding_id, ID_TYPE)
        padded[np.arange(length) < sizes[:, None]] = np.concatenate(tokens)
        ids = binary_array(padded.ravel(), np.arange(len(some) + 1) * padded[0].nbytes)
        yield pa.record_batch(
            {"sequence_id": np.array(numbers), "n_tokens": sizes, "ids": ids}
        )


def _find_candidate_cuts(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, layout: PackingConfig
) -> tuple[list[int], list[int]]:
    """Where a cut may fall, never more than a sequence apart, and the penalty of each place."""
    penalties = np.full(doc_bounds[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = layout.sentence_cut_penalty
    # A document's end id stays with its last sentence.
    penalties[doc_bounds[1:] - 1] = -1
    penalties[doc_bounds] = 0

    natural = np.flatnonzero(penalties >= 0)
    stride = max(layout.length // 64, 1)
    regular = np.arange(stride, doc_bounds[-1], stride)
    sentence_length = np.diff(natural)[natural.searchsorted(regular) - 1]
    regular = regular[sentence_length > min(2 * stride, layout.length)]
    penalties[regular[penalties[regular] < 0]] = layout.word_cut_penalty
    places = np.flatnonzero(penalties >= 0)[1:]
    return places.tolist(), penalties[places].tolist()
