"""Load a byte-level BPE tokenizer file into arrays and pre-tokenize text for merging."""

import json
import os
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from barloom.llm.batches import binary_array, sizes_to_offsets

NO_MERGE = -1

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# English contraction suffixes. Both layouts keep the apostrophe and suffix as one piece.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The only letter that lowercases to two characters.
_DOTTED_I = "İ"

# The normalizer and pre-tokenizer config expected in a tokenizer file with the word-end layout.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A BPE vocabulary loaded from a ``tokenizers`` file. Unsupported layouts raise ``ValueError``.

    In the *byte* layout, pieces keep their leading space and decoding is lossless. The *word-end*
    layout lowercases text, drops whitespace, and marks the last byte of each piece.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        vocab = config["model"]["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        if not _is_supported(config, bool(self.word_end)):
            raise ValueError(
                f"{path} is no byte-level BPE tokenizer of a supported layout"
            )
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        # The maximum id plus one, so it also serves as a sentinel that never merges.
        self.size = max([*vocab.values(), *self.special_ids.values()]) + 1

        alphabet = _build_byte_alphabet()
        self.byte_ids = np.int32([vocab[char] for char in alphabet])
        self.last_byte_ids = np.int32(
            [vocab[char + self.word_end] for char in alphabet]
        )
        self.spellings = self._spellings(vocab, alphabet)

        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        merges = np.int64(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        ).reshape(-1, 3)
        left, right, self.merged_ids = merges.T
        last_merge_rank = np.full(self.size, NO_MERGE)
        np.maximum.at(last_merge_rank, self.merged_ids, np.arange(len(merges)))
        if (
            np.maximum(last_merge_rank[left], last_merge_rank[right])
            > np.arange(len(merges))
        ).any():
            raise ValueError(
                f"{path} uses a token in a merge before the last merge that makes it"
            )
        keys = np.append(left * (self.size + 1) + right, (self.size + 1) ** 2)
        self._pair_ranks = np.argsort(keys)
        self._pair_keys = keys[self._pair_ranks]

        self._kinds, lower_case = _build_character_tables()
        self._lower_case = lower_case if self.word_end else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or `NO_MERGE` if it has none."""
        keys = left * np.int64(self.size + 1) + right
        indices = self._pair_keys.searchsorted(keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], NO_MERGE
        )

    def pieces(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize ``texts``, returning the bytes of each piece and the piece count per text.

        This is a vectorised form of the tokenizer's split pattern: a piece starts wherever the
        character class changes, with special rules for whitespace, digits and contractions.
        """
        if self.word_end:
            texts = [
                _normalize_nfc(text).replace(_DOTTED_I, _DOTTED_I.lower())
                for text in texts
            ]
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        code_points = _to_code_points("".join(texts))
        if self.word_end:
            code_points = self._lower_case.take(code_points)
        char_classes = self._kinds.take(code_points)
        is_space = char_classes == _SPACE
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_piece_start = is_text_boundary.copy()
        is_piece_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        if self.word_end:
            is_piece_start[:-1] |= char_classes == _NUMBER
        else:
            is_leading_space = is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
            is_piece_start[:-2] |= is_leading_space
            is_piece_start[1:-1] &= ~(is_leading_space & (code_points[:-1] == ord(" ")))
        _mark_contractions(code_points, is_text_boundary, is_piece_start)

        piece_offsets = np.flatnonzero(is_piece_start)
        data = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        pieces = binary_array(data, byte_offsets[piece_offsets])
        piece_offsets = piece_offsets[:-1]
        if self.word_end:
            non_space_mask = ~is_space[piece_offsets]
            pieces = pieces.filter(non_space_mask)
            piece_offsets = piece_offsets[non_space_mask]
        return pieces, np.diff(piece_offsets.searchsorted(text_offsets))

    def _spellings(self, vocab: dict[str, int], alphabet: list[str]) -> pa.Array:
        """Return the bytes for each id up to ``size``, decoding end-of-word suffixes as spaces."""
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        token_bytes = [b""] * (self.size + 1)
        for token, token_id in vocab.items():
            stem = token.removesuffix(self.word_end)
            token_bytes[token_id] = stem.translate(char_to_byte).encode(
                "latin-1"
            ) + b" " * (stem != token)
        for token, token_id in self.special_ids.items():
            token_bytes[token_id] = token.encode()
        return pa.array(token_bytes, pa.binary())


def _is_supported(config: dict, has_word_end: bool) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    normalizer = (
        {"type": "Sequence", "normalizers": _WORD_NORMALIZERS} if has_word_end else None
    )
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if has_word_end else []),
    )
    return (
        model["type"] == "BPE"
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
        and config["normalizer"] == normalizer
        and split_steps == ([_WORD_SPLIT] if has_word_end else [])
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and last_step.get("use_regex", True) != has_word_end
    )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    unused = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != ord(" ") else next(unused))
        for b in range(256)
    ]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _normalize_nfc(text: str) -> str:
    return (
        text
        if unicodedata.is_normalized("NFC", text)
        else normalizers.NFC().normalize_str(text)
    )


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase tables using the Unicode version of ``tokenizers``."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, complement in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        char_classes[
            _to_code_points(
                normalizers.Replace(Regex(complement), "").normalize_str(all_chars)
            )
        ] = char_class
    simple_chars = all_chars.replace(_DOTTED_I, "")
    lower_case = np.arange(0x110000, dtype="<u4")
    lower_case[_to_code_points(simple_chars)] = _to_code_points(
        normalizers.Lowercase().normalize_str(simple_chars)
    )
    return char_classes, lower_case


def _mark_contractions(
    code_points: np.ndarray, is_text_boundary: np.ndarray, is_piece_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_piece_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_text_boundary[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_piece_start[positions + 1] = False
        is_piece_start[positions + 1 + len(suffix)] = True
