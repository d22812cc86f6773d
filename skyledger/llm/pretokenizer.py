"""Pre-tokenizes a batch of texts into the words that BPE merges are applied to.

Both supported split patterns determine each boundary from a few neighbouring characters, so splitting is
vectorized over all bytes. The `tokenizers` package is used only for Unicode data, to match its Unicode version.
"""

import re
import unicodedata
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers, pre_tokenizers

from skyledger.llm.arrays import to_string_array, flatten_strings, sizes_to_offsets
from skyledger.llm.stretches import iter_text_chunks
from skyledger.llm.words import classify_characters, append_terminator

# Segment terminator. This byte never occurs in UTF-8.
END = 0xFF

_BREAK, _SPACE, _LETTER, _NUMBER, _OTHER = range(5)

# Suffixes that form a single word with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Configuration of a tokenizer that lowercases, drops whitespace and splits numbers into single digits.
_NORMALIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT_CONFIG = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# Hangul Jamo, the code points that compose into Korean syllables.
_JAMO = range(0x1100, 0x1200)


class Segments(NamedTuple):
    """Texts split into segments at added tokens, then into pieces: words and the dropped separators between them."""

    data: np.ndarray
    # Start offsets in `data` of each segment (`offsets`) and each piece (`cuts`).
    offsets: np.ndarray
    cuts: np.ndarray
    is_word: np.ndarray
    # The id of the added token after each segment, or -1.
    added: np.ndarray
    # Text `i` has the segments from `text_offsets[i]` up to `text_offsets[i + 1]`.
    text_offsets: np.ndarray

    def words(self) -> tuple[pa.Array, np.ndarray]:
        """Return all words and each segment's offset into them."""
        words = to_string_array(self.data, np.append(self.cuts, len(self.data))).filter(
            self.is_word
        )
        return words, np.searchsorted(self.cuts[self.is_word], self.offsets)


class Pretokenizer:
    """Applies the added-token, normalizer and pre-tokenizer steps of a tokenizer file."""

    def __init__(self, settings: dict[str, Any]) -> None:
        pre_tokenizer = settings["pre_tokenizer"] or {}
        normalizer = settings["normalizer"]
        *split_steps, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        self.keeps_spaces = byte_level.get("use_regex", True)
        self._folds = normalizer is not None
        self.added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        unsupported_options = (
            "single_word",
            "lstrip",
            "rstrip",
            "normalized" if self._folds else "",
        )
        if (
            split_steps != ([] if self.keeps_spaces else [_WORD_SPLIT_CONFIG])
            or byte_level.get("type") != "ByteLevel"
            or byte_level["add_prefix_space"]
            or (
                self._folds
                and (
                    self.keeps_spaces
                    or normalizer.get("normalizers") != _NORMALIZER_STEPS
                )
            )
            or any(
                token.get(option)
                for token in settings["added_tokens"]
                for option in unsupported_options
            )
        ):
            raise ValueError(
                "The tokenizer's normalizer, pre-tokenizer or added tokens are not supported"
            )

    def split(
        self, texts: pa.Array, chunk_bytes: int
    ) -> Iterator[tuple[slice, Segments]]:
        """Yield the row slice and segments for each chunk of non-null texts. Added tokens are matched literally."""
        for chunk in iter_text_chunks(
            texts, chunk_bytes, [token.encode() for token in self.added]
        ):
            yield chunk.rows, self._segments(chunk.texts)

    def _segments(self, texts: pa.Array) -> Segments:
        segments, added_ids, text_offsets = self._at_added_tokens(texts)
        data, offsets = append_terminator(
            _normalize_texts(segments) if self._folds else segments, END
        )
        classes = classify_characters(data, _classify_characters)
        is_start = np.ones(len(data), bool)
        np.not_equal(classes[1:], classes[:-1], out=is_start[1:])
        is_start[offsets[:-1]] = True
        if self.keeps_spaces:
            _attach_leading_spaces(data, classes, is_start)
        else:
            is_start |= (classes == _NUMBER) & (data & 0xC0 != 0x80)
        _join_contractions(data, is_start)
        piece_starts = np.flatnonzero(is_start)
        is_word = classes[piece_starts] > (_BREAK if self.keeps_spaces else _SPACE)
        return Segments(data, offsets, piece_starts, is_word, added_ids, text_offsets)

    def _at_added_tokens(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        batch_bytes = flatten_strings(texts)[0].tobytes()
        present_tokens = [
            token for token in self.added if token.encode() in batch_bytes
        ]
        if not present_tokens:
            return texts, np.full(len(texts), -1), np.arange(len(texts) + 1)
        pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(present_tokens, key=len, reverse=True)))})"
        )
        split_texts = [pattern.split(text) for text in texts.to_pylist()]
        segments = pa.array(
            [segment for parts in split_texts for segment in parts[::2]], pa.string()
        )
        added_ids = [
            self.added.get(token, -1)
            for parts in split_texts
            for token in [*parts[1::2], None]
        ]
        return (
            segments,
            np.array(added_ids),
            sizes_to_offsets([len(parts) // 2 + 1 for parts in split_texts]),
        )


def _classify_characters(characters: str) -> np.ndarray:
    classes = np.full(len(characters), _OTHER)
    for char_class, pattern in (
        (_SPACE, r"\s+"),
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
    ):
        for _, (start, end) in pre_tokenizers.Split(
            Regex(pattern), "removed", True
        ).pre_tokenize_str(characters):
            classes[start:end] = char_class
    return classes


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """NFC-normalize and lowercase texts, using Arrow as a fast path for those that need only simple lowercasing."""
    normalize = normalizers.Sequence(
        [normalizers.NFC(), normalizers.Lowercase()]
    ).normalize_str

    def needs_full_normalization(characters: str) -> list[bool]:
        return [
            normalize(character) != arrow_lower
            or unicodedata.category(character)[0] == "M"
            or ord(character) in _JAMO
            for character, arrow_lower in zip(
                characters, pc.utf8_lower(characters).as_py(), strict=True
            )
        ]

    data, offsets = flatten_strings(texts)
    needs_fallback = (
        np.diff(
            np.searchsorted(
                np.flatnonzero(classify_characters(data, needs_full_normalization)),
                offsets,
            )
        )
        > 0
    )
    lowercased = pc.utf8_lower(texts)
    if not needs_fallback.any():
        return lowercased
    return pc.replace_with_mask(
        lowercased,
        needs_fallback,
        pa.array(map(normalize, texts.filter(needs_fallback).to_pylist()), texts.type),
    )


def _attach_leading_spaces(
    data: np.ndarray, classes: np.ndarray, is_start: np.ndarray
) -> None:
    """Split off the last whitespace character before each word, attaching it to the word if it is an ASCII space."""
    last_spaces = np.flatnonzero((classes[:-1] == _SPACE) & (classes[1:] > _SPACE))
    is_start[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation
    is_start[last_spaces] = True


def _join_contractions(data: np.ndarray, is_start: np.ndarray) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_start)
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
