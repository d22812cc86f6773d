"""Split a batch of texts into words without allocating a Python object per word."""

import re
import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    GOLDEN_RATIO_64,
    to_string_array,
    sliding_uint64,
    flatten_strings,
    group_sums,
    group_member_indices,
    mix64,
    sizes_to_offsets,
    translate_bytes,
)

SPACE_BYTE = ord(" ")

_ASCII = "".join(map(chr, range(128)))
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def append_terminator(
    texts: pa.Array, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append a terminator byte to each text and return the flattened bytes and offsets."""
    empty, separator = (
        pa.scalar(value, pa.large_binary()) for value in (b"", bytes([terminator]))
    )
    return flatten_strings(
        pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, separator)
    )


def classify_characters(
    data: np.ndarray, classify: Callable[[str], Sequence[int]]
) -> np.ndarray:
    """Return the character class for each UTF-8 byte, or 0 for the byte 0xFF.

    `classify` is called once, with a string of the distinct characters.
    """
    lead_idx = np.flatnonzero((data >= 0xC0) & (data < 0xFF))
    sizes = 2 + (data[lead_idx] >= 0xE0).astype(np.int32) + (data[lead_idx] >= 0xF0)
    code_points = data[lead_idx] & (0x7F >> sizes)
    for offset in (1, 2, 3):
        has_more = sizes > offset
        code_points[has_more] = (
            code_points[has_more] << 6 | data[lead_idx[has_more] + offset] & 0x3F
        )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    char_classes = np.asarray(
        classify(_ASCII + "".join(map(chr, unique_code_points))), np.uint8
    )
    class_lookup = np.zeros(unique_code_points.max(initial=0) + 1, np.uint8)
    class_lookup[unique_code_points] = char_classes[128:]
    byte_classes = translate_bytes(data, char_classes[:128].tobytes() + bytes(128))
    for offset in range(4):
        byte_classes[lead_idx[sizes > offset] + offset] = class_lookup[
            code_points[sizes > offset]
        ]
    return byte_classes


class Words:
    """The words (runs of non-space bytes) in a batch of space-terminated texts."""

    def __init__(self, data: np.ndarray, text_offsets: np.ndarray) -> None:
        self.data = data
        self.text_offsets = text_offsets
        self._edges = np.flatnonzero(np.diff(data != SPACE_BYTE, prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        # Text `i` contains the words in the range `offsets[i]:offsets[i + 1]`.
        self.offsets = np.searchsorted(self._edges, text_offsets) // 2
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_idx, "right") - 1

    def strings(self, word_idx: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the selected words, or of all words by default."""
        indices = np.arange(len(self)) if word_idx is None else word_idx
        return to_string_array(
            self.data, self._edges if len(self) else np.zeros(1, np.int64)
        ).take(2 * indices)

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated with a single space after each, and their offsets."""
        mask = self.data != SPACE_BYTE
        mask[self.ends] = True
        return self.data[mask].tobytes(), sizes_to_offsets(self.ends - self.starts + 1)

    def heads(self, size: int = 8) -> np.ndarray:
        """Pack the first `size` bytes (at most eight) of each word into an integer."""
        return (
            sliding_uint64(self.data)[self.starts]
            & _PREFIX_MASKS[np.minimum(self.ends - self.starts, size)]
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        hashes = mix64(self.heads())
        lengths = self.ends - self.starts
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_idx, block_idx = group_member_indices(n_extra_blocks)
        word_idx = long_words[word_idx]
        offsets = 8 * (block_idx + 1)
        blocks = sliding_uint64(self.data)[self.starts[word_idx] + offsets]
        blocks &= _PREFIX_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        hashes[long_words] += group_sums(
            mix64(mix64(blocks) + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            sizes_to_offsets(n_extra_blocks),
        )
        return hashes


def build_byte_table(pattern: bytes) -> bytes:
    """Build a translation table that lower-cases A-Z, then maps bytes that don't match the regex to a space."""
    lowered = bytes(range(256)).lower()
    return bytes(
        byte if re.fullmatch(pattern, bytes([byte])) else SPACE_BYTE for byte in lowered
    )


def split_words_by_table(texts: pa.Array, table: bytes) -> Words:
    """Split texts into words using a translation table from `build_byte_table`."""
    data, offsets = append_terminator(texts, SPACE_BYTE)
    return Words(translate_bytes(data, table), offsets)


def split_unicode_words(texts: pa.Array, categories: str = "LMN") -> Words:
    """Split texts into lower-cased runs of the given Unicode categories (by default letters, marks and numbers)."""
    data, offsets = append_terminator(pc.utf8_lower(texts), SPACE_BYTE)
    in_word = classify_characters(
        data, lambda chars: [unicodedata.category(c)[0] in categories for c in chars]
    )
    return Words(
        (data - np.uint8(SPACE_BYTE)) * in_word + np.uint8(SPACE_BYTE), offsets
    )
