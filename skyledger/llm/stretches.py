"""Splits very long texts into chunks, so that working memory scales with the chunk size rather than the text size."""

import re
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import to_string_array, flatten_strings
from skyledger.llm.batches import CHUNK_BYTES, iter_chunks
from skyledger.llm.words import Words, split_words_by_table

_WORD_END = re.compile(rb"\S(?=\s)")


class TextChunk(NamedTuple):
    """The `texts` for a slice of `rows`. The first may start in an earlier chunk; if `is_cut`, the last continues in the next."""

    rows: slice
    texts: pa.Array
    is_cut: bool


def _find_next_split(
    data: np.ndarray, min_offset: int, protected_tokens: Collection[bytes]
) -> int | None:
    """Return the first offset after `min_offset` that starts a whitespace run outside any protected token, or None."""
    for match in _WORD_END.finditer(memoryview(data), min_offset):
        offset = match.end()
        follows_space = (
            data[max(offset - 4, 0) : offset]
            .tobytes()
            .decode(errors="replace")[-1]
            .isspace()
        )
        splits_token = any(
            token
            in data[max(offset - len(token) + 1, 0) : offset + len(token) - 1].tobytes()
            for token in protected_tokens
        )
        if not follows_space and not splits_token:
            return offset
    return None


def iter_text_chunks(
    texts: pa.Array,
    chunk_bytes: int = CHUNK_BYTES,
    protected_tokens: Collection[bytes] = (),
) -> Iterator[TextChunk]:
    """Yield all bytes of non-null texts in order, as zero-copy chunks of about `chunk_bytes`.

    Only texts longer than that are split, and only where ASCII whitespace follows a word. Words and whitespace
    runs therefore stay intact, as does a text with no such split point.
    """
    rows = slice(0, 0)
    for batch in iter_chunks(texts, chunk_bytes):
        data, offsets = flatten_strings(batch)
        rows = slice(rows.stop, rows.stop + len(batch))
        while (
            split_offset := _find_next_split(
                data, offsets[-2] + chunk_bytes, protected_tokens
            )
        ) is not None:
            yield TextChunk(
                rows,
                to_string_array(data, np.append(offsets[:-1], split_offset)).view(
                    pa.large_string()
                ),
                True,
            )
            rows = slice(rows.stop - 1, rows.stop)
            offsets = np.array([split_offset, len(data)])
        yield TextChunk(
            rows, to_string_array(data, offsets).view(pa.large_string()), False
        )


class WordChunk(NamedTuple):
    """The `words` for a slice of `rows`, with each row's word and character offsets and whether its text is complete."""

    rows: slice
    words: Words
    words_before: np.ndarray
    characters_before: np.ndarray
    is_whole: np.ndarray


def iter_word_chunks(
    texts: pa.Array, byte_table: bytes, ngram_size: int, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[WordChunk]:
    """Split text chunks into words using a `build_byte_table` table. Chunks overlap so each n-gram is in exactly one."""
    overlap_bytes = np.zeros(0, np.uint8)
    resume_offsets = (0, 0)
    for rows, chunk_texts, is_cut in iter_text_chunks(texts, chunk_bytes):
        words = split_words_by_table(chunk_texts, byte_table)
        if len(overlap_bytes):
            words = Words(
                np.append(overlap_bytes, words.data),
                np.append(0, words.text_offsets[1:] + len(overlap_bytes)),
            )
        start_offsets = np.zeros((2, len(chunk_texts)), np.int64)
        start_offsets[:, 0] = resume_offsets
        is_whole = start_offsets[0] == 0
        is_whole[-1] &= not is_cut
        yield WordChunk(rows, words, *start_offsets, is_whole)
        overlap_bytes = overlap_bytes[:0]
        resume_offsets = (0, 0)
        if is_cut:
            num_overlap_words = min(ngram_size - 1, words.counts[-1])
            overlap_start = (
                words.starts[-num_overlap_words]
                if num_overlap_words
                else len(words.data) - 1
            )
            chars_consumed = np.count_nonzero(
                words.data[words.text_offsets[-2] : overlap_start] & 0xC0 != 0x80
            )
            overlap_bytes = words.data[overlap_start:-1]
            resume_offsets = start_offsets[:, -1] + (
                words.counts[-1] - num_overlap_words,
                chars_consumed,
            )
