"""BPE encoding and decoding. The encoder uses a trie of the distinct words.

The encoding of a text is the encoding of a shorter prefix plus one final token. A depth-first traversal of the
trie therefore computes just one token per node, from the tokens of its ancestors, and shared prefixes are
encoded only once. Each task builds tries from its own texts, so no shuffle is needed.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    to_string_array,
    flatten_strings,
    group_member_indices,
    sizes_to_offsets,
)
from skyledger.llm.batches import broadcast, map_chunks
from skyledger.llm.corpus import sanitize_text, with_struct_fields
from skyledger.llm.pretokenizer import Segments
from skyledger.llm.vocabulary import WORD_END, Edge, Vocabulary

# Bytes of input text per trie. Larger values share more prefixes but use more memory.
TRIE_BYTES = 3 << 20


class Trie(NamedTuple):
    """Trie nodes in depth-first order, as parallel arrays of symbol, parent depth and end-of-word flag."""

    symbols: np.ndarray
    parent_depths: np.ndarray
    ends_word: np.ndarray


def build_trie(sorted_words: pa.Array, marks_word_ends: bool) -> Trie:
    """Build a trie from sorted, distinct words. Each adds nodes after its common prefix with the previous word."""
    data, offsets = flatten_strings(sorted_words)
    lengths = np.diff(offsets)
    word_idx, depth = group_member_indices(lengths)
    ends_word = depth == lengths[word_idx] - 1
    symbols = data + (ends_word & marks_word_ends) * np.int16(WORD_END)
    prev_length = np.append(0, lengths)[word_idx]
    is_mismatch = (depth >= prev_length) | (
        symbols != symbols[np.arange(len(data)) - prev_length]
    )
    cumulative_mismatches = sizes_to_offsets(is_mismatch)
    is_new_node = (
        cumulative_mismatches[1:] > cumulative_mismatches[offsets[:-1]][word_idx]
    )
    return Trie(symbols[is_new_node], depth[is_new_node], ends_word[is_new_node])


def _encode_trie(trie: Trie, vocab: Vocabulary) -> pa.ListArray:
    """Return the token ids of each word in the trie, in depth-first order."""
    last_token = vocab.last_token
    edges = vocab.edges
    lengths = vocab.lengths
    # One entry per node from the root down: the edge of the node's last token, whose final element is that token.
    path: list[Edge] = [()]
    reversed_tokens, ends = [], [0]
    for symbol, parent_depth, ends_word in zip(*map(memoryview, trie), strict=True):
        del path[parent_depth + 1 :]
        path.append(edges[last_token(symbol, path)])
        if ends_word:
            depth = parent_depth + 1
            while depth:
                token = path[depth][-1][0]
                reversed_tokens.append(token)
                depth -= lengths[token]
            ends.append(len(reversed_tokens))
    offsets = np.array(ends)
    word_idx, pos = group_member_indices(np.diff(offsets))
    return pa.ListArray.from_arrays(
        offsets,
        vocab.ids[np.array(reversed_tokens, int)[offsets[word_idx + 1] - 1 - pos]],
    )


class _Codec:
    """Encodes and decodes batches with one vocabulary."""

    def __init__(self, vocab: Vocabulary, readable: bool) -> None:
        self._vocabulary = vocab
        self._as_text = readable or vocab.has_decoder
        bytes_by_id = {
            token_id: token_str.encode()
            for token_str, token_id in vocab.pretokenizer.added.items()
        }
        for token, token_id in enumerate(vocab.ids.tolist()):
            token_bytes = vocab.bytes[token] + b" " * vocab.ends_word(token)
            bytes_by_id.setdefault(
                token_id,
                token_bytes if self._as_text else vocab.spellings[token].encode(),
            )
        self._by_id = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array, chunk_bytes: int = TRIE_BYTES) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        ids = [np.zeros(0, np.int32)]
        counts = np.zeros(len(texts), np.int64)
        for rows, segments in self._vocabulary.pretokenizer.split(texts, chunk_bytes):
            chunk_ids, offsets = self._ids_and_offsets(segments)
            ids.append(chunk_ids)
            counts[rows] += np.diff(offsets)
        return pa.ListArray.from_arrays(sizes_to_offsets(counts), np.concatenate(ids))

    def _ids_and_offsets(self, segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = segments.words()
        words = words.dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        trie = build_trie(
            words.dictionary.take(order), self._vocabulary.marks_word_ends
        )
        encoded = (
            _encode_trie(trie, self._vocabulary)
            .take(np.argsort(order))
            .take(words.indices)
        )
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[word_offsets]
        if (has_added_token := segments.added >= 0).any():
            ids = np.insert(
                ids, offsets[1:][has_added_token], segments.added[has_added_token]
            )
        return ids, (offsets + sizes_to_offsets(has_added_token))[segments.text_offsets]

    def decode(self, batch: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = batch.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(batch.value_lengths().fill_null(0))
        is_known = np.append(self._by_id.is_valid(), False)[
            np.clip(ids, -1, len(self._by_id))
        ]
        if not is_known.all():
            ids = ids[is_known]
            offsets = sizes_to_offsets(is_known)[offsets]
        tokens = pa.ListArray.from_arrays(offsets, self._by_id.take(ids))
        if not self._as_text:
            return pc.binary_join(tokens, b" ").view(pa.string())
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in pc.binary_join(tokens, b"").to_pylist()
            ],
            pa.string(),
        )


def _apply_codec(
    df: DataFrame,
    codec: _Codec,
    func: Callable[[_Codec, pa.Array], dict],
    column: Column,
    schema: str,
) -> DataFrame:
    codec_bc = broadcast(df.sparkSession, codec)
    return with_struct_fields(
        df,
        map_chunks(
            lambda chunk: func(codec_bc.value, chunk), column, schema, TRIE_BYTES
        ),
    )


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Tokenize each text into a `token_ids` column, replacing any existing column with that name.

    No special tokens, truncation or padding are applied. Null or empty text yields no tokens. Rows are encoded
    independently, so duplicate rows and nulls in other columns are preserved. Empty input yields empty output.
    """
    codec = _Codec(Vocabulary(tokenizer_file), False)
    schema = "token_ids array<int>"
    return _apply_codec(
        docs,
        codec,
        lambda c, texts: {"token_ids": c.encode(texts)},
        sanitize_text(text_col),
        schema,
    )


def decode(
    df: DataFrame,
    tokenizer_file: str,
    token_ids_col: str = "token_ids",
    readable: bool = False,
) -> DataFrame:
    """Decode each list of token ids into a `decoded` column, replacing any existing column with that name.

    If the tokenizer file defines no decoder, the token strings are joined with spaces, unless `readable` is set
    to reassemble them into words. Added tokens are preserved, null and unknown ids are skipped, a null list
    yields an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    codec = _Codec(Vocabulary(tokenizer_file), readable)
    ids = F.col(token_ids_col).try_cast("array<int>")
    return _apply_codec(
        df,
        codec,
        lambda c, id_lists: {"decoded": c.decode(id_lists)},
        ids,
        "decoded string",
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text", readable: bool = False
) -> DataFrame:
    """Run `encode` and `decode` in one pass, adding `n_tokens`, `packed_ids` and `decoded` columns.

    `packed_ids` stores the ids as little-endian uint32 values, so a data loader can memory-map them.
    """

    def round_trip(codec: _Codec, texts: pa.Array) -> dict:
        id_lists = codec.encode(texts)
        offsets = id_lists.offsets.to_numpy().astype(np.int64)
        packed = to_string_array(id_lists.values.to_numpy().astype("<u4"), 4 * offsets)
        return {
            "n_tokens": np.diff(offsets),
            "packed_ids": packed,
            "decoded": codec.decode(id_lists),
        }

    schema = "n_tokens long, packed_ids binary, decoded string"
    return _apply_codec(
        docs,
        _Codec(Vocabulary(tokenizer_file), readable),
        round_trip,
        sanitize_text(text_col),
        schema,
    )
