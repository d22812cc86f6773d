"""Exact token counts without materializing tokens, using a finite-state transducer compiled from the BPE merges.

The transducer consumes bytes and end-of-word markers, and each transition emits the number of newly finalized
tokens. Texts are split into chunks that are processed in lockstep. Each chunk maps its possible entry states
to an exit state and a count, and a parallel scan composes these maps. No shuffle is required.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import group_sums, sizes_to_offsets
from skyledger.llm.batches import CHUNK_BYTES, broadcast, map_chunks
from skyledger.llm.corpus import sanitize_text, with_struct_fields
from skyledger.llm.pretokenizer import END, Segments
from skyledger.llm.vocabulary import NEVER, Edge, Vocabulary

CONTEXT_TOKENS = 512

# Prime, so chunks of periodic text start at every phase of the period and quickly discover each other's states.
CHUNK_SYMBOLS = 127

# Each state takes 1 KB. A worker that exceeds this limit clears its state cache before the next batch of text.
MAX_STATES = 100_000

# Number of preceding symbols used for the initial guess of a chunk's entry state.
_LOOK_BACK = 16

# A state holds the most recent bytes and each position in them where a future token could still start, as
# (relative offset (zero or negative), count of unemitted tokens up to that position, remaining edge entries).
State = tuple[bytes, tuple[tuple[int, int, Edge], ...]]
_INITIAL_STATE: State = (b"", ((0, 0, ()),))


class CountingTransducer:
    """A deterministic transducer whose transitions are compiled lazily on first use.

    State IDs are multiples of 256. The transition table maps `state_id + symbol` to `next_state_id + count`.
    """

    def __init__(self, vocabulary: Vocabulary, max_states: int = MAX_STATES) -> None:
        if vocabulary.marks_word_ends or not vocabulary.pretokenizer.keeps_spaces:
            raise ValueError(
                "Counting needs a tokenizer that keeps white space and doesn't mark word ends"
            )
        self._vocabulary = vocabulary
        self._max_states = max_states
        # Maps (left token, prefix) to the earliest merge with any right token that has this proper prefix.
        self._first_merges: dict[tuple[int, bytes], int] = {}
        for right, merges in enumerate(vocabulary.merges):
            for left, token in merges.items():
                for prefix_len in range(vocabulary.lengths[right]):
                    key = left, vocabulary.bytes[right][:prefix_len]
                    self._first_merges[key] = min(
                        token, self._first_merges.get(key, NEVER)
                    )
        self._forget()

    def _forget(self) -> None:
        self._states, self._numbers, self._table = (
            [_INITIAL_STATE],
            {_INITIAL_STATE: 0},
            np.full(256, -1, np.int32),
        )

    def _transition(self, state: State, symbol: int) -> tuple[State, int]:
        buffer, candidates = state
        if symbol == END:
            return _INITIAL_STATE, candidates[0][1]
        buffer = buffer + bytes([symbol])
        lengths = self._vocabulary.lengths
        counts = {offset - 1: count for offset, count, _ in candidates}
        edges = {offset - 1: edge for offset, _, edge in candidates}
        token = self._vocabulary.last_token(symbol, edges)
        counts[0], edges = counts[-lengths[token]] + 1, {
            0: self._vocabulary.edges[token],
            **edges,
        }
        # An offset stays active if it is reachable through a chain of merges that are still possible.
        reachable, active_edges = {0}, {}
        for offset, edge in edges.items():
            if offset in reachable:
                suffix = buffer[len(buffer) + offset :]
                viable = [
                    (left, parent)
                    for left, parent in edge
                    if self._first_merges.get((left, suffix), NEVER) < parent
                ]
                reachable.update(offset - lengths[left] for left, _ in viable)
                active_edges[offset] = tuple(viable)
        emitted = min(counts[offset] for offset in active_edges)
        candidates = tuple(
            (offset, counts[offset] - emitted, edge)
            for offset, edge in active_edges.items()
        )
        return (buffer[len(buffer) + min(active_edges) :], candidates), emitted

    def _compile(self, index: int) -> None:
        state, emitted = self._transition(self._states[index // 256], index % 256)
        if state not in self._numbers:
            self._numbers[state] = 256 * len(self._states)
            self._states.append(state)
            if self._numbers[state] == len(self._table):
                self._table = np.append(
                    self._table,
                    np.full(256 * (len(self._states) // 4 + 1), -1, np.int32),
                )
        self._table[index] = self._numbers[state] + emitted

    def _run(
        self, states: np.ndarray, symbol_matrix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance all states in lockstep, each over its own column of symbols. Return the final states and counts."""
        counts = np.zeros(len(states), np.int64)
        for symbols in symbol_matrix:
            indices = states + symbols
            transitions = self._table.take(indices)
            if transitions.min() < 0:
                for index in np.unique(indices[transitions < 0]).tolist():
                    self._compile(index)
                transitions = self._table.take(indices)
            states = transitions & ~0xFF
            counts += transitions & 0xFF
        return states, counts

    def _chunk_maps(
        self, symbol_matrix: np.ndarray, is_last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the packed (chunk, entry state) keys, the successor of each key (or -1), and their token counts.

        Each chunk's map starts from a guessed state and grows until it covers every exit state of the previous chunk.
        """
        guessed_states, _ = self._run(
            np.zeros(symbol_matrix.shape[1], np.int32), symbol_matrix[-_LOOK_BACK:]
        )
        pending = np.arange(symbol_matrix.shape[1]) << 32 | np.roll(guessed_states, 1)
        maps = np.zeros((3, 0), np.int64)
        while pending.size:
            chunks = pending >> 32
            states, counts = self._run(
                pending.astype(np.int32), symbol_matrix.take(chunks, axis=1)
            )
            successors = np.where(is_last[chunks], -1, (chunks + 1) << 32 | states)
            maps = np.hstack([maps, [pending, successors, counts]])
            pending = np.setdiff1d(successors[successors >= 0], maps[0])
        return tuple(maps[:, np.argsort(maps[0])])

    def count(self, texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
        """Return the token count of each non-null text."""
        counts = np.zeros(len(texts), np.int64)
        for rows, segments in self._vocabulary.pretokenizer.split(texts, chunk_bytes):
            counts[rows] += self._count_segments(segments)
        return counts

    def _count_segments(self, segments: Segments) -> np.ndarray:
        if len(self._states) > self._max_states:
            self._forget()
        sizes = np.diff(
            segments.offsets + np.searchsorted(segments.cuts, segments.offsets)
        )
        # Pad each segment's last chunk with end-of-word markers; only the first in a run emits a count.
        padding = np.repeat(segments.offsets[1:], -sizes % CHUNK_SYMBOLS)
        symbols = np.insert(
            segments.data, np.concatenate([segments.cuts, padding]), END
        )
        chunk_offsets = sizes_to_offsets(-(-sizes // CHUNK_SYMBOLS))
        is_last = np.zeros(chunk_offsets[-1], bool)
        is_last[chunk_offsets[1:] - 1] = True
        keys, successors, counts = self._chunk_maps(
            symbols.reshape(-1, CHUNK_SYMBOLS).T.copy(), is_last
        )
        totals = _scan_suffix_counts(
            np.where(successors < 0, -1, np.searchsorted(keys, successors)), counts
        )
        segment_counts = totals[np.searchsorted(keys, chunk_offsets[:-1] << 32)] + (
            segments.added >= 0
        )
        return group_sums(segment_counts, segments.text_offsets)


def _scan_suffix_counts(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the counts from each entry to the end of its text by pointer jumping, doubling the range at each step."""
    while (active := np.flatnonzero(successors >= 0)).size:
        next_indices = successors[active]
        counts[active] += counts[next_indices]
        successors[active] = successors[next_indices]
    return counts


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` for each full text, replacing existing columns with these names.

    No special tokens are inserted, but an added token that appears literally in a text counts as one token. Null
    and empty texts have zero bytes and tokens. Rows are counted independently, so duplicate rows and nulls in
    other columns are preserved, and empty input produces empty output.
    """
    transducer = broadcast(
        docs.sparkSession, CountingTransducer(Vocabulary(tokenizer_file))
    )

    def count_batch(texts: pa.Array) -> dict:
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": transducer.value.count(texts),
        }

    with_counts = with_struct_fields(
        docs,
        map_chunks(count_batch, sanitize_text(text_col), "n_bytes long, n_tokens long"),
    )
    return with_counts.withColumn("over_limit", F.col("n_tokens") > limit)
