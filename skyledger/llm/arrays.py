"""NumPy helpers for ragged arrays. Group `i` of a flat array is `values[offsets[i] : offsets[i + 1]]`."""

import numpy as np
import pyarrow as pa

# An odd multiplier with evenly mixed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to offsets (a prefix sum with a leading zero)."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_member_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the group sizes."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of each group. Empty groups sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def distinct_pairs(
    groups: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (group, value) pairs, sorted by group and then by value."""
    order = np.argsort(values)
    order = order[
        np.argsort(
            groups[order].astype(np.min_scalar_type(groups.max(initial=0))),
            kind="stable",
        )
    ]
    groups, values = groups[order], values[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (groups[1:] != groups[:-1]) | (values[1:] != values[:-1])
    return groups[is_first], values[is_first]


def to_list_array(
    groups: np.ndarray, values: np.ndarray | pa.Array, num_groups: int
) -> pa.ListArray:
    """Build a list array with one list per group. The values must be sorted by group."""
    return pa.ListArray.from_arrays(
        np.searchsorted(groups, np.arange(num_groups + 1)), values
    )


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and its offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a copy of `data` with each byte mapped through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= GOLDEN_RATIO_64
    return values


class HashSet:
    """Sorted 64-bit hashes with a prefilter on their leading bits that rejects most misses before binary search."""

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        self.hashes = sorted_hashes
        prefix_bits = max(16, len(sorted_hashes).bit_length() + 4)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[sorted_hashes >> self._shift] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query index, set index) pairs with equal hashes, ordered by query index."""
        candidates = np.flatnonzero(
            self._occupied.take((queries >> self._shift).view(np.int64))
        )
        starts, ends = (
            np.searchsorted(self.hashes, queries[candidates], side)
            for side in ("left", "right")
        )
        candidate_idx, positions = group_member_indices(ends - starts)
        return candidates[candidate_idx], starts[candidate_idx] + positions
