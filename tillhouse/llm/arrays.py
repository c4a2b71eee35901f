"""NumPy helpers for ragged arrays: one flat array split into segments by ascending ``offsets``."""

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the segment ID at each of the given positions."""
    return np.searchsorted(offsets, positions, "right") - 1


def remaining_in_segment(offsets: np.ndarray) -> np.ndarray:
    """Return the number of elements from each position (inclusive) to the end of its segment."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each segment; empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def iter_chunks(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive segments totalling at most ``max_elements`` elements.

    A segment that exceeds the limit is yielded on its own.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(segment_ids_at(offsets, offsets[start] + max_elements))
        )
        yield slice(start, stop)
        start = stop


def lookup_sorted(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(query_keys.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, indices, -1)


def fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the ``argsort`` of non-negative int64 keys.

    Sorting values is three times as fast, so indices are packed into the low bits when they fit.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys)
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two columns of 31-bit integers, with their counts."""
    packed = major.astype(np.int64) << 32 | minor
    packed.sort()
    offsets = run_offsets(packed)
    distinct = packed[offsets[:-1]]
    return distinct >> 32, distinct & 0xFFFFFFFF, np.diff(offsets)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixer to uint64 values that diffuses each input bit across the output."""
    golden_ratio = np.uint64(0x9E3779B97F4A7C15)
    mixed = hashes * golden_ratio
    mixed ^= mixed >> np.uint64(32)
    mixed *= golden_ratio
    return mixed
