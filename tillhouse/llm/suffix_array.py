"""Suffix sorting by prefix doubling, sized for the few million symbols in a single task."""

import numpy as np

from tillhouse.llm.arrays import remaining_in_segment, run_offsets, fast_argsort


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the rank of each suffix: the number of suffixes that sort before it.

    A suffix ends at its sequence boundary, so equal suffixes from different sequences share a rank.
    Each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    n_symbols = len(symbols)
    suffix_lengths = remaining_in_segment(offsets).astype(np.int32)
    keys, depth = _packed_prefixes(symbols, suffix_lengths)
    ranks = np.zeros(n_symbols, np.int32)
    tied = sorted_positions = np.arange(n_symbols, dtype=np.int32)
    while len(tied):
        order = fast_argsort(keys)
        tied = tied[order]
        group_offsets = run_offsets(keys[order])
        starts = group_offsets[:-1]
        sizes = np.diff(group_offsets)
        ranks[tied] = np.repeat(sorted_positions[starts], sizes)
        still_tied = np.repeat(
            (sizes > 1) & (suffix_lengths[tied[starts]] >= depth), sizes
        )
        tied = tied[still_tied]
        sorted_positions = sorted_positions[still_tied]
        keys = ranks[tied].astype(np.int64) * (n_symbols + 1)
        keys += (ranks.take(tied + depth, mode="clip") + 1) * (
            suffix_lengths[tied] > depth
        )
        depth *= 2
    return ranks.astype(np.int64)


def _packed_prefixes(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> tuple[np.ndarray, int]:
    """Pack the longest prefix of each suffix that fits in an int64; return keys and that length."""
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    depth = 63 // bits_per_symbol
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(depth, np.int64)])
    keys = np.zeros(len(symbols), np.int64)
    for step in range(depth):
        keys <<= bits_per_symbol
        keys |= padded[step : step + len(symbols)]
    short_suffixes = np.flatnonzero(suffix_lengths < depth)
    excess_bits = bits_per_symbol * (depth - suffix_lengths[short_suffixes])
    keys[short_suffixes] = keys[short_suffixes] >> excess_bits << excess_bits
    return keys, depth


class SuffixArray:
    """A generalized suffix array over multiple sequences, with batched pattern search."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        self._symbols = symbols
        self._left = remaining_in_segment(offsets)
        self.positions = fast_argsort(suffix_ranks(symbols, offsets))

    def search(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index in ``positions`` and match count for each slice of ``patterns``.

        Every interval is narrowed by binary search, one symbol at a time. A negative symbol
        matches nothing.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.positions))
        for depth in range(int(lengths.max(initial=0))):
            active = np.flatnonzero((low < high) & (depth < lengths))
            targets = patterns[starts[active] + depth]
            low[active] = self._first_from(
                np.maximum(targets, 0), depth, low[active], high[active]
            )
            high[active] = self._first_from(
                targets + 1, depth, low[active], high[active]
            )
        return low, high - low

    def _first_from(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find the first suffix in each interval whose symbol at ``depth`` is >= its target."""
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            suffix = self.positions[middle]
            symbol = self._symbols.take(suffix + depth, mode="clip")
            is_smaller = (self._left[suffix] <= depth) | (symbol < targets[active])
            low[active[is_smaller]] = middle[is_smaller] + 1
            high[active[~is_smaller]] = middle[~is_smaller]
        return low
