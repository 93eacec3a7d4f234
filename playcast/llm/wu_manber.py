"""Multi-pattern matching for equal-length patterns (Wu and Manber, 1994).

The alphabet consists of word IDs rather than bytes. Any given block of words is rare, so most
shifts skip almost a full pattern length.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from playcast.llm.batches import expand_ranges

BLOCK_LENGTH = 3
MAX_TABLE_BITS = 24

# The search is vectorized, with one cursor per segment of this many positions.
SEGMENT_LENGTH = 128

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Shift and hash tables for ``patterns``, a matrix with one pattern per row."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(BLOCK_LENGTH, (self.length + 1) // 2)
        self.table_bits = min(MAX_TABLE_BITS, patterns.size.bit_length() + 3)

        # Shift table, keyed by a window's last block. Later pattern blocks give smaller shifts.
        max_shift = self.length - self.block + 1
        self.shifts = np.full(
            1 << self.table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for end in range(self.block, self.length + 1):
            self.shifts[self._suffix_hash(patterns[:, :end])] = self.length - end

        keys = self._bucket_keys(patterns)
        self.by_bucket = np.argsort(keys)
        self.keys = keys[self.by_bucket]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlaps."""
        if len(symbols) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        windows = sliding_window_view(symbols, self.length)
        starts = self._possible_starts(windows[:, -self.block :])
        keys = self._bucket_keys(windows[starts])
        bucket_starts = self.keys.searchsorted(keys)
        candidates, key_indices = expand_ranges(
            bucket_starts, self.keys.searchsorted(keys, "right") - bucket_starts
        )
        starts = starts[candidates]
        pattern_indices = self.by_bucket[key_indices]
        is_match = (windows[starts] == self.patterns[pattern_indices]).all(axis=1)
        return starts[is_match], pattern_indices[is_match]

    def _possible_starts(self, last_blocks: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows that the shift table can't skip."""
        cursors = np.arange(0, len(last_blocks), SEGMENT_LENGTH)
        stops = np.minimum(cursors + SEGMENT_LENGTH, len(last_blocks))
        candidates = []
        while len(cursors):
            shifts = self.shifts[self._suffix_hash(last_blocks[cursors])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stops
            cursors = cursors[is_active]
            stops = stops[is_active]
        return np.concatenate(candidates)

    def _suffix_hash(self, rows: np.ndarray) -> np.ndarray:
        return _hash(rows[:, -self.block :], self.table_bits)

    def _bucket_keys(self, rows: np.ndarray) -> np.ndarray:
        """Combine the suffix hash with a prefix hash, which keeps lookups fast in large buckets."""
        return self._suffix_hash(rows) << 32 | _hash(rows[:, : -self.block], 32)


def _hash(rows: np.ndarray, n_bits: int) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes += column.astype(np.uint64)
        hashes *= _MULTIPLIER
    return (hashes >> (64 - n_bits)).view(np.int64)
