"""A per-shard FM-index (Ferragina and Manzini, 2000) with vectorized phrase search."""

from __future__ import annotations

import numpy as np

from stationlake.llm.arrays import run_start_mask, sizes_to_offsets
from stationlake.llm.suffixes import build_suffix_array


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def get(self, pos: np.ndarray) -> np.ndarray:
        return (self._words[pos >> 6] >> (pos & 63).astype(np.uint64) & 1).astype(bool)

    def rank(self, pos: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (pos & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[pos >> 6] + np.bitwise_count(self._words[pos >> 6] & mask)


class WaveletTree:
    """A wavelet tree for rank queries over a symbol sequence, with one bit vector per level.

    Uses the wavelet matrix layout: all left children of a level precede all right children, so
    traversal needs no node boundaries (Claude, Navarro and Ordóñez, 2015).
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for bit in reversed(range((alphabet_size - 1).bit_length())):
            is_right = symbols & 1 << bit != 0
            self._levels.append((bit, _RankBitVector(is_right)))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        leaf_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_start = np.zeros(alphabet_size, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    @staticmethod
    def _descend(
        level: _RankBitVector, pos: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(pos)
        return np.where(is_right, level.zeros + ones, pos - ones)

    def rank(self, symbols: np.ndarray, pos: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for bit, level in self._levels:
            pos = self._descend(level, pos, symbols >> bit & 1)
        return pos - self._leaf_start[symbols]

    def read(self, pos: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its `rank` at that position."""
        symbols = np.zeros(len(pos), np.int64)
        for _, level in self._levels:
            is_right = level.get(pos)
            symbols = symbols << 1 | is_right
            pos = self._descend(level, pos, is_right)
        return symbols, pos - self._leaf_start[symbols]


class FMIndex:
    """An FM-index over positive symbols. Stores neither the sequence nor its full suffix array."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        self._smaller = sizes_to_offsets(np.bincount(terminated))
        self._preceding = WaveletTree(
            terminated[suffix_array - 1], len(self._smaller) - 1
        )
        is_sampled = suffix_array % sample_rate == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Run a backward search for the phrases `symbols[end - size : end]`.

        Returns two rows: the start and exclusive end of each phrase's suffix array range. A
        negative symbol represents one that does not occur in the indexed sequence.
        """
        missing_counts = sizes_to_offsets(symbols < 0)
        active = np.flatnonzero(missing_counts[ends] == missing_counts[ends - sizes])
        bounds = np.zeros((2, len(ends)), np.int64)
        bounds[1, active] = self._smaller[-1]
        match_length = 0
        while len(active):
            match_length += 1
            current = symbols[ends[active] - match_length]
            low, high = self._smaller[current] + self._preceding.rank(
                current, bounds[:, active]
            )
            bounds[:, active] = low, high
            active = active[(low < high) & (sizes[active] > match_length)]
        return bounds

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by LF-mapping to the nearest sample."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            sampled = self._sampled.get(rows)
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + steps
            )
            symbols, ranks = self._preceding.read(rows[~sampled])
            pending = pending[~sampled]
            rows = self._smaller[symbols] + ranks
            steps = steps + 1
        return positions
