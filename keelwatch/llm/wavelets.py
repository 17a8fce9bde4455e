"""Wavelet trees and the Burrows-Wheeler transform of a single shard, with vectorized queries.

The trees use a pointerless, level-wise layout, as in Claude, Navarro and Ordóñez, "The
wavelet matrix" (2015). Row intervals are half-open.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np

from keelwatch.llm.arrays import run_start_mask

Intervals = tuple[np.ndarray, np.ndarray]


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a circular text using generalized prefix doubling.

    The order of suffixes that share their first `depth` symbols is unspecified. This does not
    affect the interval of any pattern up to that length, and means long repeats add no cost.
    """
    ranks, prefix_length = text.astype(np.uint64), 1
    while True:
        rank_bits = _bit_length(ranks)
        ranks_per_key = min(64 // rank_bits, math.ceil(depth / prefix_length))
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -i * prefix_length)
        order = np.argsort(keys)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1


class _RankBitVector:
    """One bit plane of the values, packed into 64-bit words with a precomputed rank per word."""

    def __init__(self, shift: int, bits: np.ndarray) -> None:
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self.shift = shift
        self.zeros = len(bits) - np.count_nonzero(bits)
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.uint32) - popcounts

    def ones(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position (rank1)."""
        word_index = positions >> 6
        lower_bits = self._words.take(word_index) << (64 - (positions & 63)).view(
            np.uint64
        )
        return np.add(
            self._before.take(word_index), np.bitwise_count(lower_bits), dtype=np.int64
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each position to the next level, following the branch for its given bit."""
        rank1 = self.ones(positions)
        rank0 = positions - rank1
        return rank0 + bits * (self.zeros + rank1 - rank0)


def _levels(values: np.ndarray, shifts: Iterable[int]) -> list[_RankBitVector]:
    levels = []
    for shift in shifts:
        bits = (values >> shift & 1).astype(bool)
        levels.append(_RankBitVector(shift, bits))
        values = np.concatenate([values.compress(~bits), values.compress(bits)])
    return levels


def _bit_length(values: np.ndarray) -> int:
    return max(1, int(values.max(initial=0)).bit_length())


class BurrowsWheeler:
    """The Burrows-Wheeler transform of a circular text, stored in a wavelet tree.

    The tree splits on the least significant bit first, so its last level is sorted by symbol. A
    top-down traversal therefore performs exactly one step of backward search.
    """

    def __init__(self, text: np.ndarray, suffix_array: np.ndarray) -> None:
        self.size = len(text)
        self._levels = _levels(text[suffix_array - 1], range(_bit_length(text)))

    def extend(
        self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray
    ) -> Intervals:
        """Return each pattern's interval after prepending the corresponding symbol."""
        endpoints = np.stack([low, high])
        for level in self._levels:
            endpoints = level.descend(endpoints, symbols >> level.shift & 1)
        return endpoints[0], endpoints[1]

    def extend_by_all(self, low: np.ndarray, high: np.ndarray) -> Intervals:
        """Return the intervals of all one-symbol left extensions that occur in the text."""
        endpoints = np.stack([low, high])
        for level in self._levels:
            rank1 = level.ones(endpoints)
            endpoints = np.concatenate([endpoints - rank1, level.zeros + rank1], axis=1)
            endpoints = endpoints.compress(endpoints[0] < endpoints[1], axis=1)
        return endpoints[0], endpoints[1]


class RangeTree:
    """A wavelet tree over small non-negative integers, split on the most significant bit first."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = _levels(values, reversed(range(_bit_length(values))))

    def any_below(
        self, low: np.ndarray, high: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return whether each interval contains a value below its bound.

        Bounds must not exceed the largest stored value.
        """
        endpoints = np.stack([low, high])
        found = np.zeros(len(low), bool)
        for level in self._levels:
            bits = bounds >> level.shift & 1
            previous_size = endpoints[1] - endpoints[0]
            endpoints = level.descend(endpoints, bits)
            found |= (bits == 1) & (endpoints[1] - endpoints[0] < previous_size)
        return found
