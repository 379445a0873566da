"""A compressed full-text index over sequences of numbers: BWT in a wavelet matrix.

All methods take and return arrays, so many searches run side by side.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Packed bits with running counts: 1.5 bits of storage per bit."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words))].astype(np.int32)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Number of ones before each position."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Index of several sequences of symbols from 1 to `largest`; matches don't span two sequences."""

    def __init__(self, sequences: np.ndarray, lengths: np.ndarray, largest: int):
        """``sequences`` holds one sequence per row, of which the first ``lengths`` symbols count."""
        rows, width = sequences.shape
        inside = np.arange(width + 1) <= lengths[:, None]
        text = np.c_[sequences, np.zeros(rows, int)]
        text[np.arange(rows), lengths] = 0  # the end of each sequence
        text, owner = text[inside], np.repeat(np.arange(rows), lengths + 1)
        order = _suffix_array(text, rows)
        #: For each suffix in sorted order, the sequence it lies in.
        self.owner = owner[order]
        self.first = np.r_[0, np.cumsum(np.bincount(text, minlength=largest + 1))]
        bwt = text[order - 1]
        self.levels: list[tuple[int, BitVector, int]] = []
        for level in range(int(largest).bit_length() - 1, -1, -1):
            bits = (bwt >> level) & 1
            self.levels.append((level, BitVector(bits), int((bits == 0).sum())))
            bwt = np.concatenate([bwt[bits == 0], bwt[bits == 1]])
        symbols = np.arange(largest + 1)
        self.origin = self._descend(symbols, np.zeros(largest + 1, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits, zeros in self.levels:
            ones = bits.rank(at)
            at = np.where((symbols >> level) & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put a symbol before each match; the new ranges of suffixes (empty if nothing matches)."""
        base = self.first[symbols] - self.origin[symbols]
        return base + self._descend(symbols, low), base + self._descend(symbols, high)

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each pattern (one per row), by backward search."""
        low, high = self.first[patterns[:, -1]], self.first[patterns[:, -1] + 1]
        for column in range(patterns.shape[1] - 2, -1, -1):
            low, high = self.extend(patterns[:, column], low, high)
        return low, high


def _suffix_array(text: np.ndarray, ends: int) -> np.ndarray:
    """Sorted suffixes by prefix doubling; the ends of sequences (0) all differ, in their order."""
    rank = text + ends
    rank[text == 0] = np.arange(ends)
    step, size = 1, int(rank.max()) + 2
    while True:
        following = np.r_[rank[step:] + 1, np.zeros(min(step, len(rank)), int)]
        keys = rank * (max(size, len(rank)) + 2) + following
        order = np.argsort(keys, kind="stable")
        new = np.r_[0, np.cumsum(np.diff(keys[order]) != 0)]
        rank = np.empty_like(rank)
        rank[order] = new
        if new[-1] == len(rank) - 1:
            return order
        step, size = step * 2, len(rank)
