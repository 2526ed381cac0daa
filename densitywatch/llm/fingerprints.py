"""Hashes of words and word sequences in a text, computed for all positions at once.

Sequences are compared by 64-bit hashes, so two different ones are taken as equal about once in
10^19 comparisons.
"""

from __future__ import annotations

import numpy as np
import xxhash

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split_words(text: str | None) -> list[bytes]:
    """Words between the space and the control characters tab to carriage return, in UTF-8."""
    return (text or "").encode().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class Sequences:
    """Hashes of any stretches of a word list, from running sums of its word hashes."""

    def __init__(self, words: np.ndarray):
        def powers(factor: int) -> np.ndarray:
            factors = np.full(len(words) + 1, factor, np.uint64)
            factors[0] = 1
            return np.cumprod(factors, dtype=np.uint64)

        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(BASE)[:-1], dtype=np.uint64)])
        self.shift = powers(INVERSE)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.shift[starts] + (ends - starts).astype(np.uint64))

    def grams(self, size: int) -> np.ndarray:
        """The hash of the ``size`` words from each position on."""
        starts = np.arange(max(0, len(self.sums) - size))
        return self.hashes(starts, starts + size)


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the place of its smallest (the first of equals)."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    return np.lib.stride_tricks.sliding_window_view(values, width).argmin(axis=1) + np.arange(len(values) - width + 1)
