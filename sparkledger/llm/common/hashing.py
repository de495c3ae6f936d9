"""Vectorised 64-bit hash functions. All arithmetic wraps on overflow."""

from __future__ import annotations

import numpy as np

# Two unrelated odd multipliers: the 64-bit golden ratio constant and Knuth's LCG multiplier.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0x5851F42D4C957F2D


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = values ^ values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class RollingHash:
    """Rabin-Karp hashes, `sum(value[i] * base ** (end - i))`, in constant time per window.

    The base is odd and so has a modular inverse, which turns the rolling update into a prefix sum.
    """

    def __init__(self, base: int = BASE) -> None:
        self._base = base
        self._rising = self._falling = np.empty(0, np.uint64)

    def sliding(self, values: np.ndarray, width: int) -> np.ndarray:
        """Return the hash of each sliding window of `width` values."""
        sums = self._prefix_sums(values)
        hashes = sums[width:] - sums[:-width]
        hashes *= self._rising[width : len(sums)]
        return hashes

    def between(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the hash of each `values[start:end]` slice."""
        sums = self._prefix_sums(values)
        return (sums[ends] - sums[starts]) * self._rising[ends]

    def _prefix_sums(self, values: np.ndarray) -> np.ndarray:
        if len(values) >= len(self._rising):
            capacity = len(values) * 5 // 4 + 1
            self._rising = np.cumprod(np.full(capacity, self._base, np.uint64))
            self._falling = np.cumprod(
                np.full(capacity, pow(self._base, -1, 1 << 64), np.uint64)
            )
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._falling[: len(values)], out=sums[1:])
        return sums
