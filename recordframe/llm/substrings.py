"""Hashes of any substrings of a byte sequence in constant time each."""

from __future__ import annotations

import numpy as np

MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers spread evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * MULTIPLIER
    return x ^ (x >> np.uint64(29))


class SubstringHasher:
    """Hashes of any substrings of a text, from running sums over its bytes."""

    def __init__(self, raw: np.ndarray):
        def powers(base: int) -> np.ndarray:
            steps = np.full(len(raw) + 1, base & (2**64 - 1), np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)

        self._sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_VALUES[raw] * powers(_BASE)[:-1], dtype=np.uint64, out=self._sums[1:])
        self._back = powers(pow(_BASE, -1, 2**64))

    def __call__(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The hash of each substring, given by start and length."""
        ends = starts + lengths
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts] + np.asarray(lengths).astype(np.uint64))
