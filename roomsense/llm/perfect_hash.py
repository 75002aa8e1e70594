"""A minimal perfect hash over 128-bit keys, built and probed with NumPy.

Level by level, keys are hashed into a bit array twice their number; keys that
are alone at their place claim it and the rest go on to the next level.  A
key's index is the number of claimed places before its own, so the indexes of
n keys are exactly 0 .. n-1 at about four bits a key.
"""

from __future__ import annotations

import numpy as np

_STEP, _MULTIPLY = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    x = high + np.uint64((level + 1) * int(_STEP) % 2 ** 64)
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * _MULTIPLY
        x = x ^ low
    x = (x ^ (x >> np.uint64(32))) * _MULTIPLY
    return (x ^ (x >> np.uint64(32))) % np.uint64(size)


class PerfectHash:
    def __init__(self, levels: list[np.ndarray]):
        """``levels``: the claimed places of each level as 64-bit words."""
        self.levels = levels
        counts = [np.bitwise_count(words).astype(np.int64) for words in levels]
        starts = np.cumsum([0, *(int(c.sum()) for c in counts)])
        self.ranks = [start + np.cumsum(c) - c for start, c in zip(starts, counts)]

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """From the halves (unsigned 64-bit) of distinct keys."""
        levels: list[np.ndarray] = []
        while len(high):
            words = (2 * len(high) + 63) // 64
            at = _place(high, low, len(levels), words * 64)
            alone = np.bincount(at.astype(np.int64), minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = ~alone[at.astype(np.int64)]
            high, low = high[left], low[left]
        return cls(levels)

    def index(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Each key's index.  Keys that were not built in get -1 or any index."""
        out = np.full(len(high), -1, np.int64)
        open_ = np.arange(len(high))
        for level, (words, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = _place(high[open_], low[open_], level, len(words) * 64)
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            found = (words[word] >> bit) & np.uint64(1) == 1
            below = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[open_[found]] = (ranks[word] + np.bitwise_count(below))[found]
            open_ = open_[~found]
        return out
