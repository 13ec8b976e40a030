"""Minimal perfect hash: n different integer keys to the slots 0 to n - 1."""

from __future__ import annotations

import numpy as np

_ROOM = 2  # bits for each key of a level


def _mix(keys: np.ndarray, level: int) -> np.ndarray:
    """Hashes 64-bit keys (the splitmix64 finaliser), another way for each level."""
    x = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """16 bits of each key that tell strangers from the keys of an index."""
    return (_mix(keys, 1 << 20) >> np.uint64(48)).astype(np.uint16)


class PerfectHash:
    """Levels of bits. A key belongs to the first level where no other key shares its
    place; its slot is the number of set bits before it."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        self.rank = np.cumsum(bits, dtype=np.int64) - bits

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        left, levels = np.unique(keys.astype(np.uint64)), []
        while len(left):
            size = _ROOM * len(left)
            place = (_mix(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[place]]
        return cls(np.concatenate([np.zeros(0, bool), *levels]), np.array([len(x) for x in levels], dtype=np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 if no level takes it. A stranger may get a slot."""
        keys = keys.astype(np.uint64)
        found, start = np.full(len(keys), -1, dtype=np.int64), 0
        for level, size in enumerate(self.sizes):
            open_ = np.flatnonzero(found < 0)
            if not len(open_):
                break
            place = start + (_mix(keys[open_], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[place]
            found[open_[hit]] = self.rank[place[hit]]
            start += size
        return found
