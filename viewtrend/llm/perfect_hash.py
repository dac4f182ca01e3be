"""Minimal perfect hashing: distinct strings numbered 0 to n-1 without gaps, with a check of the string."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtrend.llm.terms import hash_terms
from viewtrend.llm.text import mix

_LEVELS = 64
_BITS_PER_KEY = 2


def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(hashes + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers the strings of ``keys`` (binary, distinct); every other string gets -1.

    On each level, strings that are alone at their place of a bit array are marked there, and the
    others go on to the next level.  The number of a string is the count of marks before its own.
    """

    def __init__(self, keys: pa.Array):
        for seed in range(1 << 16):  # another seed only if two strings have the same 64-bit hash
            if self._build(hash_terms(keys, seed), seed):
                break
        self.keys = keys.take(pa.array(np.argsort(self._find(hash_terms(keys, self.seed)))))

    def _build(self, hashes: np.ndarray, seed: int) -> bool:
        self.seed, self.levels, marked = seed, [], 0
        while len(hashes) and len(self.levels) < _LEVELS:
            size = -(-len(hashes) * _BITS_PER_KEY // 64) * 64
            at = _place(hashes, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            before = marked + np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.levels.append((size, words, np.concatenate(([marked], before[:-1]))))
            marked, hashes = int(before[-1]), hashes[~alone[at]]
        return not len(hashes)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        found, left = np.full(len(hashes), -1, np.int64), np.arange(len(hashes))
        for level, (size, words, before) in enumerate(self.levels):
            at = _place(hashes[left], level, size)
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (before[at >> 6] + np.bitwise_count(lower))[hit]
            left = left[~hit]
        return found

    def find(self, strings: pa.Array) -> np.ndarray:
        """The number of each string, or -1; the string stored under the number must be the same."""
        found = self._find(hash_terms(strings, self.seed))
        maybe = np.flatnonzero(found >= 0)
        same = pc.equal(self.keys.take(pa.array(found[maybe])), strings.take(pa.array(maybe)))
        found[maybe[~same.to_numpy(zero_copy_only=False)]] = -1
        return found
