"""A minimal perfect hash function based on BBHash (Limasset et al., SEA 2017).

Keys are hashed into a bit array, and colliding keys are rehashed into successively smaller arrays.
The rank of each key's bit gives a contiguous, zero-based index, using about 3.3 bits per key.
"""

from typing import NamedTuple

import numpy as np

from shelfwatch.llm.arrays import mix64

_BITS_PER_KEY = 2


class PerfectHash(NamedTuple):
    """Per-level bit arrays packed into 64-bit `words`; `ranks` counts set bits before each word."""

    level_bits: np.ndarray
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for distinct 128-bit keys, given as rows of two uint64 values."""
        levels = []
        while len(keys):
            size = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.concatenate([np.empty(0, bool), *levels])
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        popcounts = np.bitwise_count(words)
        ranks = np.cumsum(popcounts, dtype=np.uint32) - popcounts
        return cls(np.array([len(level) for level in levels], np.int64), words, ranks)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the build set maps to -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_bits.tolist()):
            word_index, bit_index = np.divmod(
                offset + _hash_to_slots(keys[pending], level, size), 64
            )
            bit_mask = np.uint64(1) << bit_index.astype(np.uint64)
            found = self.words[word_index] & bit_mask != 0
            rank = self.ranks[word_index] + np.bitwise_count(
                self.words[word_index] & (bit_mask - 1)
            )
            slots[pending[found]] = rank[found]
            pending, offset = pending[~found], offset + size
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(keys[:, 0] ^ mix64(keys[:, 1] + level)) % size).astype(np.int64)
