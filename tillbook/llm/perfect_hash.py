"""A minimal perfect hash function (MPHF) for 128-bit keys, using under four bits per key.

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed into the next, smaller array. A key's slot is its rank: the number of set bits before its
own. See Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
"""

from __future__ import annotations

import numpy as np

from tillbook.llm.words import mix64


class PerfectHash:
    """Maps each of n keys, given as rows of two uint64, to a unique slot from 0 to n - 1.

    Attributes:
        level_words: The length of each level's bit array, in 64-bit words.
        words: The concatenated bit arrays.
    """

    def __init__(self, level_words: np.ndarray, words: np.ndarray):
        self.level_words, self.words = level_words, words
        popcounts = np.bitwise_count(words)
        self._set_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash for `keys`, which must be unique."""
        levels = []
        while len(keys):
            if len(levels) == 200:
                raise ValueError("the keys of a perfect hash must all differ")
            n_words = len(keys) // 32 + 1
            positions = _bit_position(keys, len(levels), n_words)
            is_singleton = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[positions]]
        sizes = np.array([len(level) for level in levels], np.int64)
        return cls(sizes, np.concatenate([np.empty(0, np.uint64), *levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. An unknown key maps to either -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending, word_offset = np.arange(len(keys)), 0
        for level, n_words in enumerate(self.level_words.tolist()):
            positions = _bit_position(keys[pending], level, n_words)
            word_idx = word_offset + (positions >> 6)
            mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            rank = self._set_before[word_idx] + np.bitwise_count(
                self.words[word_idx] & (mask - 1)
            )
            found = self.words[word_idx] & mask != 0
            slots[pending[found]] = rank[found]
            pending = pending[~found]
            word_offset = word_offset + n_words
        return slots


def _bit_position(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + level) ^ keys[:, 1]) % (64 * words)).astype(
        np.int64
    )
