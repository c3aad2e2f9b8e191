"""A minimal perfect hash that maps ``n`` distinct integers to ``0 .. n - 1`` in 3.3 bits per key.

Implements BBHash from Limasset et al., "Fast and scalable minimal perfect hashing for massive key
sets" (2017). Each level is a bitmap marking the positions that exactly one key hashes to, and
colliding keys fall through to the next level. A key's slot is the rank of its bit (the number of
set bits before it). A lookup probes 1.6 levels on average, regardless of the number of keys.
"""

import math

import numpy as np

from bankmart.llm.batches import lengths_to_offsets

_SLOTS_PER_KEY = 2


def hash64(keys: np.ndarray, seed: int) -> np.ndarray:
    """Return a 64-bit hash of each integer, using the SplitMix64 constants."""
    mixed = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


class PerfectHash:
    def __init__(self, level_words: np.ndarray, bitmap: np.ndarray) -> None:
        self._level_words = level_words
        self._bitmap = bitmap
        self._bits_before = lengths_to_offsets(
            np.bitwise_count(bitmap).astype(np.int64)
        )

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        keys, levels = np.unique(keys), []
        while len(keys):
            num_words = math.ceil(_SLOTS_PER_KEY * len(keys) / 64)
            positions = _hash_to_slots(keys, len(levels), num_words)
            collision_free = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(collision_free, bitorder="little").tobytes())
            keys = keys[~collision_free[positions]]
        level_words = np.array([len(level) // 8 for level in levels], "<i8")
        return cls(level_words, np.frombuffer(b"".join(levels), "<u8"))

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        num_levels = int.from_bytes(data[:8], "little")
        bitmap = np.frombuffer(data, "<u8", offset=8 + 8 * num_levels)
        return cls(np.frombuffer(data, "<i8", num_levels, offset=8), bitmap)

    def to_bytes(self) -> bytes:
        header = len(self._level_words).to_bytes(8, "little")
        return header + self._level_words.tobytes() + self._bitmap.tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self._level_words.tolist()):
            positions = _hash_to_slots(keys[pending], level, num_words)
            word = word_offset + positions // 64
            mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            found = (self._bitmap[word] & mask) != 0
            ranks = self._bits_before[word] + np.bitwise_count(
                self._bitmap[word] & (mask - 1)
            )
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
            word_offset = word_offset + num_words
            if not len(pending):
                break
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    return (hash64(keys, level) % (64 * num_words)).astype(np.int64)
