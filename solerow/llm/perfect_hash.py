"""A minimal perfect hash function over 64-bit keys, using about 3.3 bits per key.

The construction follows Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive
Key Sets" (2017): each level hashes keys into a bit array and passes colliding keys to the next,
smaller level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
"""

from __future__ import annotations

import numpy as np

CELLS_PER_KEY = 2
WORD = np.dtype("<u8")


def splitmix64(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective for a given seed."""
    mixed = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


class PerfectHash:
    """Maps a fixed set of n keys to the slots 0 to n - 1 without collisions."""

    def __init__(self, level_cells: list[int], words: np.ndarray):
        self._level_cells = level_cells
        self._words = words
        set_bits = np.bitwise_count(words).astype(np.int64)
        self._bits_before = np.cumsum(set_bits) - set_bits

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for the distinct values of ``keys``."""
        keys, levels = np.unique(keys), []
        while len(keys):
            n_cells = -(-CELLS_PER_KEY * len(keys) // 64) * 64
            cells = _hash_to_cells(keys, len(levels), n_cells)
            levels.append(np.bincount(cells, minlength=n_cells) == 1)
            keys = keys[~levels[-1][cells]]
        bits = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        )
        return cls([len(level) for level in levels], bits.view(WORD))

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        """Deserialize the output of ``to_bytes``."""
        words = np.frombuffer(data, WORD)
        header_size = 1 + int(words[0])
        return cls(words[1:header_size].tolist(), words[header_size:])

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and bit arrays as little-endian 64-bit words."""
        header = np.array([len(self._level_cells), *self._level_cells], WORD)
        return header.tobytes() + self._words.tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_cells in enumerate(self._level_cells):
            if not len(pending):
                break
            word_idx, bit_idx = np.divmod(
                level_offset + _hash_to_cells(keys[pending], level, n_cells), 64
            )
            mask = np.uint64(1) << bit_idx.astype(np.uint64)
            rank = self._bits_before[word_idx] + np.bitwise_count(
                self._words[word_idx] & (mask - 1)
            )
            is_set = (self._words[word_idx] & mask) != 0
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + n_cells
        return slots


def _hash_to_cells(keys: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    return (splitmix64(keys, level + 1) % np.uint64(n_cells)).astype(np.int64)
