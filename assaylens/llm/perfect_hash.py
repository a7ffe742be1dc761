"""Minimal perfect hash function based on BBHash (Limasset et al., SEA 2017).

Keys are hashed into a bit array, and each collision-free key sets its bit. Colliding keys are rehashed into a smaller
array at the next level. A key's slot is the rank of its bit (the number of set bits before it), so ``n`` keys map to
exactly the slots ``0`` to ``n - 1``, using just over three bits per key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from assaylens.llm.arrays import hash_rows

NO_SLOT = -1
_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, stored as the packed ``bits`` of all levels and each level's size in bits."""

    bits: bytes
    level_sizes: Sequence[int]

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for distinct keys, given as rows of unsigned 64-bit integers."""
        levels = []
        while len(keys):
            size = _BITS_PER_KEY * len(keys)
            positions = _positions(keys, len(levels), size)
            is_singleton = np.bincount(positions, minlength=size) == 1
            if not is_singleton.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("The keys of a perfect hash must be distinct")
            levels.append(is_singleton)
            keys = keys[~is_singleton[positions]]
        bits = np.concatenate([np.empty(0, bool), *levels])
        return cls(np.packbits(bits).tobytes(), [len(level) for level in levels])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the original key set gets an arbitrary slot or ``NO_SLOT``."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.full(len(keys), NO_SLOT)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = level_offset + _positions(keys[pending], level, size)
            is_set = bits[positions]
            slots[pending[is_set]] = ranks[positions[is_set]]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (hash_rows(keys, level + 1) % np.uint64(size)).view(np.int64)
