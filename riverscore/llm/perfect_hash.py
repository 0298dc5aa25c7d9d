"""Minimal perfect hashing of 64-bit keys, built and searched with array operations."""

from __future__ import annotations

import numpy as np

_ROUNDS = 64


def mix(keys: np.ndarray, salt: int) -> np.ndarray:
    """Scramble 64-bit keys; each ``salt`` gives an independent order."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct keys to the slots 0 to n - 1, each slot once.

    Keys that fall alone into a cell of the first table take it; the others
    move on to the next, smaller table. A key's slot is the number of taken
    cells before its own. A key that wasn't built in gets -1 or some slot, so
    callers compare what is stored there.
    """

    def __init__(self, keys: np.ndarray, room: float = 1.5) -> None:
        left = np.asarray(keys, dtype=np.uint64)
        self.levels: list[np.ndarray] = []
        placed = 0
        while len(left):
            if len(self.levels) == _ROUNDS:
                raise ValueError("keys of a perfect hash must be distinct")
            cells = max(8, int(room * len(left)))
            at = (mix(left, len(self.levels)) % np.uint64(cells)).astype(np.int64)
            alone = np.bincount(at, minlength=cells) == 1
            slots = np.where(alone, placed + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            placed += int(alone.sum())
            left = left[~alone[at]]

    @classmethod
    def stored(cls, levels: list[np.ndarray]) -> PerfectHash:
        """The hash with these ``levels``, built before."""
        table = cls(np.empty(0, dtype=np.uint64))
        table.levels = levels
        return table

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key."""
        keys = np.asarray(keys, dtype=np.uint64)
        found = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            if not len(open_):
                break
            at = (mix(keys[open_], level) % np.uint64(len(slots))).astype(np.int64)
            found[open_] = slots[at]
            open_ = open_[found[open_] < 0]
        return found
