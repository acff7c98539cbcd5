"""A cuckoo filter: a compact set of keys that also supports deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
KICKS = 500


class CuckooFilter:
    """Set of 128-bit keys, each given as two signed 64-bit halves.

    A key is stored as 32 bits in one of two buckets of four slots.  A key
    that was added is always found; another one is found by mistake about once
    in 500 million lookups.  Adding a key twice stores it twice, so add and
    remove must come in pairs.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def for_keys(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for `keys` keys."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, keys) / (0.8 * SLOTS)))))
        return cls(np.zeros((buckets, SLOTS), np.uint32))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint32).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mark (never 0) and both buckets of each key."""
        marks = np.maximum(low.astype(np.int64).view(np.uint64) >> np.uint64(32), np.uint64(1)).astype(np.uint32)
        first = high.astype(np.int64).view(np.uint64) & np.uint64(len(self.table) - 1)
        return marks, first, self._other(first, marks)

    def _other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        spread = (marks.astype(np.uint64) * np.uint64(0x5BD1E995)) >> np.uint64(7)
        return (bucket ^ spread) & np.uint64(len(self.table) - 1)

    def contains(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(high, low)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(axis=1)

    def add(self, high: np.ndarray, low: np.ndarray) -> bool:
        """Add keys; False when the filter is too full, which leaves it unusable."""
        for mark, *places in zip(*self._places(high, low)):
            if not self._put(mark, places):
                return False
        return True

    def _put(self, mark: np.uint32, places: list[np.uint64]) -> bool:
        for place in places:
            free = np.flatnonzero(self.table[place] == 0)
            if len(free):
                self.table[place, free[0]] = mark
                return True
        place = places[1]
        for kick in range(KICKS):
            slot = kick % SLOTS
            mark, self.table[place, slot] = self.table[place, slot], mark
            place = self._other(np.array([place]), np.array([mark]))[0]
            free = np.flatnonzero(self.table[place] == 0)
            if len(free):
                self.table[place, free[0]] = mark
                return True
        return False

    def remove(self, high: np.ndarray, low: np.ndarray) -> None:
        """Remove keys that were added before."""
        for mark, *places in zip(*self._places(high, low)):
            for place in places:
                held = np.flatnonzero(self.table[place] == mark)
                if len(held):
                    self.table[place, held[0]] = 0
                    break
