"""A cuckoo filter over 64-bit hashes, filled and searched with numpy.

It answers "surely absent" or "perhaps present" from 16-bit fingerprints kept
in one of two buckets each, and unlike a Bloom filter it can forget a key.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
# Moves of a fingerprint to its other bucket before the filter counts as full.
MAX_ROUNDS = 500


class CuckooFilter:
    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for ``keys`` at a load of at most 80 %."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, keys) / (0.8 * SLOTS)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter that holds distinct ``hashes``, as large as it takes."""
        room = len(hashes)
        while not (made := cls.sized(room)).insert(hashes):
            room *= 2
        return made

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = np.maximum(hashes & np.uint64(0xFFFF), 1).astype(np.uint16)
        return fingerprints, (hashes >> np.uint64(20)).astype(np.int64) & (len(self.table) - 1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (fingerprints.astype(np.int64) * 0x5BD1E995 & (len(self.table) - 1))

    def insert(self, hashes: np.ndarray) -> bool:
        """Add keys that are not in the filter; False if it became full on the way."""
        prints, buckets = self._places(hashes)
        for turn in range(MAX_ROUNDS):
            for _ in range(2):
                for slot in range(SLOTS):
                    free = np.flatnonzero(self.table[buckets, slot] == 0)
                    _, first = np.unique(buckets[free], return_index=True)
                    placed = free[first]
                    self.table[buckets[placed], slot] = prints[placed]
                    prints, buckets = np.delete(prints, placed), np.delete(buckets, placed)
                buckets = self._other(buckets, prints)
            if not len(prints):
                return True
            _, first = np.unique(buckets, return_index=True)
            slot = (turn + buckets[first]) % SLOTS
            evicted = self.table[buckets[first], slot]
            self.table[buckets[first], slot] = prints[first]
            prints[first] = evicted
            buckets[first] = self._other(buckets[first], evicted)
        return False

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, buckets = self._places(hashes)
        return ((self.table[buckets] == prints[:, None]).any(1)
                | (self.table[self._other(buckets, prints)] == prints[:, None]).any(1))

    def delete(self, hashes: np.ndarray) -> None:
        """Forget keys that are in the filter."""
        prints, buckets = self._places(hashes)
        for fingerprint, home, other in zip(prints, buckets, self._other(buckets, prints)):
            for bucket in (home, other):
                if len(slot := np.flatnonzero(self.table[bucket] == fingerprint)):
                    self.table[bucket, slot[0]] = 0
                    break
