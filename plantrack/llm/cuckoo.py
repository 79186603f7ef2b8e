"""Cuckoo filters: small sets that answer "surely not" or "probably" and allow deletion."""

from __future__ import annotations

import numpy as np

from plantrack.llm.arrays import mix

BUCKETS, SLOTS, KICKS = 1 << 12, 4, 200


class CuckooFilter:
    """A stack of tables of 16-bit fingerprints; a new table opens when the others are full.

    Each key has two buckets in a table, either found from the other and the fingerprint, so
    that fingerprints can be moved to make room.
    """

    def __init__(self, data: bytes | None = None):
        tables = np.frombuffer(data or b"", np.uint16)
        self.tables = tables.reshape(-1, BUCKETS, SLOTS).copy()

    def to_bytes(self) -> bytes:
        return self.tables.tobytes()

    @staticmethod
    def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = mix(np.asarray(keys).astype(np.int64).view(np.uint64))
        mark = (keys >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)
        first = (keys % np.uint64(BUCKETS)).astype(np.int64)
        return mark.astype(np.uint16), first, CuckooFilter._other(first, mark)

    @staticmethod
    def _other(bucket, mark):
        return bucket ^ (mix(np.asarray(mark, np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, first, second = self._places(keys)
        found = np.zeros(len(mark), bool)
        for table in self.tables:
            found |= (table[first] == mark[:, None]).any(1) | (table[second] == mark[:, None]).any(1)
        return found

    def insert(self, keys: np.ndarray) -> None:
        for mark, first, second in zip(*self._places(keys)):
            if not any(self._place(table, mark, first, second) for table in self.tables[-1:]):
                self.tables = np.concatenate([self.tables, np.zeros((1, BUCKETS, SLOTS), np.uint16)])
                self._place(self.tables[-1], mark, first, second)

    def _place(self, table: np.ndarray, mark, first, second) -> bool:
        moved = []
        for bucket in (first, second):
            free = np.flatnonzero(table[bucket] == 0)
            if len(free):
                table[bucket, free[0]] = mark
                return True
        bucket = first
        for kick in range(KICKS):
            slot = (kick + int(mark)) % SLOTS
            moved.append((bucket, slot, table[bucket, slot]))
            table[bucket, slot], mark = mark, table[bucket, slot]
            bucket = self._other(bucket, mark)
            free = np.flatnonzero(table[bucket] == 0)
            if len(free):
                table[bucket, free[0]] = mark
                return True
        for bucket, slot, mark in reversed(moved):  # full: put everything back
            table[bucket, slot] = mark
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that were inserted before."""
        for mark, first, second in zip(*self._places(keys)):
            for table, bucket in ((t, b) for t in self.tables for b in (first, second)):
                slot = np.flatnonzero(table[bucket] == mark)
                if len(slot):
                    table[bucket, slot[0]] = 0
                    break
