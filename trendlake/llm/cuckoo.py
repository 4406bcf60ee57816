"""Cuckoo filters: which keys a set may hold, in two bytes a key, with deletions.

A key leaves a 16-bit mark in one of two buckets of four places.  A mark that
finds both full pushes another one to that one's second bucket.  A held key is
always reported; one that isn't held is reported by mistake about once in
8,000 times.  Only keys that were added may be removed, since others can share
their marks.
"""

from __future__ import annotations

import numpy as np

PLACES = 4
MOVES = 500


class CuckooFilter:
    """A filter over 64-bit hashes of keys."""

    def __init__(self, buckets: int, marks: bytes = b"", rest: bytes = b""):
        """A filter of ``buckets`` (a power of two) buckets, empty or with the state that :meth:`state` gave."""
        self.marks = np.frombuffer(marks or bytes(2 * PLACES * buckets), np.uint16).reshape(buckets, PLACES).copy()
        self.rest = np.frombuffer(rest, np.int64)  # marks that found no place, with their buckets

    def state(self) -> tuple[bytes, bytes]:
        return self.marks.tobytes(), self.rest.tobytes()

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """The second bucket of marks in ``buckets``; from that one, the first."""
        spread = marks.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(24)
        return buckets ^ (spread & np.uint64(len(self.marks) - 1)).astype(np.int64)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mark and both buckets of each hash."""
        marks = np.maximum((hashes >> np.uint64(48)).astype(np.uint16), np.uint16(1))
        first = (hashes & np.uint64(len(self.marks) - 1)).astype(np.int64)
        return marks, first, self._other(marks, first)

    def _without_place(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return np.minimum(buckets, self._other(marks, buckets)) << 16 | marks

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash, whether the filter may hold it."""
        marks, first, second = self._places(hashes)
        found = (self.marks[first] == marks[:, None]) | (self.marks[second] == marks[:, None])
        return found.any(axis=1) | np.isin(self._without_place(marks, first), self.rest)

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes, each of which the filter doesn't hold."""
        marks, buckets, second = self._places(hashes)
        left = self._settle(marks, buckets)
        marks, buckets = marks[left], second[left]
        chance = np.random.default_rng(len(hashes))
        for _ in range(MOVES):
            left = self._settle(marks, buckets)
            marks, buckets = marks[left], buckets[left]
            if not len(marks):
                return
            full, pushing = np.unique(buckets, return_index=True)  # one mark for each full bucket
            place = chance.integers(0, PLACES, len(full))
            pushed = self.marks[full, place]
            self.marks[full, place] = marks[pushing]
            marks[pushing], buckets[pushing] = pushed, self._other(pushed, full)
        self.rest = np.append(self.rest, self._without_place(marks, buckets))

    def _settle(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Put marks into free places of their buckets; returns the numbers of those that found none."""
        order = np.argsort(buckets, kind="stable")
        bucket = buckets[order]
        turn = np.arange(len(order)) - np.searchsorted(bucket, bucket)
        free = self.marks[bucket] == 0
        chosen = free & (np.cumsum(free, axis=1) == turn[:, None] + 1)
        fits = chosen.any(axis=1)
        self.marks[bucket[fits], chosen[fits].argmax(axis=1)] = marks[order[fits]]
        return order[~fits]

    def remove(self, hashes: np.ndarray) -> None:
        """Remove hashes, each of which was added."""
        marks, first, second = self._places(hashes)
        while len(marks):
            both = np.concatenate([self.marks[first], self.marks[second]], axis=1) == marks[:, None]
            place = both.argmax(axis=1)
            at = np.where(place < PLACES, first, second) * PLACES + place % PLACES
            found = both.any(axis=1)
            cleared, whose = np.unique(at[found], return_index=True)  # equal marks are cleared one by one
            self.marks.reshape(-1)[cleared] = 0
            for code in self._without_place(marks, first)[~found]:
                self.rest = np.delete(self.rest, np.flatnonzero(self.rest == code)[:1])
            left = np.delete(np.flatnonzero(found), whose)
            marks, first, second = marks[left], first[left], second[left]
