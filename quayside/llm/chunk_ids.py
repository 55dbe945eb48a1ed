"""Token ids of many small slices of text: each distinct slice is encoded once.

Slices are told apart by a 64-bit hash.  The ids of all known slices lie in one array, so
the ids of a whole block of text are gathered with a few numpy passes.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np


class ChunkIds:
    """``encode`` turns a list of UTF-8 slices into their ids.

    ``most`` bounds the slices remembered (about 200 bytes each); a full memory starts anew.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], most: int = 300_000):
        self.encode, self.most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.start, self.count = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.ids, self.used = np.zeros(1 << 18, np.uint32), 0

    def _learn(self, hashes: list[int], slices: list[bytes]) -> None:
        found = self.encode(slices)
        count = np.fromiter(map(len, found), np.int64, len(found))
        total, slot = int(count.sum()), len(self.slots)
        while self.used + total > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        while slot + len(found) > len(self.start):
            self.start, self.count = (np.concatenate((x, np.zeros_like(x))) for x in (self.start, self.count))
        self.ids[self.used:self.used + total] = np.fromiter(chain.from_iterable(found), np.uint32, total)
        self.count[slot:slot + len(found)] = count
        self.start[slot:slot + len(found)] = self.used + np.cumsum(count) - count
        self.used += total
        self.slots.update(zip(hashes, range(slot, slot + len(found))))

    def of(self, data: np.ndarray, start: np.ndarray, end: np.ndarray,
           hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all slices ``data[start:end]`` in a row, and how many each has."""
        different, first, slice_of = np.unique(hashes, return_index=True, return_inverse=True)
        keys = different.tolist()
        if len(self.slots) + len(keys) > self.most:
            self._forget()
        slots = list(map(self.slots.get, keys))
        if None in slots:
            new = [k for k, slot in enumerate(slots) if slot is None]
            at, raw = first[new], data.tobytes()
            self._learn([keys[k] for k in new], [raw[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())])
            slots = list(map(self.slots.__getitem__, keys))
        slot = np.array(slots, np.int64)[slice_of]
        count = self.count[slot]
        before = np.cumsum(count) - count
        place = np.arange(int(count.sum())) + np.repeat(self.start[slot] - before, count)
        return self.ids[place], count
