"""Cuckoo filter over 64-bit keys: set membership with deletion, in bulk."""

from __future__ import annotations

import numpy as np

SLOTS = 4


class CuckooFilter:
    """Each key leaves a 16-bit tag in one of two buckets of four slots.
    ``contains`` may say yes for a key that was never added (about one in
    8,000), never no for one that was. Keys are added once each; ``remove``
    must only be given keys that were added."""

    def __init__(self, capacity: int, table: np.ndarray | None = None):
        if table is None:
            buckets = 1 << max(2, int(np.ceil(np.log2(max(capacity, 1) / (SLOTS * 0.8)))))
            table = np.zeros((buckets, SLOTS), np.uint16)
        self.table = table

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter that holds ``keys``, doubled in size until all fit."""
        size = max(len(keys), 1)
        while True:
            made = cls(size)
            if made.add(keys):
                return made
            size *= 2

    @classmethod
    def load(cls, raw: bytes) -> CuckooFilter:
        return cls(0, np.frombuffer(raw, np.uint16).reshape(-1, SLOTS).copy())

    def dump(self) -> bytes:
        return self.table.tobytes()

    def _tags(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.astype(np.uint64)
        tags = (keys >> np.uint64(48)).astype(np.int64) % 65535 + 1
        return tags, (keys & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, tags: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return (bucket ^ (tags * 0x5BD1E995)) & (len(self.table) - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        tags, bucket = self._tags(keys)
        here = (self.table[bucket] == tags[:, None]).any(axis=1)
        return here | (self.table[self._other(tags, bucket)] == tags[:, None]).any(axis=1)

    def add(self, keys: np.ndarray, rounds: int = 500) -> bool:
        """Adds ``keys``; False when the filter is too full to hold them all
        (its content is then undefined, and it must be rebuilt larger)."""
        tags, bucket = self._tags(keys)
        for turn in range(rounds):
            if not len(tags):
                return True
            # One tag for each bucket a round: into a free slot, or in place of
            # another tag, which then goes on to its other bucket.
            place, first = np.unique(bucket, return_index=True)
            later = np.ones(len(tags), bool)
            later[first] = False
            free = self.table[place] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), turn % SLOTS)
            out = self.table[place, slot].astype(np.int64)
            self.table[place, slot] = tags[first]
            moved = out > 0
            tags, bucket = (
                np.concatenate((tags[later], out[moved])),
                np.concatenate((bucket[later], self._other(out, place)[moved])),
            )
        return not len(tags)

    def remove(self, keys: np.ndarray) -> None:
        for tag, bucket in zip(*self._tags(keys)):
            for b in (bucket, self._other(tag, bucket)):
                at = np.flatnonzero(self.table[b] == tag)
                if len(at):
                    self.table[b, at[0]] = 0
                    break
