"""A minimal perfect hash that keeps its keys, so that strangers are told from members."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vidpulse.llm.hashing import ODD, mixed, word_hashes

#: Places per key on each level, and levels before the few keys left are simply listed.
SPACE, LEVELS = 2, 40


def key_hashes(keys: pa.Array) -> np.ndarray:
    """A 64-bit hash of each key; keys are non-empty binary values without white space."""
    return word_hashes([b" ".join(keys.to_pylist())])[0]


class PerfectHash:
    """Numbers ``n`` distinct keys from 0 to ``n - 1``.

    On each level, every key left is hashed to a place. Those alone at theirs mark it and are done;
    the others go on to the next, smaller level. A key's number is the count of marks before its own.
    """

    def __init__(self, keys: pa.Array):
        hashes, left = key_hashes(keys), np.arange(len(keys))
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        order, done = [], 0
        while len(left) and len(self.levels) < LEVELS:
            size = SPACE * len(left)
            at = self._places(hashes[left], size)
            alone = np.bincount(at, minlength=size)[at] == 1
            marks = np.zeros(size, bool)
            marks[at[alone]] = True
            marks = np.packbits(marks)
            before = done + np.cumsum(np.bitwise_count(marks), dtype=np.int64) - np.bitwise_count(marks)
            order.append(left[alone][np.argsort(at[alone])])
            done += len(order[-1])
            left = left[~alone]
            self.levels.append((size, marks, before))
        self.keys = keys.take(pa.array(np.concatenate([*order, left]).astype(np.int64)))
        self.listed = len(left)

    def _places(self, hashes: np.ndarray, size: int, level: int | None = None) -> np.ndarray:
        step = (len(self.levels) if level is None else level) * ODD % (1 << 64)
        return (mixed(hashes + np.uint64(step)) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for values that are no keys. ``hashes`` are theirs."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (size, marks, before) in enumerate(self.levels):
            at = self._places(hashes[left], size, level)
            byte, shift = marks[at >> 3], (7 - (at & 7)).astype(np.uint8)
            hit = (byte >> shift & 1).astype(bool)
            earlier = np.bitwise_count(byte[hit].astype(np.uint16) >> (shift[hit] + 1).astype(np.uint16))
            found[left[hit]] = before[at[hit] >> 3] + earlier
            left = left[~hit]
        if self.listed and len(left):
            listed = pc.index_in(keys.take(pa.array(left)), self.keys[len(self) - self.listed :])
            found[left] = pc.fill_null(pc.add(listed, len(self) - self.listed), -1).to_numpy(zero_copy_only=False)
        member = np.flatnonzero(found >= 0)
        same = pc.equal(self.keys.take(pa.array(found[member])), keys.take(pa.array(member))).to_numpy(zero_copy_only=False)
        found[member[~same]] = -1
        return found
