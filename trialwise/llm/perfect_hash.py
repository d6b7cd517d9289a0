"""Minimal perfect hashing: n known strings at n slots, without gaps.

Strings try for a place of their own, level by level; those that share one go on
to the next level.  A bit marks every place taken, and a string's slot is the number
of marked places before its own.  Each slot stores its string, so that a string that
was never a key is told from those that were.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trialwise.llm.terms import string_hashes
from trialwise.llm.words import mix

#: Places of a level for each string that reaches it, and levels at most.
ROOM = 2
LEVELS = 24


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(hashes + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """``bits`` are the marked places of all levels, whose sizes are ``levels``;
    ``keys`` the stored strings by slot.  Strings that never got a place of their own
    (equal hashes) come last and are searched by name."""

    levels: np.ndarray
    bits: np.ndarray
    keys: pa.Array

    def __post_init__(self):
        self.rank = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])

    @classmethod
    def build(cls, keys: pa.Array) -> PerfectHash:
        hashes = string_hashes(keys)
        left, levels, marked, order = np.arange(len(keys)), [], [], []
        while len(left) and len(levels) < LEVELS:
            size = -(-len(left) * ROOM // 64) * 64
            place = _places(hashes[left], len(levels), size)
            alone = np.bincount(place, minlength=size)[place] == 1
            mark = np.zeros(size, bool)
            mark[place[alone]] = True
            order.append(left[alone][np.argsort(place[alone])])
            levels.append(size)
            marked.append(np.packbits(mark, bitorder="little"))
            left = left[~alone]
        slots = np.concatenate([*order, left]).astype(np.int64)
        bits = np.concatenate(marked).view(np.uint64) if marked else np.empty(0, np.uint64)
        return cls(np.array(levels, np.int64), bits, keys.take(pa.array(slots)))

    def slots(self, values: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The slot of every value, -1 for those that are no key."""
        slot = np.full(len(values), -1, np.int64)
        todo, begin = np.arange(len(values)), 0
        for level, size in enumerate(self.levels):
            place = begin + _places(hashes[todo], level, int(size))
            word, bit = place >> 6, (place & 63).astype(np.uint64)
            hit = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            slot[todo[hit]] = (self.rank[word] + np.bitwise_count(below))[hit]
            todo, begin = todo[~hit], begin + size
        placed = int(self.rank[-1])
        if placed < len(self.keys):
            found = pc.index_in(values.take(pa.array(todo)), self.keys.slice(placed)).to_numpy(zero_copy_only=False)
            slot[todo] = np.where(np.isnan(found), -1, found + placed)
        known = np.flatnonzero(slot >= 0)
        same = pc.equal(self.keys.take(pa.array(slot[known])), values.take(pa.array(known)))
        slot[known[~same.to_numpy(zero_copy_only=False)]] = -1
        return slot
