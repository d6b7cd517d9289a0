"""Word positions and hashes of Arrow text columns, for a whole batch at once.

Tasks that need words get them from the column's byte buffer with a few array
operations instead of a Python loop per document.  :func:`runs` cuts
incoming batches so that the arrays of one step stay small however long the
documents are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = b" \t\n\x0b\x0c\r"
#: The same and every ASCII character that is neither a letter nor a digit.
NON_ALNUM = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def runs(text: pa.Array, max_bytes: int = 1 << 21) -> list[tuple[int, int]]:
    """Row ranges with about ``max_bytes`` of text each; a longer document
    makes a range of its own."""
    if not len(text):
        return []
    run = np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False)) // max_bytes
    cuts = (np.flatnonzero(np.diff(run)) + 1).tolist()
    return list(zip([0, *cuts], [*cuts, len(text)]))


def plain(text: pa.Array) -> pa.Array:
    """The column with 64-bit offsets, and empty texts for NULLs."""
    return pc.fill_null(text.cast(pa.large_string()), "")


def slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches into :func:`runs` of rows, with ``column`` made plain."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        batch = batch.set_column(at, column, plain(batch.column(at)))
        for lo, hi in runs(batch.column(at)):
            yield batch.slice(lo, hi - lo)


def scored(score: Callable[[pa.Array], np.ndarray]):
    """A column function that applies ``score`` to texts run by run."""

    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            text = plain(batch)
            parts = [score(text.slice(lo, hi - lo)) for lo, hi in runs(text)]
            yield pa.array(np.concatenate(parts) if parts else np.empty(0), pa.float64())

    return F.arrow_udf(column, "double")


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset of every document (and the end)."""
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = text.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(kind: str, n: int) -> np.ndarray:
    have = _powers[kind]
    if len(have) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        size = 1 << (n - 1).bit_length()
        step = np.full(size, base & _MASK, np.uint64)
        step[0] = 1
        have = _powers[kind] = np.cumprod(step, dtype=np.uint64)
    return have


@dataclass
class Words:
    """Words of consecutive documents: byte positions, and per document the
    range ``first[i]:first[i + 1]`` of its words."""

    raw: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    @classmethod
    def over(cls, raw: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray | None = None) -> Words:
        """Words at known places."""
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _power("up", len(raw) + 1)[: len(raw)], out=sums[1:])
        return cls(raw, start, end, np.array([0, len(start)]) if first is None else first, sums)

    def hashes(self, length: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of its first ``length`` bytes."""
        end = self.end if length is None else np.minimum(self.end, self.start + length)
        return mix((self.sums[end] - self.sums[self.start]) * _power("down", len(self.sums))[self.start])

    def so_far(self, start: np.ndarray, size: np.ndarray, at: np.ndarray, more: np.ndarray) -> np.ndarray:
        """A 64-bit sum of what words hold before the bytes ``at``, of which each has ``size``,
        and of ``more`` for each word."""
        down = _power("down", len(self.sums))[start]
        return self.sums[at] * np.repeat(down, size) + np.repeat(more - self.sums[start] * down, size)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def document(self) -> np.ndarray:
        """The document of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def words(text: pa.Array, separators: bytes = WHITESPACE, lower: bool = True) -> Words:
    """Words are runs of bytes outside ``separators``; ``lower`` maps A-Z to a-z."""
    raw, offsets = text_bytes(text)
    if lower:
        raw = raw + ((raw - np.uint8(65)) < 26) * np.uint8(32)
    if separators == WHITESPACE:
        inside = (raw != 32) & ((raw - np.uint8(9)) > 4)
    else:
        inside = np.ones(256, bool)
        inside[np.frombuffer(separators, np.uint8)] = False
        inside = inside[raw]
    inside = np.concatenate([inside, [False]])
    edge = np.zeros(len(inside), bool)  # a document's first byte starts a word of its own
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    start = np.flatnonzero(inside & (edge | ~before))
    end = np.flatnonzero(before & (edge | ~inside))
    return Words.over(raw, start, end, np.searchsorted(start, offsets))


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the range of each document's.

    A document with fewer words has one shingle of all its words; one without
    words has none.
    """
    h = w.hashes()
    counts = w.counts()
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(first[-1]) + np.repeat(w.first[:-1] - first[:-1], n)
    left = np.repeat(w.first[1:], n) - at
    padded = np.concatenate([h, np.zeros(size, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        part = padded[at + k]
        part = np.where(left > k, part, np.uint64(0)) if (counts < size).any() else part
        out = mix(out * np.uint64(0x100000001B3) + part + np.uint64(k + 1))
    return out, first


def per_document(values: np.ndarray, first: np.ndarray, how=np.add, empty=0) -> np.ndarray:
    """Reduce the values of every document; ``empty`` where it has none."""
    n = np.diff(first)
    out = np.full((len(n), *values.shape[1:]), empty, values.dtype)
    if len(values):
        some = np.flatnonzero(n)
        out[some] = how.reduceat(values, first[some], axis=0)
    return out
