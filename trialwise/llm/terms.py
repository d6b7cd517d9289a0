"""Terms of Arrow text columns: distinct strings, and which of them stands where.

Unlike hashes of words, distinct strings can't collide, so counts over them are
exact.  A run of documents is encoded at once, without a Python loop per document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from trialwise.llm.words import Words, text_bytes

#: Bytes of letters: A-Z, a-z and everything outside ASCII.
LETTERS = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
#: The same and the digits 0-9.
LETTERS_DIGITS = LETTERS | np.array([48 <= b < 58 for b in range(256)])


@dataclass
class Terms:
    """``values`` are the distinct terms, ``code`` the value of every occurrence, and
    ``first[i]:first[i + 1]`` the occurrences of document ``i``."""

    values: pa.Array
    code: np.ndarray
    first: np.ndarray

    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def terms(text: pa.Array, inside: np.ndarray) -> Terms:
    """Longest runs of bytes that are ``inside``, with A-Z as a-z, of a plain column
    (see :func:`trialwise.llm.words.plain`)."""
    raw, offsets = text_bytes(text)
    kept = np.concatenate([inside[raw], [False]])
    edge = np.zeros(len(kept), bool)
    edge[offsets] = True
    before = np.concatenate([[False], kept[:-1]])
    start = np.flatnonzero(kept & (edge | ~before))
    end = np.flatnonzero(before & (edge | ~kept))
    letters = raw[kept[:-1]]
    letters = letters + ((letters - np.uint8(65)) < 26) * np.uint8(32)
    ends = np.concatenate([[0], np.cumsum(end - start)])
    found = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    coded = found.dictionary_encode()
    return Terms(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), np.searchsorted(start, offsets))


def string_hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of every string of a plain column."""
    raw, offsets = text_bytes(values)
    return Words.over(raw, offsets[:-1], offsets[1:]).hashes()


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each occurs, in no order."""
    found = pa.array(keys).value_counts()
    return found.field("values").to_numpy(zero_copy_only=False), found.field("counts").to_numpy(zero_copy_only=False)
