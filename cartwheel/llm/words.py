"""Vectorised word and word n-gram hashing over Arrow string columns.

Texts are handled as UTF-8 bytes. A 256-entry table says which bytes belong to
words and folds A-Z to a-z; everything else separates words. Hashes are 64-bit
polynomial hashes with a final mix, computed for a whole slice of documents at
once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SLICE_BYTES = 1 << 20


def byte_table(separators: set[int]) -> np.ndarray:
    """Folded byte value plus one for word bytes, 0 for separators."""
    table = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint16) + 1
    table[sorted(separators)] = 0
    return table


#: Words are runs of anything but ASCII white space.
SPACE_SEPARATED = byte_table({0x20, *range(0x09, 0x0E)})
#: Words are runs of letters and digits: ASCII ones and everything beyond ASCII.
LETTERS_AND_DIGITS = byte_table(
    {b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122)}
)


@dataclass
class Words:
    """The words of the rows ``first`` to ``first + rows - 1`` of a column."""

    first: int
    rows: int
    data: np.ndarray  # the texts' bytes, one after the other
    offsets: np.ndarray  # byte range of each row in data
    row: np.ndarray  # row of each word, counted from first
    start: np.ndarray  # byte range of each word in data
    end: np.ndarray
    hash: np.ndarray
    running: np.ndarray  # hash of all bytes up to each one

    def counts(self) -> np.ndarray:
        """Words of each row."""
        return np.bincount(self.row, minlength=self.rows)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word index and hash of every run of n words within a row."""
        if len(self.hash) < n:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = np.zeros(len(self.hash) - n + 1, np.uint64)
        for j in range(n):
            total = total * BASE + self.hash[j : j + len(total)]
        at = np.flatnonzero(self.row[: len(total)] == self.row[n - 1 :])
        return at, mixed(total[at])

    def heads(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the words longer than ``size`` bytes, and hash of that many first bytes."""
        at = np.flatnonzero(self.end - self.start > size)
        start = self.start[at]
        return at, mixed((self.running[start + size] - self.running[start]) * powers(len(self.data) + 1)[1][start])


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, kept for later calls."""
    global _powers
    if len(_powers[0]) < n:
        n = 1 << (n - 1).bit_length()
        _powers = tuple(
            np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b, np.uint64)]))
            for b in (BASE, BASE_INVERSE)
        )
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hashed_words(texts: pa.Array, table: np.ndarray) -> Iterator[Words]:
    """Words of a string column, in slices of about a megabyte of whole rows.

    Null texts have no words. A text longer than a slice makes its own slice.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    column = texts.cast(pa.large_string()).fill_null("")
    _, where, values = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        own = offsets[first : last + 1]
        yield _words(first, data[own[0] : own[-1]], own - own[0], table)
        first = last


def _words(first: int, data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    value = table[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = value > 0
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | opens[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | opens[1:])) + 1
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value * up[: len(data)], out=total[1:])
    return Words(
        first=first,
        rows=len(offsets) - 1,
        data=data,
        offsets=offsets,
        row=np.searchsorted(offsets, start, "right") - 1,
        start=start,
        end=end,
        hash=mixed((total[end] - total[start]) * down[start]),
        running=total,
    )
