"""Stretches of text that repeat one piece over and over.

A run is a stretch of words that consists of at least four copies of its first
``period`` words, the last copy possibly cut, and that no neighbour prolongs.

Short periods are found by comparing every word with the one a period later. Longer
ones are searched at doubling scales t = 8, 16, 32, ... Each scale selects positions
from the words around them alone: i is selected if the hash of t words that is smallest
between i and i + t stands at one of the two ends. The copies of a run therefore have
the same positions selected, and two neighbouring selected positions with equal words
around them propose their distance as a period. Parts that are already known to repeat
a much shorter piece select nothing; their runs were found before.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.words import Words, hashed_words, mixed, powers

LEAST_LENGTH = 6
LEAST_COPIES = 4
FIRST_SCALE = 8
NOTHING = np.uint64(2**64 - 1)

#: Words are runs of anything but ASCII white space; case matters.
AS_WRITTEN = np.arange(1, 257, dtype=np.uint16)
AS_WRITTEN[[0x20, *range(0x09, 0x0E)]] = 0

RESULT = "runs array<struct<start: long, length: long, period: long>>, longest struct<start: long, length: long, period: long>, collapsed string"


def word_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``runs``, ``longest`` and ``collapsed`` for every row of ``docs``.

    ``runs`` lists start (word number from 0), length and period in words, by start and
    period. ``longest`` is the run with most copies (then the earliest, then the one of
    the shortest period), null if there is none. ``collapsed`` is the text with one copy
    left of each run and single spaces between words. A null text is empty; repeated
    rows are handled one by one and other columns are ignored. A text is held whole by
    one task.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch[1], AS_WRITTEN):
                yield _described(batch[0].slice(words.first, words.rows), words, key)

    rows = docs.select(key, text)
    return rows.mapInArrow(search, f"`{key}` {rows.schema[key].dataType.simpleString()}, {RESULT}")


def _described(keys: pa.Array, words: Words, key: str) -> pa.RecordBatch:
    first = np.concatenate([[0], np.cumsum(words.counts())])
    start, length, period = find_runs(words.hash, first)
    row = np.searchsorted(first, start, "right") - 1
    edge = np.zeros(first[-1] + 1, np.int64)
    np.add.at(edge, start + period, 1)
    np.add.at(edge, start + length, -1)
    kept = np.cumsum(edge) == 0

    struct = pa.StructArray.from_arrays([pa.array(start - first[row]), pa.array(length), pa.array(period)], ["start", "length", "period"])
    offsets = np.searchsorted(row, np.arange(words.rows + 1)).astype(np.int32)
    order = np.lexsort((period, start, -length / period, row))
    best = np.full(words.rows, -1)
    best[row[order[::-1]]] = order[::-1]

    data, texts = words.data.tobytes(), []
    touched = np.zeros(words.rows, bool)
    touched[row] = True
    for i, some in enumerate(touched.tolist()):
        own = data[words.offsets[i] : words.offsets[i + 1]].split()
        texts.append(b" ".join(compress(own, kept[first[i] : first[i + 1]].tolist()) if some else own))
    return pa.RecordBatch.from_arrays(
        [
            keys,
            pa.ListArray.from_arrays(pa.array(offsets), struct),
            struct.take(pa.array(best, mask=best < 0)),
            pa.array(texts, pa.binary()).cast(pa.string()),
        ],
        [key, "runs", "longest", "collapsed"],
    )


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in several texts, by start and period.

    ``words`` are the words' hashes, ``first`` the number of each text's first word,
    followed by the number of all words.
    """
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = np.concatenate([np.empty((0, 3), np.int64), *(_short(words, row, q) for q in range(1, FIRST_SCALE))])
    up, down = powers(len(words) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)])])

    def hashes(at: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Hash of ``size`` words from each place."""
        return (total[at + size] - total[at]) * down[at]

    last = first[row + 1] if len(row) else row
    scale = FIRST_SCALE
    sizes = np.diff(first)
    while len(sizes) and sizes.max() >= LEAST_COPIES * scale:
        found = np.concatenate([found, _long(row, first, last, sizes, scale, hashes, found)])
        scale *= 2
    # Of several periods of one stretch, the shortest counts.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    again = (found[1:, :2] == found[:-1, :2]).all(axis=1)
    found = found[np.concatenate([[True], ~again])[: len(found)]]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    return found[:, 0], found[:, 1], found[:, 2]


def _short(words: np.ndarray, row: np.ndarray, period: int) -> np.ndarray:
    """Runs of one short period."""
    if len(words) <= period:
        return np.empty((0, 3), np.int64)
    equal = np.zeros(len(words) - period + 2, bool)
    equal[1:-1] = (words[:-period] == words[period:]) & (row[:-period] == row[period:])
    start, end = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2).T
    length = end - start + period
    long = length >= max(LEAST_LENGTH, LEAST_COPIES * period)
    return np.stack([start[long], length[long], np.full(long.sum(), period)], 1)


def _long(row, first, last, sizes, scale, hashes, found) -> np.ndarray:
    """Runs with periods from ``scale`` to twice that, less one."""
    at = np.flatnonzero((sizes >= LEAST_COPIES * scale)[row])
    at = at[at + scale <= last[at]]
    code = np.full(len(row) + 2 * scale, NOTHING)
    code[at] = mixed(hashes(at, scale)) >> np.uint64(1)
    edge = np.zeros(len(row) + 1, np.int64)
    known = found[(found[:, 2] * LEAST_COPIES <= scale) & (found[:, 1] >= scale)]
    np.add.at(edge, known[:, 0], 1)
    np.add.at(edge, known[:, 0] + known[:, 1] - scale + 1, -1)
    code[: len(row)][np.cumsum(edge[:-1]) > 0] = NOTHING

    least, width = code, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    at = at[at + 2 * scale <= last[at]]
    least = np.minimum(least[at], code[at + scale])
    at = at[(least != NOTHING) & ((least == code[at]) | (least == code[at + scale]))]

    around = mixed(hashes(at, 2 * scale))
    order = np.lexsort((at, around, row[at]))
    at, around = at[order], around[order]
    apart = at[1:] - at[:-1]
    pair = np.flatnonzero((around[1:] == around[:-1]) & (row[at[1:]] == row[at[:-1]]) & (apart >= scale) & (apart < 2 * scale))
    left, period = at[pair], apart[pair]
    right = left + period

    after = _furthest(last[left] - right, lambda n: hashes(left, n) == hashes(right, n))
    before = _furthest(left - first[row[left]], lambda n: hashes(left - n, n) == hashes(right - n, n))
    runs = np.stack([left - before, before + period + after, period], 1)
    return np.unique(runs[runs[:, 1] >= LEAST_COPIES * period], axis=0)


def _furthest(most: np.ndarray, holds) -> np.ndarray:
    """The largest number up to ``most`` for which ``holds``, which holds for all smaller ones."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        good = holds(middle)
        low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
    return low
