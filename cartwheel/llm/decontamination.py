"""Find and remove passages of evaluation benchmarks in training documents.

The benchmark's word n-grams are hashed into a set that every task receives;
documents are scanned window by window against it and each hit is confirmed on
the words themselves, so a hash collision never marks a clean document.

Only a benchmark of at most ``max_bytes`` of text is held at once. A larger one
is split by item into groups below that size, each scanned in its own pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm.words import LETTERS_AND_DIGITS, Words, hashed_words

WINDOW = 10
MAX_BYTES = 64 << 20
FILTER_BITS = 22


class WindowSet:
    """All windows of a set of benchmark items: n words each, or the whole item
    where it is shorter. Items without words have no window."""

    def __init__(self, ids: list[str | None], texts: list[str | None], n: int = WINDOW):
        self.ids = ids
        self.items: dict[tuple[int, int], dict[bytes, set[int]]] = defaultdict(lambda: defaultdict(set))
        for w in hashed_words(pa.array(texts, pa.string()), LETTERS_AND_DIGITS):
            for size in range(1, n + 1):
                at, grams = w.ngrams(size)
                if size < n:
                    short = w.counts()[w.row[at]] == size
                    at, grams = at[short], grams[short]
                for i, gram in zip(at.tolist(), grams.tolist(), strict=True):
                    self.items[size, gram][_key(w, i, size)].add(w.first + int(w.row[i]))
        self.items = {k: dict(v) for k, v in self.items.items()}
        self.sizes = sorted({size for size, _ in self.items})
        self.hashes = {s: np.array(sorted(g for size, g in self.items if size == s), np.uint64) for s in self.sizes}
        # A bit table over the leading hash bits settles most windows without a search.
        self.filter = {s: np.zeros(1 << FILTER_BITS, bool) for s in self.sizes}
        for s, h in self.hashes.items():
            self.filter[s][h >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, w: Words) -> tuple[np.ndarray, dict[int, set[int]]]:
        """Which words lie in an occurrence, and the items found in each row."""
        covered = np.zeros(len(w.hash) + 1, np.int64)
        found: dict[int, set[int]] = defaultdict(set)
        for size in self.sizes:
            at, grams = w.ngrams(size)
            maybe = self.filter[size][grams >> np.uint64(64 - FILTER_BITS)]
            at, grams = at[maybe], grams[maybe]
            near = np.minimum(np.searchsorted(self.hashes[size], grams), len(self.hashes[size]) - 1)
            same = self.hashes[size][near] == grams
            for i, gram in zip(at[same].tolist(), grams[same].tolist(), strict=True):
                items = self.items[size, gram].get(_key(w, i, size))
                if items:
                    covered[i] += 1
                    covered[i + size] -= 1
                    found[int(w.row[i])] |= items
        return np.cumsum(covered[:-1]) > 0, found


def _key(w: Words, i: int, size: int) -> bytes:
    """The words of a window, folded and joined by single spaces."""
    return b" ".join([w.data[a:b].tobytes() for a, b in zip(w.start[i : i + size], w.end[i : i + size])]).lower()


def window_sets(benchmark: DataFrame, item_col: str, text_col: str, n: int, max_bytes: int) -> list:
    """Broadcast window sets, each from at most about max_bytes of text."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-total // max_bytes) or 1
    group = F.pmod(F.xxhash64("item", "text"), F.lit(groups))
    spark = benchmark.sparkSession
    sets = []
    for g in range(groups):
        rows = items.where(group == g).collect()
        sets.append(spark.sparkContext.broadcast(WindowSet([r.item for r in rows], [r.text for r in rows], n)))
    return sets


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    n: int = WINDOW,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words inside any
    occurrence of a benchmark window), ``items`` (ids of the items found, as
    sorted strings) and ``spans`` (byte ranges of the hit words' runs).

    Null and empty texts have no words and no hits; repeated rows are scanned
    alike; an item without an id marks words but is not listed.
    """
    sets = window_sets(benchmark, item_col, item_text_col, n, max_bytes)
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType(
        [
            rows.schema[0],
            T.StructField("n_words", T.LongType()),
            T.StructField("n_hit", T.LongType()),
            T.StructField("items", T.ArrayType(T.StringType())),
            T.StructField("spans", span),
        ]
    )

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_scanned(w, sets) for w in hashed_words(batch.column(1), LETTERS_AND_DIGITS)]
            columns = [sum(x, []) for x in zip(*found, strict=True)] or [[], [], [], []]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            names = [batch.schema.names[0], "n_words", "n_hit", "items", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    return rows.mapInArrow(scan, schema)


def _scanned(w: Words, sets: list) -> tuple[list, list, list, list]:
    hit = np.zeros(len(w.hash), bool)
    items: list[set[str]] = [set() for _ in range(w.rows)]
    for s in sets:
        own, found = s.value.hits(w)
        hit |= own
        for row, numbers in found.items():
            items[row] |= {s.value.ids[i] for i in numbers if s.value.ids[i] is not None}
    spans: list[list[dict]] = [[] for _ in range(w.rows)]
    at = np.flatnonzero(hit)
    if len(at):
        breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(w.row[at]) > 0)) + 1
        for run in np.split(at, breaks):
            row = int(w.row[run[0]])
            begin = w.offsets[row]
            spans[row].append({"start": int(w.start[run[0]] - begin), "end": int(w.end[run[-1]] - begin)})
    return (
        w.counts().tolist(),
        np.bincount(w.row[at], minlength=w.rows).tolist(),
        [sorted(x) for x in items],
        spans,
    )


def remove_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    n: int = WINDOW,
    max_share: float = 0.5,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """The documents with every benchmark passage cut out of their text.

    Documents of which more than ``max_share`` of the words lie in such
    passages go entirely; all others keep their columns, and clean documents
    keep their text byte for byte.
    """
    sets = window_sets(benchmark, item_col, item_text_col, n, max_bytes)
    at = docs.columns.index(text_col)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = batch.column(at).to_pylist(), np.ones(len(batch), bool)
            for w in hashed_words(batch.column(at), LETTERS_AND_DIGITS):
                words, hits, _, spans = _scanned(w, sets)
                for row in np.flatnonzero(hits).tolist():
                    i = w.first + row
                    keep[i] = hits[row] <= max_share * words[row]
                    raw, last, parts = texts[i].encode(), 0, []
                    for s in spans[row]:
                        parts.append(raw[last : s["start"]])
                        last = s["end"]
                    texts[i] = b"\n".join([*parts, raw[last:]]).decode()
            field = batch.schema.field(at)
            batch = batch.set_column(at, field, pa.array(texts, field.type))
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(cut, docs.schema)
