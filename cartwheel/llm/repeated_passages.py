"""Find fuzzy passages that a document shares with an earlier one.

Short runs of words, the smallest hash of every few neighbours, serve as seeds. Each
seed is linked to the document before that has it too, so the links of a passage found
in many documents form a line and never pair them all. The links between two
documents are chained in order, weighing their gaps. Only for chains that reach far enough
are the words around them fetched and aligned, to find where the passage
really begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm.words import LETTERS_AND_DIGITS, Words, hashed_words
from cartwheel.operators.skew import SALT_BUCKETS, hot_keys
from cartwheel.session import stored

SEED_WORDS = 5
SEED_WINDOW = 4  # a run of 8 equal words always holds a common seed
LEAST_SEEDS = 2  # of a chain worth aligning
GAP_COST = 0.2  # of a word skipped in either text between two matches
REACH = 256  # words fetched on either side of a chain
LEAST_WORDS = 40
LEAST_EQUAL = 0.8
MARGIN = 40
STRICT, LENIENT = 3, 4  # what an equal word gains, before its place in either text is taken off
BLOCK = 256  # words of either text aligned at once
BALANCE_SAMPLE = 0.02  # of the documents, read to see which seeds need splitting


def seeds(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and hash of the k-mers that are smallest among some neighbours, and
    whether the row had the same one before. In a stretch that repeats itself, a
    k-mer seen a few words before is left out."""
    at, grams = w.ngrams(SEED_WORDS)
    row, best, chosen = w.row[at], grams.copy(), np.arange(len(at))
    for n in range(1, min(SEED_WINDOW, len(at))):
        less = (row[n:] == row[:-n]) & (grams[n:] < best[:-n])
        best[:-n][less] = grams[n:][less]
        chosen[:-n][less] = np.flatnonzero(less) + n
    chosen = np.unique(chosen)
    at, grams, row = at[chosen], grams[chosen], row[chosen]
    order = np.lexsort((at, grams, row))
    again = np.zeros(len(at), bool)
    again[1:] = (np.diff(row[order]) == 0) & (np.diff(grams[order]) == 0)
    near = again.copy()
    near[1:] &= np.diff(at[order]) < 2 * SEED_WORDS
    order, again = order[~near], again[~near]
    by_place = np.argsort(order)
    return at[order[by_place]], grams[order[by_place]], again[by_place]


class PrefixBest:
    """Fenwick tree: the best (score, match) among positions up to a given one."""

    def __init__(self, size: int):
        self.best: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)

    def add(self, at: int, entry: tuple[float, int]) -> None:
        at += 1
        while at < len(self.best):
            self.best[at] = max(self.best[at], entry)
            at += at & -at

    def upto(self, at: int) -> tuple[float, int]:
        found = (-np.inf, -1)
        while at > 0:
            found = max(found, self.best[at])
            at -= at & -at
        return found


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """The best chains of ordered matches (here, there).

    A match may follow another that lies before it in both texts; what it gains is
    its words less the cost of the words skipped. Since that cost is a sum over both
    positions, the best predecessor is a prefix maximum.
    """
    matches = sorted(set(matches))
    ranks = {y: i for i, y in enumerate(sorted({y for _, y in matches}))}
    tree, score, before = PrefixBest(len(ranks)), [], []
    waiting: list[int] = []
    for i, (x, y) in enumerate(matches):
        while waiting and matches[waiting[0]][0] < x:
            j = waiting.pop(0)
            tree.add(ranks[matches[j][1]], (score[j] + GAP_COST * sum(matches[j]), j))
        best, j = tree.upto(ranks[y])
        best -= GAP_COST * (x + y)
        score.append(SEED_WORDS + max(best, 0))
        before.append(j if best > 0 else -1)
        waiting.append(i)
    followed, out = set(), []
    for i in sorted(range(len(matches)), key=lambda i: -score[i]):
        if i in followed:
            continue
        at, chain = i, []
        while at >= 0 and at not in followed:
            followed.add(at)
            chain.append(matches[at])
            at = before[at]
        out.append(chain[::-1])
    return out


def equal_run(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences have in common from their start."""
    size = min(len(a), len(b))
    differ = np.flatnonzero(a[:size] != b[:size])
    return int(differ[0]) if len(differ) else size


def small_edit(a: np.ndarray, b: np.ndarray) -> tuple[int, int] | None:
    """The fewest words to skip in either sequence before SEED_WORDS equal ones."""
    here, there = (x[: 2 * SEED_WORDS].tobytes() for x in (a, b))  # two bytes a word
    for skipped in range(1, SEED_WORDS + 1):
        for i in range(skipped + 1):
            j = skipped - i
            words = here[2 * i : 2 * (i + SEED_WORDS)]
            if len(words) == 2 * SEED_WORDS and words == there[2 * j : 2 * (j + SEED_WORDS)]:
                return i, j
    return None


def go_on(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sequences share two words in a row. Without them no alignment
    gains anything beyond a mismatch."""
    here, there = (x.tolist() for x in (a, b))
    return not set(zip(here, here[1:])).isdisjoint(zip(there, there[1:]))


def aligned(a: np.ndarray, b: np.ndarray, gain: int = STRICT) -> tuple[int, int, int]:
    """Best alignment from the start of two sequences: its ends and equal words.

    An equal word gains ``gain`` - 2 and a skipped one costs one; the alignment ends where the
    score stays more than MARGIN below its best. The longest common
    subsequences of all beginnings are found for one word of b at a time, each of
    the bits of a number standing for a word of a.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    size = -(-len(a) // 8)
    every = left = (1 << len(a)) - 1  # bits cleared where the subsequence grows
    rows = []
    for word in b.tolist():
        same = left & places.get(word, 0)
        left = (left + same | left - same) & every
        rows.append(left.to_bytes(size, "little"))
    bits = np.frombuffer(b"".join(rows), np.uint8).reshape(len(b), size)
    equal = np.cumsum(1 - np.unpackbits(bits, axis=1, count=len(a), bitorder="little"), axis=1, dtype=np.int16)
    score = gain * equal - np.arange(1, len(a) + 1, dtype=np.int16) - np.arange(1, len(b) + 1, dtype=np.int16)[:, None]
    top = score.max(axis=1)
    lost = np.maximum.accumulate(np.maximum(top, 0)) - top > MARGIN
    if lost.any():
        score = score[: lost.argmax()]
    j, i = divmod(int(score.argmax()), len(a))
    return (i + 1, j + 1, int(equal[j, i])) if score[j, i] > 0 else (0, 0, 0)


def extension(a: np.ndarray, b: np.ndarray, gain: int) -> tuple[int, int, int]:
    """How far two sequences stay alike from their start, and their equal words.

    Equal stretches and small edits are walked through; only where those end is a
    block of either sequence aligned, so time and memory stay linear in the length.
    """
    i = j = equal = 0
    while True:
        run = equal_run(a[i:], b[j:])
        i, j, equal = i + run, j + run, equal + run
        rest = a[i : i + BLOCK], b[j : j + BLOCK]
        if edit := small_edit(*rest):
            i, j = i + edit[0], j + edit[1]
            continue
        x, y, more = aligned(*rest, gain) if go_on(*rest) else (0, 0, 0)
        if not more:
            return i, j, equal
        i, j, equal = i + x, j + y, equal + more


def region_passages(a_words: bytes, b_words: bytes, a: tuple[int, ...], b: tuple[int, ...]) -> list[tuple[int, int, int, int, int]]:
    """Ranges and equal words of all passages around the matches of a chain.

    Only matches beyond the last passage found are extended. One that reaches back
    over that whole passage takes its place.
    """
    own, source = (np.frombuffer(x, np.uint16) for x in (a_words, b_words))
    out: list[tuple[int, int, int, int, int]] = []
    last = (0, 0, 0, 0, 0)
    for x, y in zip(a, b, strict=True):
        if x + SEED_WORDS <= last[1]:
            continue
        for gain in (STRICT, LENIENT):  # a short passage may reach over a much edited stretch
            before = extension(own[last[0] : x][::-1], source[last[2] : y][::-1], gain)
            after = extension(own[x:], source[y:], gain)
            new = (x - before[0], x + after[0], y - before[1], y + after[1], before[2] + after[2])
            if new[1] - new[0] >= LEAST_WORDS:
                break
        if new[1] - new[0] >= LEAST_WORDS and new[4] >= LEAST_EQUAL * max(new[1] - new[0], new[3] - new[2]):
            if out and new[0] <= out[-1][0]:
                out.pop()
            out.append(new)
        last = new
    return out


def linked_seeds(places: DataFrame, hot: DataFrame) -> DataFrame:
    """``id``, ``at``, ``source_id`` and ``source_at`` of every seed that an earlier
    document has, taking the last such document.

    The rows of ``hot`` seeds are spread by id. The first of each share finds its source
    among the first of the others.
    """

    def sourced(rows: DataFrame, *keys: str | Column) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("id", "at")
        place = F.when(~F.col("again"), F.struct("id", "at"))
        before = F.last(place, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
        rows = rows.withColumn("before", F.when(~F.col("again"), F.struct(before.alias("place"))))
        return rows.withColumn("source", F.last("before", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))["place"]).drop("before")

    places = places.join(F.broadcast(hot.withColumn("hot", F.lit(True))), "seed", "left")
    places = places.withColumn("share", F.when(F.col("hot"), F.pmod(F.xxhash64("id"), F.lit(SALT_BUCKETS))))
    found = stored(sourced(places, "seed", "share").where("source is not null or hot"), "repeated-passages")
    rest = sourced(found.where("source is null").drop("source"), "seed")
    both = found.where("source is not null").select("id", "at", "source").union(rest.where("source is not null").select("id", "at", "source"))
    return both.select("id", "at", F.col("source.id").alias("source_id"), F.col("source.at").alias("source_at"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage found in an earlier document: the document's id,
    ``start_word`` and ``end_word``, ``source_id`` with ``source_start`` and
    ``source_end``, and ``equal_words``.

    A passage has at least LEAST_WORDS words, LEAST_EQUAL of them equal. Earlier
    means a smaller id. Words are runs of letters and digits with A-Z folded. Rows
    without an id and null or short texts give no passage; repeated rows count once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    id_kind = rows.schema["id"].dataType
    kind = id_kind.simpleString()

    def read_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in hashed_words(batch.column(1), LETTERS_AND_DIGITS):
                at, grams, again = seeds(w)
                first = np.searchsorted(w.row, np.arange(w.rows))
                ids = batch.column(0).take(pa.array(w.first + w.row[at]))
                columns = [ids, pa.array(grams.view(np.int64)), pa.array((at - first[w.row[at]]).astype(np.int32)), pa.array(again)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "seed", "at", "again"])

    def read_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in hashed_words(batch.column(1), LETTERS_AND_DIGITS):
                ends = np.searchsorted(w.row, np.arange(w.rows + 1))
                short = w.hash.astype(np.uint16)  # enough to compare the words of two passages
                words = [short[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(w.first, w.rows), pa.array(words, pa.binary())], names=["id", "words"])

    def places(texts: DataFrame) -> DataFrame:
        return texts.mapInArrow(read_seeds, f"id {kind}, seed long, at int, again boolean")

    # The sample only decides how work is spread; every seed of every text is linked.
    hot = stored(hot_keys(stored(places(rows.sample(BALANCE_SAMPLE, seed=1)), "repeated-passages"), "seed"), "repeated-passages")
    matches = linked_seeds(places(rows), hot).where("id > source_id").groupBy("id", "source_id")
    matches = matches.agg(F.collect_set(F.struct("at", "source_at")).alias("matches")).where(F.size("matches") >= LEAST_SEEDS)

    def chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, found = [], []
            for i, own in enumerate(batch.column(2).to_pylist()):
                for c in chains([(m["at"], m["source_at"]) for m in own]):
                    if len(c) >= LEAST_SEEDS:
                        owner.append(i)
                        found.append(tuple(zip(*c, strict=True)))
            ids = [batch.column(c).take(pa.array(owner, pa.int64())) for c in (0, 1)]
            places = [pa.array([f[side] for f in found], pa.list_(pa.int32())) for side in (0, 1)]
            yield pa.RecordBatch.from_arrays([*ids, *places], names=["id", "source_id", "a", "b"])

    pairs = stored(matches.mapInArrow(chain, f"id {kind}, source_id {kind}, a array<int>, b array<int>"), "repeated-passages")

    def around(words: str, matches: str) -> Column:
        """The words, of two bytes each, around the matches of a chain."""
        start, end = F.greatest(F.element_at(matches, 1) - REACH, F.lit(0)), F.element_at(matches, -1) + SEED_WORDS + REACH
        return F.struct(start.alias("start"), F.substring(words, 2 * start + 1, 2 * (end - start)).alias("words"))

    words = rows.mapInArrow(read_words, f"id {kind}, words binary").dropDuplicates(["id"])
    for own, matched in (("id", "a"), ("source_id", "b")):
        side = words.select(F.col("id").alias(own), "words")
        pairs = pairs.join(side, own).withColumn(f"{matched}_words", around("words", matched)).drop("words")
    pairs = pairs.select("id", "source_id", "a_words", "b_words", "a", "b")
    names = [id_col, "source_id", "start_word", "end_word", "source_start", "source_end", "equal_words"]
    schema = T.StructType([T.StructField(n, id_kind if i < 2 else T.IntegerType()) for i, n in enumerate(names)])

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, found = [], []
            known: dict[tuple, list] = {}  # copies of a document meet the same words again
            for i, r in enumerate(batch.to_pylist()):
                here, there = r["a_words"]["start"], r["b_words"]["start"]
                region = r["a_words"]["words"], r["b_words"]["words"], tuple(x - here for x in r["a"]), tuple(y - there for y in r["b"])
                if region not in known:
                    known[region] = region_passages(*region)
                owner += [i] * len(known[region])
                found += [(a + here, b + here, c + there, d + there, equal) for a, b, c, d, equal in known[region]]
            ids = [batch.column(c).take(pa.array(owner, pa.int64())) for c in (0, 1)]
            ends = [pa.array(c, pa.int32()) for c in (zip(*found, strict=True) if found else [[]] * 5)]
            yield pa.RecordBatch.from_arrays([*ids, *ends], names=names)

    return pairs.mapInArrow(align, schema).distinct()
