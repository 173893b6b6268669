"""Group documents whose sets of word n-grams are nearly equal (Jaccard similarity).

The join is exact. It rests on one fact: a set of n shingles has at most
``n - need`` shingles, ``need`` being the required share of n, that a partner
lacks. In any fixed order of shingles, two partners therefore share one within
the first ``n - need + 1`` of either, and k shared ones within the first
``n - need + k``.

1. Equal sets are joined by their fingerprint; from here on each set counts once.
2. Of the shingles whose hash lies below a bound, those found in no other set are
   counted. A set with more than ``n - need`` of them has no partner, which
   settles most documents that are not near copies.
3. In a large corpus, many shingles of unrelated texts coincide by chance, but hardly
   ever all those of one small range of hashes. The other sets are therefore divided
   into such ranges. A set with more ranges that no other set has alike than two similar
   sets can have shingles apart has no partner either.
4. The sets that remain order their shingles from rare to frequent. Each picks how
   far to lengthen its prefix, and so how many shared shingles to ask for, by the
   estimated cost of its candidates.
5. In every list of sets with a common prefix shingle, all are compared with the
   most typical one first. Sets that are then still in different groups are compared
   with each other, unless what is known of both rules a link out. A large group of
   near copies thus takes few more comparisons than it has members, and no link
   between groups is lost.

Before two sets are fetched and compared, their marks are. Every shingle flips one of
256 bits of its set's marks. Bits that differ between two sets are then no more than the
shingles that only one of them has, so too many of them rule a link out for certain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import connected
from cartwheel.llm.words import SPACE_SEPARATED, hashed_words, mixed
from cartwheel.session import stored

MOST_SHARED = 8  # longest extension of a prefix
SECOND = np.uint64(0x2545F4914F6CDD1D)
BITS = 1 << 25  # of the table that picks rows without a shuffle
MARKS = ("m0", "m1", "m2", "m3")  # 64 bits each


def marks_of(grams: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """The marks of each set, whose hashes stand between two ``ends``."""
    bit, part = np.uint64(1) << (grams & np.uint64(63)), (grams >> np.uint64(6)) & np.uint64(3)
    some = np.diff(ends) > 0
    marks = np.zeros((len(MARKS), len(some)), np.uint64)
    if some.any():
        for i in range(len(MARKS)):
            marks[i, some] = np.bitwise_xor.reduceat(np.where(part == i, bit, np.uint64(0)), ends[:-1][some])
    return list(marks.view(np.int64))


def most_apart(n: np.ndarray | Column, percent: int) -> np.ndarray | Column:
    """Most shingles that only one of two similar sets has, one of them having n."""
    return n * (100 - percent) / percent


def ranges_of(grams: np.ndarray, ends: np.ndarray, percent: int) -> tuple[pa.ListArray, pa.ListArray]:
    """Fingerprints of each set's shingles within equal ranges of hashes.

    The number of ranges follows the size of the set. The second list holds those for the
    numbers of ranges that similar sets of other sizes have, so that any two can be matched.
    """
    n = np.diff(ends)

    def halvings(n: np.ndarray) -> np.ndarray:
        return np.ceil(np.log2(1.5 * most_apart(n, percent) + 2)).astype(np.int64)

    own, least, most = halvings(n), halvings(n * percent / 100), halvings(n * 100 / percent)
    row, value = np.repeat(np.arange(len(n)), n), mixed(grams ^ SECOND)
    found = [(row[:0], value[:0], row[:0] > 0)]
    for times in range(least.min(initial=1), most.max(initial=0) + 1):
        at = np.flatnonzero(((least <= times) & (times <= most))[row])
        if len(at):
            part = grams[at] >> np.uint64(64 - times)
            first = np.flatnonzero(np.concatenate([[True], (row[at][1:] != row[at][:-1]) | (part[1:] != part[:-1])]))
            of = row[at][first]
            found.append((of, mixed(np.add.reduceat(value[at], first) + np.uint64(times)), own[of] == times))
    of, sums, same = map(np.concatenate, zip(*found, strict=True))
    order = np.argsort(of, kind="stable")
    lists = []
    for chosen in (order[same[order]], order[~same[order]]):
        starts = np.searchsorted(of[chosen], np.arange(len(n) + 1)).astype(np.int32)
        lists.append(pa.ListArray.from_arrays(pa.array(starts), pa.array(sums[chosen].view(np.int64))))
    return lists[0], lists[1]


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, size: int, below: float, percent: int | None = None) -> DataFrame:
    """Per document ``id``, ``n`` (distinct shingles), ``key`` and ``key2`` (a
    fingerprint of the set), its marks, and ``tokens``: its shingles' hashes, as far as
    they lie in the lowest ``below`` of all hashes. With a ``percent``, also the
    fingerprints of its ``ranges`` and ``other_ranges``."""
    bound = np.uint64(min(int(below * 2**64), 2**64 - 1))

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in hashed_words(batch.column(1), SPACE_SEPARATED):
                at, grams = w.ngrams(size)
                row, few = w.row[at], np.flatnonzero((w.counts() > 0) & (w.counts() < size))
                if len(few):  # the whole sequence is the only shingle
                    first = np.searchsorted(w.row, few)
                    whole = [mixed(np.array([hash_of(w.hash[a : a + n])]))[0] for a, n in zip(first, w.counts()[few])]
                    row, grams = np.concatenate([row, few]), np.concatenate([grams, np.array(whole, np.uint64)])
                order = np.lexsort((grams, row))
                row, grams = row[order], grams[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
                row, grams = row[new], grams[new]
                ends = np.searchsorted(row, np.arange(w.rows + 1))
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (grams, mixed(grams ^ SECOND))]
                keys = [pa.array((s[ends[1:]] - s[ends[:-1]]).view(np.int64)) for s in sums]
                low = grams <= bound
                kept = np.concatenate([[0], np.cumsum(low)])[ends].astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(kept), pa.array(grams[low].view(np.int64)))
                ids = batch.column(0).slice(w.first, w.rows)
                columns = [ids, pa.array(np.diff(ends)), *keys, *map(pa.array, marks_of(grams, ends)), tokens]
                columns += ranges_of(grams, ends, percent) if percent else []
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "key", "key2", *MARKS, "tokens", *ranges])

    ranges = ["ranges", "other_ranges"] if percent else []
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    lists = ", ".join(f"{c} array<long>" for c in ["tokens", *ranges])
    return rows.mapInArrow(sets, f"id {kind}, n long, key long, key2 long, {', '.join(f'{m} long' for m in MARKS)}, {lists}")


def hash_of(words: np.ndarray) -> np.uint64:
    """Hash of a sequence shorter than a shingle; its length counts."""
    total = np.uint64(len(words))
    with np.errstate(over="ignore"):
        for h in words:
            total = total * np.uint64(0x9E3779B97F4A7C15) + h
    return total


def need(n: Column, percent: int) -> Column:
    """Least number of shingles that a set of n shares with a similar one."""
    return F.ceil(n * percent / F.lit(100))


def possible(sets: DataFrame, percent: int) -> DataFrame:
    """``key`` of the sets whose ``tokens`` leave room for a partner."""
    tokens = sets.select("key", F.explode("tokens").alias("token"))
    alone = tokens.groupBy("token").agg(F.min("key").alias("key"), F.max("key").alias("last")).where("key = last")
    alone = alone.groupBy("key").agg(F.count("*").alias("alone"))
    each = sets.where("n > 0").groupBy("key").agg(F.first("n").alias("n"))
    return each.join(alone, "key", "left").where(
        F.coalesce("alone", F.lit(0)) <= F.col("n") - need(F.col("n"), percent)
    ).select("key")


def still_possible(sets: DataFrame, percent: int) -> DataFrame:
    """``key`` of the sets whose ``ranges`` leave room for a partner."""
    own = sets.select("key", F.explode("ranges").alias("range"), F.lit(True).alias("own"))
    ranges = own.union(sets.select("key", F.explode("other_ranges"), F.lit(False)))
    alone = ranges.groupBy("range").agg(F.min("key").alias("key"), F.max("key").alias("last"), F.max("own").alias("own"))
    alone = alone.where("own and key = last").groupBy("key").agg(F.count("*").alias("alone"))
    each = sets.where("n > 0").select("key", "n").distinct()
    return each.join(alone, "key", "left").where(F.coalesce("alone", F.lit(0)) <= most_apart(F.col("n"), percent)).select("key")


def picked(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """The rows whose ``column`` is one of the single column ``values``, and few others.

    Rows are picked where they are stored, without a shuffle. What is sent to every task
    is a table of bits, whose size has a bound however many values there are.
    """

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(BITS))

    marks = values.select(place(values.columns[0]).alias("_at")).groupBy(F.expr("_at div 64").alias("_word"))
    marks = marks.agg(F.expr("bit_or(shiftleft(1L, cast(_at % 64 as int)))").alias("_marks"))
    found = rows.withColumn("_at", place(column)).withColumn("_word", F.expr("_at div 64")).join(F.broadcast(marks), "_word")
    return found.where(F.getbit("_marks", (F.col("_at") % 64).cast("int")) == 1).select(*rows.columns)


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """One row per set and prefix shingle: ``token``, ``key``, ``n``, ``asks``
    (shared prefix shingles to ask for), ``rare`` (shingles of no other set) and marks."""
    tokens = sets.select("key", "n", F.explode("tokens").alias("token"))
    shared = stored(tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1"), "similar-texts")
    lists = tokens.join(shared, "token").groupBy("key", "n").agg(F.array_sort(F.collect_list(F.struct("sets", "token"))).alias("known"))
    lists = lists.withColumn("rare", F.col("n") - F.size("known"))
    lists = lists.withColumn("room", F.col("n") - need(F.col("n"), percent) + 1 - F.col("rare")).where("room > 0")

    def prefix(k: int | Column) -> Column:
        return F.slice("known", 1, F.greatest(F.col("room") + k - 1, F.lit(0)).cast("int"))

    def cost(k: int) -> Column:
        # Reading the lists of a longer prefix, then comparing sets met k times.
        entries = F.aggregate(prefix(k), F.lit(0).cast("long"), lambda s, x: s + x["sets"])
        return F.struct((entries + entries / k * F.col("n") / 16).alias("cost"), F.lit(k).alias("asks"))

    lists = lists.withColumn("asks", F.array_min(F.array(*[cost(k) for k in (1, 2, 4, MOST_SHARED)]))["asks"])
    lists = lists.withColumn("known", prefix(F.col("asks")))
    lists = lists.select("key", "n", "asks", "rare", "known.token").join(sets.select("key", *MARKS), "key")
    return lists.select("key", "n", "asks", "rare", *MARKS, F.explode("token").alias("token"))


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``both``, the number of shared shingles, and ``total`` to pairs ``a``, ``b``."""
    a, b = (sets.select(F.col("key").alias(x), F.col("tokens").alias(f"{x}_tokens")) for x in "ab")
    both, total = F.size(F.array_intersect("a_tokens", "b_tokens")), F.size("a_tokens") + F.size("b_tokens")
    return pairs.join(a, "a").join(b, "b").select("a", "b", both.alias("both"), total.alias("total"))


def near_copy_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets connected by similar pairs."""
    similar = F.col("both") * (100 + percent) >= F.col("total") * percent
    fits = (F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * percent) & (F.col("key") != F.col("other"))
    differing = sum((F.bit_count(F.col(m).bitwiseXOR(F.col(f"other_{m}"))) for m in MARKS), F.lit(0))

    def near(apart: Column) -> Column:
        """Whether sets with at least so many shingles apart may still be similar."""
        return apart * (100 + percent) <= (F.col("n") + F.col("other_n")) * (100 - percent)

    entries = stored(prefixes(sets, percent), "similar-texts")
    typical = entries.groupBy("token").agg(F.count("*").alias("sets"), F.min(F.struct("rare", "key", "n", *MARKS)).alias("best"))
    typical = typical.where("sets > 1").select("token", F.col("best.key").alias("other"), *[F.col(f"best.{c}").alias(f"other_{c}") for c in ("n", *MARKS)])
    typical = stored(typical, "similar-texts")
    first = entries.join(typical, "token").where(fits & near(differing)).select(F.col("key").alias("a"), F.col("other").alias("b")).distinct()
    first = stored(compared(first, sets), "similar-texts")
    links = first.where(similar).select("a", "b")

    groups = connected(links).withColumnRenamed("node", "key")
    common = first.select(F.col("a").alias("key"), F.col("b").alias("other"), F.col("both").alias("common"))
    entries = entries.join(typical.select("token", "other"), "token").join(groups, "key", "left").join(common, ["key", "other"], "left")
    entries = entries.withColumn("root", F.coalesce("root", "key"))
    entries = entries.withColumn("common", F.when(F.col("key") == F.col("other"), F.col("n")).otherwise(F.col("common")))
    entries = stored(entries, "similar-texts")
    main = entries.where("key = other").select("token", F.col("root").alias("main"))
    others = entries.join(main, "token").where("root != main").drop("main", "other")
    partner = entries.drop("other").withColumnsRenamed({c: f"other_{c}" for c in ("n", "asks", "root", "rare", "common", *MARKS)})
    partner = partner.withColumnRenamed("key", "other")
    # Two sets differ at least in the shingles that no other set has, and in as many
    # of the typical set's shingles as one has more of them than the other.
    apart = F.col("rare") + F.col("other_rare") + F.coalesce(F.abs(F.col("common") - F.col("other_common")), F.lit(0))
    met = others.join(partner, "token").where(fits & near(F.greatest(apart, differing)) & (F.col("root") != F.col("other_root")))
    met = met.select("token", F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b"), F.least("asks", "other_asks").alias("asks"))
    met = met.distinct().groupBy("a", "b").agg(F.count("*").alias("shared"), F.first("asks").alias("asks"))
    met = met.where("shared >= asks").select("a", "b")
    return links.union(compared(met, sets).where(similar).select("a", "b"))


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the
    smallest id among all documents it is linked with, directly or through others.

    Two documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100. Words are separated by ASCII
    white space and A-Z are folded. A text with fewer words is one shingle; one
    without words is linked with nothing, as is a row without an id. Repeated
    rows are returned as often as they occur.
    """
    below = 1.7 * (1 - percent / 100)
    all_sets = stored(shingle_sets(docs, id_col, text_col, size, below), "similar-texts")
    keys = possible(all_sets, percent)
    chosen = all_sets.join(keys, "key", "left_semi").groupBy("key", "key2").agg(F.min("id").alias("id")).where("id is not null")
    # Both selections may let other sets pass, which does no harm: these find no partner.
    texts = picked(docs.select(id_col, text_col).where(F.col(id_col).isNotNull()), id_col, chosen.select("id"))
    sets = stored(shingle_sets(texts, id_col, text_col, size, 1.0, percent), "similar-texts")
    sets = picked(sets.select("key", "n", *MARKS, "tokens"), "key", still_possible(sets, percent))
    sets = stored(sets.dropDuplicates(["key"]), "similar-texts")
    groups = connected(near_copy_links(sets, percent))

    each = all_sets.where("n > 0").groupBy("key", "key2").agg(F.min("id").alias("least"))
    each = each.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    each = stored(each, "similar-texts")
    joined = each.join(groups.select("root").distinct(), "root", "left_semi").groupBy("root").agg(F.min("least").alias("joined"))
    each = stored(each.join(joined, "root", "left").select("key", "key2", F.coalesce("joined", "least").alias("least")), "similar-texts")
    component = F.when(F.col("id").isNotNull(), F.coalesce("least", "id")).alias("component_id")
    rows = all_sets.select("id", "n", "key", "key2").join(each, ["key", "key2"], "left")
    return rows.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component)
