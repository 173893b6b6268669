"""Split a corpus into shards of nearly equal bytes that keep equal texts together.

Documents are ordered by a hash of their text and cut into contiguous shards so
that the largest shard is as small as it can be. The atomic groups that a cut
may not split are all documents whose text hash shares its leading ``bits``
bits: equal texts always do, and there are at most ``2 ** bits`` groups, so
their sizes fit on one machine however large the corpus is.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.numbering import numbered
from cartwheel.session import stored

GROUP_BITS = 16


def farthest_cut(upto: list[int], done: int, capacity: int) -> int:
    """Where a shard that begins after ``done`` groups must end at the latest."""
    return bisect_right(upto, (upto[done - 1] if done else 0) + capacity)


def enough(upto: list[int], done: int, capacity: int, shards: int) -> bool:
    """Whether ``shards`` filled one after the other hold the groups after ``done``."""
    for _ in range(shards):
        done = farthest_cut(upto, done, capacity)
    return done == len(upto)


def smallest_capacity_cuts(sizes: list[int], shards: int) -> list[int]:
    """Number of groups before the end of each shard, in the contiguous
    partition whose largest shard is smallest.

    A binary search finds the smallest capacity that suffices. Within it, each
    shard ends as near to its even share of the rest as the others allow.
    """
    upto = list(accumulate(sizes))
    if not upto:
        return [0] * shards
    low, high = max(max(sizes), -(-upto[-1] // shards)), upto[-1]
    while low < high:
        middle = (low + high) // 2
        if enough(upto, 0, middle, shards):
            high = middle
        else:
            low = middle + 1
    cuts, done = [], 0
    for left in range(shards, 0, -1):
        start = upto[done - 1] if done else 0
        even = start + (upto[-1] - start) / left
        last = farthest_cut(upto, done, low)
        near = bisect_right(upto, even)
        if near < last and upto[near] - even < even - (upto[near - 1] if near else 0):
            near += 1
        done = near if near <= last and enough(upto, near, low, left - 1) else last
        cuts.append(done)
    return cuts


def shard_documents(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", bits: int = GROUP_BITS
) -> DataFrame:
    """One row per document: its id, ``size`` (UTF-8 bytes plus one),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (0, 1, ... in its shard).

    A null text counts as empty. Repeated rows each get a slot of their own in
    the same shard; documents without an id are placed like any other. An empty
    table gives no rows. Few or very large groups may leave shards empty.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - bits).alias("_bucket"),
        ),
        "sharding",
    )
    groups = sorted((r["_bucket"], r["size"]) for r in rows.groupBy("_bucket").agg(F.sum("size").alias("size")).collect())
    cuts = smallest_capacity_cuts([size for _, size in groups], shards)
    # The first bucket of each shard after the first; shards that stay empty begin beyond all.
    firsts = [groups[c][0] if c < len(groups) else 1 << bits for c in cuts[:-1]]
    shard = sum((F.when(F.col("_bucket") >= b, 1).otherwise(0) for b in firsts), F.lit(0))
    placed = rows.withColumn("shard", shard.cast("int"))
    return numbered(placed, "shard", [F.col(id_col), F.col("_bucket")], "slot").drop("_bucket")
