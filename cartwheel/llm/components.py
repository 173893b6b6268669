"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import stored


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node that occurs in ``links`` (``a``,
    ``b``); the root is the smallest node that can be reached.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. Both are
    plain aggregations, keep components whole, and flatten long chains in
    logarithmically many rounds.
    """
    edges = stored(links.select("a", "b").where("a != b").distinct(), "components")
    before = None
    while True:
        edges = stored(_hooked(_hooked(edges, larger=True), larger=False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    root = edges.groupBy(F.greatest("a", "b").alias("node")).agg(F.min(F.least("a", "b")).alias("root"))
    return root.union(root.select(F.col("root").alias("node"), "root").distinct())


def _hooked(edges: DataFrame, larger: bool) -> DataFrame:
    ends = edges.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    if larger:  # every node sees all neighbours
        seen = ends.select(F.col("low").alias("node"), F.col("high").alias("other")).union(ends.select("high", "low"))
    else:  # every node sees its smaller neighbours
        seen = ends.select(F.col("high").alias("node"), F.col("low").alias("other"))
    best = seen.groupBy("node").agg(F.least("node", F.min("other")).alias("best"))
    moved = seen.where(F.col("other") > F.col("node")) if larger else seen
    pairs = moved.join(best, "node").select(F.col("other").alias("a"), F.col("best").alias("b"))
    if not larger:
        pairs = pairs.union(best.select(F.col("node").alias("a"), F.col("best").alias("b")))
    return pairs.where("a != b").distinct()
