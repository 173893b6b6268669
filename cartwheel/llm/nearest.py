"""Nearest neighbours by inner product, found by counting hash collisions.

Each vector is projected onto random lines, and every line keeps its vectors
sorted. A query opens a window around its own projection on every line and widens
all windows step by step, which has the effect of hashing anew with wider buckets
without building them. A vector that falls into enough of the windows is compared
with the query exactly.

The largest inner product becomes the smallest distance once every vector gets
one more component that brings it to the length of the longest one.

Vectors and queries are dealt into blocks, and each pair of blocks is searched on
its own, so no task holds more than one block of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

VECTOR_BLOCK = 1 << 15
QUERY_BLOCK = 1 << 13
LINES = 96
COLLISIONS = 53  # windows that a vector must fall into to be compared
RUNS = 256  # of each line's sorted array, so that a run's number takes a byte
FIRST_HALF_WIDTH = 0.3  # of the windows; the points lie within 1 of the origin
WIDEN = 1.15
# A search ends once it has compared this many vectors for each neighbour asked
# for, and this share of the block.
EACH = 30
SHARE = 0.08


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def matrix(table: pa.Table, column: str) -> np.ndarray:
    values = table.column(column).combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, longest: float, k: int):
    """The k nearest of a block's vectors for each query: query ids, vector ids
    and inner products. Equal products prefer the smaller id.

    Every line's sorted array is cut into RUNS equal runs, the finest buckets;
    a window takes whole runs. The windows of a query widen until enough of the
    block has been compared, or its k best vectors are surely nearer than those
    that share too few windows.
    """
    axes = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, LINES))
    rest = np.sqrt(np.maximum(0, 1 - (vectors / longest) ** 2 @ np.ones(vectors.shape[1])))
    spots = (vectors / longest) @ axes[:-1] + np.outer(rest, axes[-1])
    order = np.argsort(spots, axis=0)
    run = np.empty((LINES, len(ids)), np.uint8)  # of each vector on each line
    for i in range(LINES):
        run[i, order[:, i]] = np.arange(len(ids)) * RUNS // len(ids)
    heads = np.take_along_axis(spots, order[np.arange(RUNS) * len(ids) // RUNS], 0).T.copy()
    norms = np.linalg.norm(queries, axis=1)
    centres = (queries / norms[:, None]) @ axes[:-1]
    found, step = [], 0
    for q, centre in enumerate(centres):
        scores = np.full(len(ids), -np.inf)
        compared, step = 0, max(step - 1, 0)  # begin a little narrower than the query before
        while True:
            half = FIRST_HALF_WIDTH * WIDEN**step
            inside = windows(run, heads, centre, half) >= COLLISIONS
            new = np.flatnonzero(inside & (scores == -np.inf))
            scores[new] = vectors[new] @ queries[q]
            compared += len(new)
            sure = (1 - half**2 / 2) * norms[q] * longest
            if compared >= min(EACH * k + SHARE * len(ids), len(ids)) or np.count_nonzero(scores >= sure) > k:
                break
            step += 1
        at = np.flatnonzero((scores > -np.inf) & (ids != query_ids[q]))
        best = at[np.lexsort((ids[at], -scores[at]))[:k]]
        found.append((np.full(len(best), query_ids[q]), ids[best], scores[best]))
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def windows(run: np.ndarray, heads: np.ndarray, centre: np.ndarray, half: float) -> np.ndarray:
    """In how many lines' windows around ``centre`` each vector lies."""
    first = np.maximum((heads < (centre - half)[:, None]).sum(1) - 1, 0).astype(np.uint8)
    last = np.maximum((heads <= (centre + half)[:, None]).sum(1) - 1, 0).astype(np.uint8)
    hits, shifted, inside = np.zeros(run.shape[1], np.uint8), np.empty(run.shape[1], np.uint8), np.empty(run.shape[1], bool)
    for own, a, size in zip(run, first, last - first, strict=True):
        # Unsigned: runs before the window wrap around and lie beyond its size.
        np.less_equal(np.subtract(own, a, out=shifted), size, out=inside)
        np.add(hits, inside.view(np.uint8), out=hits)
    return hits


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    vector_block: int = VECTOR_BLOCK,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query by largest inner product:
    ``query_id``, ``rank`` (from 1), the vector's id and ``score``.

    The row with the query's own id is no candidate. Vectors that are null,
    empty, zero or hold null or non-finite components take no part, nor do rows
    without an id; repeated rows count once. Vectors of different lengths are
    never compared. All candidates are returned where there are fewer than k.
    """
    def clean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
        rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
        return rows.withColumn("width", F.size("vector"))

    rows, asked = clean(vectors), clean(queries)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    size = rows.agg(F.count("*").alias("n"), F.max(length).alias("longest")).first()
    slots = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-size.n // vector_block), 1)
    groups = max(-(-asked.count() // query_block), -(-slots // blocks))
    longest = size.longest or 1.0
    key = ["width", "block", "group"]
    left = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    )
    right = asked.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    )
    kind = vectors.schema[id_col].dataType
    schema = T.StructType([T.StructField("query_id", kind), T.StructField(id_col, kind), T.StructField("score", T.DoubleType())])

    def search(own: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(own) or not len(asking):
            columns = [[], [], []]
        else:
            ids = own.column("id").to_numpy()
            columns = search_block(ids, matrix(own, "vector"), asking.column("id").to_numpy(), matrix(asking, "vector"), longest, k)
        kinds = [own.schema.field("id").type] * 2 + [pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=schema.names)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (
        left.groupBy(*key)
        .cogroup(right.groupBy(*key))
        .applyInArrow(search, schema)
        .distinct()
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", id_col, "score")
    )
