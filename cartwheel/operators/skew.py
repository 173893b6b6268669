"""Joins that stay balanced when one key holds a large share of the rows.

A key is *hot* when it holds more than ``HOT_FRACTION`` of the fact side's
rows, so there are at most ``1 / HOT_FRACTION`` hot keys: that bound is what
makes broadcasting the hot-key list safe at any data size. Rows of hot keys
on the fact side are spread over ``SALT_BUCKETS`` salts by a hash of the row
(deterministic, so a recomputed task gives the same rows); the matching
dimension rows are copied once per salt. Rows without a key match nothing and
are spread the same way. Every other key keeps salt 0 and joins as usual. The hot keys are found by an exact count, so no
row is sampled or dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_FRACTION = 0.001
SALT_BUCKETS = 64
#: Keys are counted together in so many buckets first; only those of heavy buckets are counted one by one.
COUNT_BUCKETS = 1 << 16


def hot_keys(fact: DataFrame, key: str, fraction: float = HOT_FRACTION) -> DataFrame:
    """Keys holding more than ``fraction`` of the rows (at most 1/fraction).

    A hot key makes its hash bucket heavy. Counting the buckets shuffles a bounded number of
    partial counts, so a column of nearly unique keys is never shuffled."""
    total = fact.select(F.count(F.lit(1))).scalar()
    keys = fact.filter(F.col(key).isNotNull()).select(key, F.pmod(F.xxhash64(key), F.lit(COUNT_BUCKETS)).alias("_bucket"))
    heavy = keys.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > total * F.lit(fraction))
    keys = keys.join(F.broadcast(heavy.select("_bucket")), "_bucket", "left_semi")
    return keys.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > total * F.lit(fraction)).select(key)


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    dim_key: str | None = None,
    buckets: int = SALT_BUCKETS,
    fraction: float = HOT_FRACTION,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``fact.join(dim, fact[key] == dim[dim_key], how)`` with hot keys of
    ``fact`` spread over ``buckets`` tasks. ``how`` is one of inner, left,
    left_semi or left_anti (the fact side is kept whole in all of them).

    ``hot`` may give the hot keys (one column named ``key``), for instance
    counted once on the raw table the fact side was derived from; otherwise
    they are counted on ``fact``."""
    dim_key = dim_key or key
    hot_list = hot if hot is not None else hot_keys(fact, key, fraction)
    hot = F.broadcast(hot_list.select(F.col(key).alias("_hot_key")).distinct().withColumn("_hot", F.lit(True)))
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    f = (
        fact.join(hot, fact[key] == hot["_hot_key"], "left")
        .withColumn("_salt", F.when(F.col("_hot") | fact[key].isNull(), F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)).cast("int"))
        .drop("_hot", "_hot_key")
    )
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    d = (
        dim.join(hot, dim[dim_key] == hot["_hot_key"], "left")
        .withColumn("_dsalt", F.explode(copies))
        .drop("_hot", "_hot_key")
    )
    if dim_key == key:
        d = d.withColumnRenamed(key, "_dkey")
        cond = (f[key] == d["_dkey"]) & (f["_salt"] == d["_dsalt"])
        out = f.join(d, cond, how)
        drop = ["_salt"] if how in ("left_semi", "left_anti") else ["_salt", "_dsalt", "_dkey"]
        return out.drop(*drop)
    cond = (f[key] == d[dim_key]) & (f["_salt"] == d["_dsalt"])
    out = f.join(d, cond, how)
    drop = ["_salt"] if how in ("left_semi", "left_anti") else ["_salt", "_dsalt"]
    return out.drop(*drop)
