"""Hot-key salting: same rows as a plain join, with the hot key spread."""

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.skew import SALT_BUCKETS, hot_keys, salted_join


@pytest.fixture(scope="module")
def frames(spark):
    # Made-up rows: key "a" holds almost every fact row; one fact key is null.
    fact = spark.createDataFrame([("a", i) for i in range(4000)] + [("b", 1), ("c", 2), (None, 3)], "k string, v long")
    dim = spark.createDataFrame([("a", "A"), ("b", "B"), ("z", "Z")], "k string, name string")
    return fact, dim


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_same_rows_as_plain_join(frames, how):
    fact, dim = frames
    cols = ["k", "v", "name"] if how in ("inner", "left") else ["k", "v"]
    got = sorted(map(tuple, salted_join(fact, dim, "k", how).select(*cols).collect()), key=str)
    want = sorted(map(tuple, fact.join(dim, "k", how).select(*cols).collect()), key=str)
    assert got == want


def test_hot_key_is_spread(spark, frames):
    fact, _ = frames
    assert [r.k for r in hot_keys(fact, "k").collect()] == ["a"]
    salts = fact.filter("k = 'a'").select(F.pmod(F.xxhash64("k", "v"), F.lit(SALT_BUCKETS)).alias("s")).distinct().count()
    assert salts == SALT_BUCKETS
