"""The reading rules as Spark expressions against a plain Python version,
on generated odd strings (made up for the test) and hand-picked edge cases."""

import datetime
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.functions import parse as P

WS = " \t\r\n"
EDGE = [
    None, "", " ", "\t\n", "0", "-0", "007", "12.5", "12.50", "12.505", "-3.1", "+3", "3.", ".5", "1e5", "1,299.00",
    "$24.00", " 12 ", "12\n", "abc", "NaN", "9223372036854775807", "9223372036854775808", "-9223372036854775808",
    "2024-02-29", "2023-02-29", "2023-02-30", "2024/03/15", "2024-3-05", " 2024-03-05 ", "15.03.2024", "2024-13-01",
    "9999999999999999.99", "99999999999999999.99",
]


def py_money(s):
    if s is None:
        return None
    t = s.strip(WS)
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", t):
        return None
    d = Decimal(t).quantize(Decimal("0.01"))
    return d if abs(d) < Decimal(10) ** 16 else None


def py_int(s):
    if s is None:
        return None
    t = s.strip(WS)
    if not re.fullmatch(r"-?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def py_date(s):
    if s is None:
        return None
    t = s.strip(WS)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return datetime.date(int(t[:4]), int(t[5:7]), int(t[8:]))
    except ValueError:
        return None


def samples(n=3000, seed=11):
    rng = random.Random(seed)
    alphabet = "0123456789-.,  \t$e+"
    out = list(EDGE)
    for _ in range(n):
        kind = rng.random()
        if kind < 0.4:
            out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))))
        elif kind < 0.7:
            out.append(f"{rng.randint(-999, 99999)}.{rng.randint(0, 999):0{rng.randint(1, 3)}d}")
        else:
            y, m, d = rng.randint(1990, 2030), rng.randint(0, 13), rng.randint(0, 32)
            out.append(f"{y:04d}-{m:02d}-{d:02d}")
    return out


def test_rules_match_plain_python(spark):
    values = samples()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select(
        "i", P.money("v").alias("m"), P.integer("v").alias("n"), P.date("v").alias("d"), P.is_missing("v").alias("miss")
    ).collect()
    for r in rows:
        v = values[r.i]
        assert r.m == py_money(v), (v, r.m)
        assert r.n == py_int(v), (v, r.n)
        assert r.d == py_date(v), (v, r.d)
        assert r.miss == (v is None or v.strip(WS) == ""), v


def test_boolean_is_exact(spark):
    df = spark.createDataFrame([(v,) for v in ["true", "false", "TRUE", " true", "yes", "1", None]], "v string")
    assert [r.b for r in df.select(P.boolean(F.col("v")).alias("b")).collect()] == [True, False, None, None, None, None, None]
