"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("users", "products", "customer_orders", "order_items", "payments", "upload_files")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_match(spark_rows, duck_rows, tol=1e-9):
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if not math.isclose(x, float(y), rel_tol=tol, abs_tol=tol):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""


def check_against_sql(df, sql: str, root: str):
    con = duck(root)
    expected = con.sql(sql).fetchall()
    cols = [c for c in df.columns]
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    return rows_match(got, expected)
