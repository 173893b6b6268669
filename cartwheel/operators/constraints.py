"""Declared constraints of the shop tables as set-based checks.

Every check returns violation rows ``(table_name, rule, column_name,
row_key, value)`` over all raw rows. Each check is one pass over a table
(an ``explode`` of the failing column names) or an aggregate; foreign keys
first reduce the child's references to distinct values, anti-join those
against the parent keys, and only then find the rows that hold a dangling
reference, so a hot reference never meets a large join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import parse as P
from cartwheel.operators.skew import salted_join
from cartwheel.schema import FOREIGN_KEYS, SHOP_TABLES, SPECS, VIOLATION_COLUMNS

BOOLEAN_DOMAIN = ("true", "false")


def _violations(df: DataFrame, table: str, rule: str, column: Column, row_key: Column, value: Column) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        column.cast("string").alias("column_name"),
        row_key.cast("string").alias("row_key"),
        value.cast("string").alias("value"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _failing(columns: list[str], test) -> Column:
    """Names of the columns of a row that fail ``test``, as an array."""
    return F.array_compact(F.array(*[F.when(test(c), F.lit(c)) for c in columns]))


def not_null(raw: DataFrame, table: str) -> DataFrame:
    spec = SPECS[table]
    exploded = raw.select(F.col(spec.key).alias("_k"), F.explode(_failing(list(spec.columns), P.is_missing)).alias("_c"))
    return _violations(exploded, table, "not_null", F.col("_c"), F.col("_k"), F.lit(None)).distinct()


def cast_failures(raw: DataFrame, table: str) -> DataFrame:
    spec = SPECS[table]
    kinds = [(c, "money") for c in spec.money] + [(c, "integer") for c in spec.integer] + [(c, "date") for c in spec.date]
    if not kinds:
        return _violations(raw.limit(0), table, "cast", F.lit(None), F.lit(None), F.lit(None))
    pairs = F.array_compact(
        F.array(*[F.when(P.unparseable(kind, c), F.struct(F.lit(c).alias("c"), F.col(c).alias("v"))) for c, kind in kinds])
    )
    exploded = raw.select(F.col(spec.key).alias("_k"), F.explode(pairs).alias("_p"))
    return _violations(exploded, table, "cast", F.col("_p.c"), F.col("_k"), F.col("_p.v")).distinct()


def primary_key(raw: DataFrame, table: str) -> DataFrame:
    key = SPECS[table].key
    counts = raw.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return _violations(counts, table, "primary_key", F.lit(key), F.col(key), F.col("_n"))


def unique_email(raw_users: DataFrame) -> DataFrame:
    pairs = raw_users.filter(P.is_present("email")).select("email", "user_id").distinct()
    shared = pairs.groupBy("email").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("email")
    rows = salted_join(pairs, shared, "email", "left_semi")
    return _violations(rows, "users", "unique", F.lit("email"), F.col("user_id"), F.col("email"))


def domain(raw: DataFrame, table: str) -> DataFrame:
    frames = []
    for c in SPECS[table].boolean:
        bad = raw.filter(P.is_present(c) & ~F.col(c).isin(*BOOLEAN_DOMAIN))
        frames.append(_violations(bad, table, "domain", F.lit(c), F.col(SPECS[table].key), F.col(c)))
    return union_all(frames).distinct()


def foreign_keys(raw: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for fk in FOREIGN_KEYS:
        child, parent = raw[fk.child], raw[fk.parent]
        refs = child.filter(P.is_present(fk.column)).select(F.col(fk.column).alias("_ref"))
        parents = parent.select(F.col(fk.parent_column).alias("_ref")).distinct()
        dangling = refs.distinct().join(parents, "_ref", "left_anti")
        rows = salted_join(child, dangling, fk.column, "left_semi", dim_key="_ref")
        frames.append(_violations(rows, fk.child, "foreign_key", F.lit(fk.column), F.col(SPECS[fk.child].key), F.col(fk.column)))
    return union_all(frames).distinct()


def check_not_null(raw: dict[str, DataFrame]) -> DataFrame:
    return union_all([not_null(raw[t.name], t.name) for t in SHOP_TABLES])


def check_cast(raw: dict[str, DataFrame]) -> DataFrame:
    return union_all([cast_failures(raw[t.name], t.name) for t in SHOP_TABLES if t.money or t.integer or t.date])


def check_primary_key(raw: dict[str, DataFrame]) -> DataFrame:
    return union_all([primary_key(raw[t.name], t.name) for t in SHOP_TABLES])


def check_unique(raw: dict[str, DataFrame]) -> DataFrame:
    return unique_email(raw["users"])


def check_domain(raw: dict[str, DataFrame]) -> DataFrame:
    return union_all([domain(raw[t.name], t.name) for t in SHOP_TABLES if t.boolean])


def check_foreign_keys(raw: dict[str, DataFrame]) -> DataFrame:
    return foreign_keys(raw)


def row_violations(raw: DataFrame, table: str) -> DataFrame:
    """not_null, cast and domain violations of one table in a single pass:
    every failing (rule, column, value) of a row is collected into one array
    and exploded."""
    spec = SPECS[table]
    checks = [
        F.when(P.is_missing(c), F.struct(F.lit("not_null").alias("r"), F.lit(c).alias("c"), F.lit(None).cast("string").alias("v")))
        for c in spec.columns
    ]
    kinds = [(c, "money") for c in spec.money] + [(c, "integer") for c in spec.integer] + [(c, "date") for c in spec.date]
    checks += [
        F.when(P.unparseable(k, c), F.struct(F.lit("cast").alias("r"), F.lit(c).alias("c"), F.col(c).alias("v"))) for c, k in kinds
    ]
    checks += [
        F.when(
            P.is_present(c) & ~F.col(c).isin(*BOOLEAN_DOMAIN),
            F.struct(F.lit("domain").alias("r"), F.lit(c).alias("c"), F.col(c).alias("v")),
        )
        for c in spec.boolean
    ]
    exploded = raw.select(F.col(spec.key).alias("_k"), F.explode(F.array_compact(F.array(*checks))).alias("_x"))
    return exploded.select(
        F.lit(table).alias("table_name"),
        F.col("_x.r").alias("rule"),
        F.col("_x.c").alias("column_name"),
        F.col("_k").cast("string").alias("row_key"),
        F.col("_x.v").alias("value"),
    )


def all_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Every declared constraint over the five raw tables, one row per
    distinct violation. Row-level rules take one pass per table."""
    return union_all(
        [row_violations(raw[t.name], t.name) for t in SHOP_TABLES]
        + [check_primary_key(raw), check_unique(raw), check_foreign_keys(raw)]
    ).select(*VIOLATION_COLUMNS).distinct()
