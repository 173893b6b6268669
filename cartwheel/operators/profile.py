"""Row counts and repeat profiles of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.constraints import union_all
from cartwheel.sources.tables import data_columns


def table_row_counts(raw: dict[str, DataFrame], order: tuple[str, ...]) -> DataFrame:
    """Stored rows per table, repeats included."""
    return union_all(
        [raw[t].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in order]
    )


def repeat_profile(raw: DataFrame, table: str) -> DataFrame:
    """rows, distinct rows (all columns equal, nulls equal) and keys held
    by two or more distinct rows."""
    cols = data_columns(raw)
    key = cols[0]
    distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("_d"), F.sum("_n").alias("_rows"))
    return per_key.agg(
        F.sum("_rows").alias("rows"),
        F.sum("_d").alias("distinct_rows"),
        F.count(F.when(F.col("_d") > 1, 1)).alias("conflicting_keys"),
    ).select(
        F.lit(table).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.col("conflicting_keys").cast("bigint"),
    )


def dedupe_exact_rows(raw: dict[str, DataFrame], order: tuple[str, ...]) -> DataFrame:
    return union_all([repeat_profile(raw[t], t) for t in order])
