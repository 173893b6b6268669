"""Operators over uploaded CSV files: record counts, fingerprints, header
drift, typed discounts and the upsert of upload records into the tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import parse as P
from cartwheel.schema import SHOP_TABLES, SPECS
from cartwheel.sources import uploads as U


def file_row_counts(parsed: DataFrame) -> DataFrame:
    """Data records per file, plus one total row with null file columns."""
    per_file = parsed.select(
        "file_id", "file_name", "target_table", F.size("records").cast("bigint").alias("records")
    )
    total = per_file.agg(F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records")).select(
        F.lit(None).cast("bigint").alias("file_id"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("string").alias("target_table"),
        "records",
    )
    return per_file.unionByName(total)


def file_fingerprint(files: DataFrame) -> DataFrame:
    """SHA-1 of each body's UTF-8 bytes and the first file with that digest."""
    digests = files.select("file_id", "file_name", F.sha1(F.encode("body", "UTF-8")).alias("sha1"))
    first = digests.groupBy("sha1").agg(F.min("file_id").alias("first_file_id"))
    return digests.join(first, "sha1").select("file_id", "file_name", "sha1", "first_file_id")


def declared_columns() -> Column:
    """Map of table name to its declared columns, in declared order."""
    return F.create_map(
        *[x for t in SHOP_TABLES for x in (F.lit(t.name), F.array(*[F.lit(c) for c in t.columns]))]
    )


def upload_schema_drift(parsed: DataFrame) -> DataFrame:
    """Per file: declared columns missing from the header, header names not
    declared, and whether the declared columns present are out of order."""
    declared = F.coalesce(F.element_at(declared_columns(), F.col("target_table")), F.array().cast("array<string>"))
    h = F.col("header")
    in_header_order = F.filter(h, lambda x: F.array_contains(declared, x))
    in_declared_order = F.filter(declared, lambda x: F.array_contains(h, x))
    return parsed.select(
        "file_id",
        "target_table",
        F.array_sort(F.array_except(declared, h)).alias("missing_columns"),
        F.array_sort(F.array_except(h, declared)).alias("extra_columns"),
        (F.array_distinct(in_header_order) != in_declared_order).alias("reordered"),
    )


def fill_discount_default(parsed: DataFrame) -> DataFrame:
    """Typed discount of uploaded order records: 0.00 when the file has no
    discount column, otherwise the parsed field (null when unparseable)."""
    recs = U.records(parsed.filter(F.col("target_table") == "customer_orders"))
    has = F.array_contains("header", "discount_amount")
    return recs.select(
        "file_id",
        "record_no",
        U.field(F.col("header"), F.col("fields"), "order_id").alias("order_id"),
        F.when(has, P.money(U.field(F.col("header"), F.col("fields"), "discount_amount")))
        .otherwise(F.lit("0.00").cast(P.MONEY))
        .alias("discount_amount"),
    )


def upload_winners(parsed: DataFrame) -> DataFrame:
    """Per (target table, key): the winning record, newest upload first
    (uploaded_at, then file_id, then record_no), with its header and fields.

    ``row_number() = 1`` is planned with a partial group limit before the
    shuffle, so a key repeated across many files is reduced map-side."""
    key_col = F.element_at(declared_columns(), F.col("target_table"))[0]
    recs = U.records(parsed)
    recs = recs.withColumn("_keycol", key_col).withColumn(
        "row_key",
        F.when(
            (F.array_position("header", F.col("_keycol")) > 0)
            & (F.array_position("header", F.col("_keycol")) <= F.size("fields")),
            F.element_at("fields", F.array_position("header", F.col("_keycol")).cast("int")),
        ),
    ).filter(P.is_present("row_key") & F.col("_keycol").isNotNull())
    w = Window.partitionBy("target_table", "row_key").orderBy(
        F.col("uploaded_at").desc(), F.col("file_id").desc(), F.col("record_no").desc()
    )
    return recs.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", "_keycol")


def merge_summary(winners: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """table_name, row_key, winning file_id and record_no, and whether the
    key is new to the stored table."""
    known = stored_keys.select("table_name", "row_key").distinct().withColumn("_known", F.lit(True))
    return winners.select(F.col("target_table").alias("table_name"), "row_key", "file_id", "record_no").join(
        known, ["table_name", "row_key"], "left"
    ).select("table_name", "row_key", "file_id", "record_no", F.col("_known").isNull().alias("inserted"))


def stored_key_table(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [df.select(F.lit(n).alias("table_name"), F.col(SPECS[n].key).alias("row_key")) for n, df in tables.items()],
    )


def merged_table(current_rows: DataFrame, winners: DataFrame, table: str) -> DataFrame:
    """Current rows with the winning upload records applied: winners replace
    or add rows; columns absent from the winning file keep the stored value;
    a new order without a discount column gets 0.00."""
    spec = SPECS[table]
    w = winners.filter(F.col("target_table") == table).select(
        F.col("row_key").alias(spec.key), "header", "fields", F.lit(True).alias("_won")
    )
    stored = current_rows.select(*spec.columns).withColumn("_stored", F.lit(True))
    j = stored.join(w, spec.key, "full_outer")
    cols = [F.col(spec.key)]
    for c in spec.columns[1:]:
        has = F.array_contains("header", c)
        value = F.when(F.col("_won") & has, U.field(F.col("header"), F.col("fields"), c))
        if c in spec.defaults:
            value = value.when(F.col("_won") & ~has & F.col("_stored").isNull(), F.lit(spec.defaults[c]))
        cols.append(value.otherwise(F.col(c)).alias(c))
    return j.select(*cols)
