"""Jobs over the uploaded CSV files (the ``upload_files`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import uploads as UP
from cartwheel.operators.audit import upload_audit_trail as audit_trail
from cartwheel.plans.shop import Shop
from cartwheel.schema import SHOP_TABLES, SPECS
from cartwheel.session import checkpointed, new_output_dir, shuffle_size, stored
from cartwheel.sources import uploads as U


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    """The uploaded files, parsed. They are dealt out first: thousands of short files fit
    into one stored block, which a single task would read, parse and sort."""
    files = Shop(spark, root).raw("upload_files")
    return U.parse_uploads(files.repartition(shuffle_size(spark), "file_id"))


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    return U.csv_scan(_parsed(spark, root))


def file_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return UP.file_row_counts(_parsed(spark, root))


def file_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return UP.file_fingerprint(Shop(spark, root).raw("upload_files"))


def upload_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return UP.upload_schema_drift(_parsed(spark, root))


def fill_discount_default(spark: SparkSession, root: str) -> DataFrame:
    return UP.fill_discount_default(_parsed(spark, root))


def merge_uploads(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Upsert upload records into the five tables (newest upload wins per
    key), write the merged tables, and return one row per touched key."""
    out_dir = out_dir or new_output_dir(spark, "merge_uploads")
    shop = Shop(spark, root)
    winners = checkpointed(UP.upload_winners(_parsed(spark, root)))
    current = {t.name: shop.current(t.name) for t in SHOP_TABLES}
    for name, rows in current.items():
        UP.merged_table(rows, winners, name).write.mode("errorifexists").parquet(f"{out_dir}/{name}.parquet")
    keys = UP.stored_key_table({t.name: shop.raw(t.name).select(SPECS[t.name].key) for t in SHOP_TABLES})
    return UP.merge_summary(winners, keys)


def upload_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Every value that the uploaded files changed; the files are parsed once."""
    shop = Shop(spark, root)
    return audit_trail(stored(_parsed(spark, root), "parsed-uploads"), {t.name: shop.current(t.name) for t in SHOP_TABLES})
