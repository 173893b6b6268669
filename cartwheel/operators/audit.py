"""What uploaded files changed, value by value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import parse as P
from cartwheel.schema import SPECS
from cartwheel.sources import uploads as U


def upload_audit_trail(parsed: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per value that a record of an uploaded file changed.

    Records are applied to the current rows in ``tables`` by upload time, file and record
    number; each sets the declared columns that its file's header names. Undoing the
    changes after some time, newest first, gives the tables as they were then.
    """
    return reduce(DataFrame.unionByName, [_changes(parsed, rows, name) for name, rows in tables.items()])


def _changes(parsed: DataFrame, rows: DataFrame, table: str) -> DataFrame:
    spec = SPECS[table]
    header, fields = F.col("header"), F.col("fields")
    records = (
        U.records(parsed.where(F.col("target_table") == table))
        .withColumn("row_key", U.field(header, fields, spec.key))
        .where(P.is_present("row_key"))
    )
    set_here = [
        F.when(F.array_contains(header, c), F.struct(F.lit(c).alias("column_name"), U.field(header, fields, c).alias("new_value"), F.lit(False).alias("default")))
        for c in spec.columns[1:]
        if c not in spec.defaults
    ] + [
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(F.array_contains(header, c), U.field(header, fields, c)).otherwise(F.lit(value)).alias("new_value"),
            (~F.array_contains(header, c)).alias("default"),
        )
        for c, value in spec.defaults.items()
    ]
    at = ("uploaded_at", "file_id", "record_no")
    sets = records.select("row_key", *at, F.explode(F.array_compact(F.array(*set_here))).alias("set")).select("row_key", *at, "set.*")

    # The stored values of the touched keys come first; a default only counts for a key that nothing has set before.
    touched = rows.join(records.select(F.col("row_key").alias(spec.key)).distinct(), spec.key, "left_semi")
    stored = touched.select(
        F.col(spec.key).alias("row_key"),
        *[F.lit(None).cast(sets.schema[c].dataType).alias(c) for c in at],
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.nullif(c, F.lit("")).alias("new_value")) for c in spec.columns[1:]])).alias("set"),
    ).select("row_key", *at, "set.*", F.lit(False).alias("default"))
    line = Window.partitionBy("row_key", "column_name").orderBy(*[F.col(c).asc_nulls_first() for c in at])
    sets = stored.unionByName(sets).withColumn("first", F.row_number().over(line) == 1).where("first OR NOT default")
    return (
        sets.withColumn("old_value", F.lag("new_value").over(line))
        .where("file_id IS NOT NULL AND NOT (old_value <=> new_value)")
        .select(F.lit(table).alias("table_name"), "row_key", "column_name", "file_id", "record_no", F.col("uploaded_at").alias("changed_at"), "old_value", "new_value")
    )
