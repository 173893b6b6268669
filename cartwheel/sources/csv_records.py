"""Read large CSV files in parallel although quoted fields may hold line breaks.

A file is read as lines, by as many tasks as it has splits. A line with an odd number
of quotes opens a quoted field that goes on in the next line, or closes one. So the
number of such lines before a line, odd or even, tells whether it starts a record.
That number is the count of the file's earlier splits, which is one figure a split, plus a
running count within the split. That count is taken only in splits that have such lines, and
only the few records of several lines are put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.sources.uploads import BOM, split_records


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``, the text of each record but the header, with ``file``, ``block`` and
    ``row``, which sort the records of a file as they stand there. Blank lines are no records."""
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        ((F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2).alias("odd"),
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "block").agg(F.sum("odd").alias("odds"), F.min("row").alias("start"))
    splits = splits.select("file", "block", "odds", "start", F.coalesce(F.sum("odds").over(earlier), F.lit(0)).alias("before"))
    # One row a split, so it can be sent to every task.
    lines = lines.join(F.broadcast(splits), ["file", "block"])
    lines = lines.withColumn("first", (F.col("block") == 0) & (F.col("row") == F.col("start")))
    whole = (F.col("odds") == 0) & (F.col("before") % 2 == 0)
    within = Window.partitionBy("file", "block").orderBy("row")
    placed = lines.where(~whole).withColumn("passed", F.sum("odd").over(within) - F.col("odd") + F.col("before"))
    alone = (F.col("passed") % 2 == 0) & (F.col("odd") == 0)
    parts = F.array_sort(F.collect_list(F.struct("block", "row", "line")))
    joined = (
        placed.where(~alone)
        .groupBy("file", (F.col("passed") + (F.col("passed") + 1) % 2).alias("opened"))
        .agg(parts.alias("parts"), F.max("first").alias("first"))
        .select(F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("record"), "file", F.col("parts")[0]["block"].alias("block"), F.col("parts")[0]["row"].alias("row"), "first")
    )
    single = [rows.select(F.col("line").alias("record"), "file", "block", "row", "first") for rows in (lines.where(whole), placed.where(alone))]
    records = single[0].unionByName(single[1]).unionByName(joined)
    return records.where(~F.col("first") & ~F.col("record").isin("", "\r")).drop("first")


def csv_fields(spark: SparkSession, path: str) -> DataFrame:
    """``fields`` of every record, empty ones as null, with its place."""
    # Most records have nothing that commas alone do not settle.
    special = F.contains("record", F.lit('"')) | F.contains("record", F.lit("\r")) | F.contains("record", F.lit(BOM))
    fields = F.when(special, split_records(F.concat("record", F.lit("\n")))[0]).otherwise(F.split("record", ",", -1))
    return csv_records(spark, path).select(F.transform(fields, lambda v: F.nullif(v, F.lit(""))).alias("fields"), "file", "block", "row")
