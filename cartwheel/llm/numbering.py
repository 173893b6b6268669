"""Gap-free numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024


def numbered(rows: DataFrame, group: str, spread_by: list[Column], name: str, parts: int = PARTS) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group``, in no particular order.

    A group is dealt into ``parts`` by a hash of ``spread_by``; each part is
    numbered on its own and starts where the parts before it end, so a group
    holding most of the rows is still numbered by many tasks. ``rows`` is read
    twice and should be a stored table.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*spread_by), F.lit(parts)).cast("int"))
    # A struct is equal to another that holds null too, so that the join finds the rows
    # where the numbering has put them and whole rows are shuffled once.
    rows = rows.withColumn("_group", F.struct(group))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("_group", "_part")
        .agg(F.count("*").alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    within = Window.partitionBy("_group", "_part").orderBy(*spread_by)
    return (
        rows.withColumn("_at", F.row_number().over(within) - 1)
        .join(starts, ["_group", "_part"])
        .withColumn(name, F.col("_start") + F.col("_at"))
        .drop("_group", "_part", "_start", "_at")
    )
