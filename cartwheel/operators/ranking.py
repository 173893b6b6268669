"""Gap-free numbering of a whole table in a total order, without a
single-partition window.

The rows are range-partitioned and sorted, each row records its partition
and its place inside it, and the result is checkpointed into the shared
folder so that both passes below read the same rows. A small table of
per-partition counts (one row per partition, so its size is bounded by the
partition count, not the data) gives each partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import checkpointed


def row_numbers(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order."""
    placed = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    staged = checkpointed(placed.withColumn("_mono", F.monotonically_increasing_id()))
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        staged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_part", "_mono", "_offset")
    )
