"""Current rows: exact repeats count once, and of distinct rows sharing a
key the one stored last wins.

Implemented as ``row_number() = 1`` over (key, position descending). Spark
plans this with a partial window-group-limit before the shuffle, so a key
stored on millions of rows is cut to one row per input partition before it
moves, and the hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.schema import SPECS
from cartwheel.sources.tables import POS


def current_rows(raw: DataFrame, key: str) -> DataFrame:
    """One row per key: the row stored last."""
    w = Window.partitionBy(key).orderBy(F.col(POS).desc())
    return raw.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current(raw: DataFrame, table: str) -> DataFrame:
    """Current rows of a shop table by its declared key, wherever that stands."""
    return current_rows(raw, SPECS[table].key)
