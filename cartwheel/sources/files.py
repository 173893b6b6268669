"""CSV and JSON sinks and the CSV reader used for exports.

CSV keeps values exactly: fields with commas, quotes or line breaks are
quoted with doubled quotes, leading and trailing spaces are kept, and the
header is written in the given column order. JSON records carry sorted keys
and explicit nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV with a header in ``columns`` order."""
    cols = columns or df.columns
    df.select(*cols).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str], multi_line: bool = True) -> DataFrame:
    """Read CSV into text columns bound by header name; empty fields are null.

    ``multi_line`` allows quoted line breaks; it makes each file one split,
    so exports are written as many part files to keep the read parallel.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )
    return df.select(*[F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)).alias(c) for c in columns])


def json_lines(df: DataFrame, name: str = "json_line") -> F.Column:
    """One JSON object per row with sorted keys and explicit nulls."""
    cols = sorted(df.columns)
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}).alias(name)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON Lines records with sorted keys and explicit nulls."""
    df.select(json_lines(df, "value")).write.mode(mode).text(path)
