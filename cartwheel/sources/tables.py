"""Read the raw shop tables with their stored row position.

"Stored last wins" is a rule of the data, so every raw row carries ``_pos``:
its file and its row index inside it (``_metadata.row_index``). Ordering by ``_pos``
reproduces the stored order without any global sort or single-partition
numbering.
"""

from __future__ import annotations

from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POS = "_pos"


def table_path(root: str, name: str, ext: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{ext}"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table with its stored position in ``_pos``.

    Reads ``<root>/<name>.parquet`` or, when there is none, the CSV export
    ``<root>/<name>.csv`` (a file or a folder of part files)."""
    from cartwheel.session import exists

    parquet = table_path(root, name)
    if exists(spark, parquet) or not exists(spark, table_path(root, name, "csv")):
        return with_position(spark.read.parquet(parquet))
    return read_raw_csv(spark, table_path(root, name, "csv"))


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export as text columns named by its header, with ``_pos``.

    No type inference: every field stays text, bound by header name, and an
    empty field is null. The stored position is (file, start of the file
    split, place inside the split), which follows the file's own order whatever
    the partitioning. A large file is read by many tasks, also when quoted fields
    hold line breaks (see ``csv_records``)."""
    from cartwheel.sources.csv_records import csv_fields
    from cartwheel.sources.files import CSV_OPTIONS

    names = [c.removeprefix("\ufeff") for c in spark.read.options(**CSV_OPTIONS).csv(path).columns]
    fields = csv_fields(spark, path)
    return fields.select(*[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(names)], F.struct("file", "block", "row").alias(POS))


def with_position(df: DataFrame) -> DataFrame:
    """Add ``_pos`` from the Parquet scan's file metadata.

    What all file paths begin with is left out: it orders nothing, and every row would
    carry it through sorts and shuffles."""
    path, shared = F.col("_metadata.file_path"), commonprefix(df.inputFiles()).replace(":///", ":/", 1)
    file = F.when(path.startswith(F.lit(shared)), F.substring(path, len(shared) + 1, 1 << 30)).otherwise(path)
    pos = F.struct(file.alias("file"), F.col("_metadata.row_index").alias("row"))
    return df.select(*df.columns, pos.alias(POS))


def data_columns(df: DataFrame) -> list[str]:
    """The table's own columns, without helper columns such as ``_pos``."""
    return [c for c in df.columns if not c.startswith("_")]


class MissingColumnError(ValueError):
    """A required column is absent from a table and has no default."""


class MissingTableError(FileNotFoundError):
    """One of the tables a load needs is absent."""


def bind_columns(df: DataFrame, table: str) -> DataFrame:
    """Select a table's declared columns by name, ignoring extra ones.

    A declared column with a default (``discount_amount``) is filled with it
    when absent; any other absent column fails and names the column.
    """
    from cartwheel.schema import SPECS

    spec = SPECS[table]
    present = set(df.columns)
    cols = []
    for c in spec.columns:
        if c in present:
            cols.append(F.col(c))
        elif c in spec.defaults:
            cols.append(F.lit(spec.defaults[c]).alias(c))
        else:
            raise MissingColumnError(f"table {table} has no column {c}")
    if POS in present:
        cols.append(F.col(POS))
    return df.select(*cols)


def require_tables(spark: SparkSession, root: str, names, formats: tuple[str, ...] = ("parquet", "csv")) -> None:
    """Fail before any work if one of the tables is absent in every format."""
    from cartwheel.session import exists

    absent = [n for n in names if not any(exists(spark, table_path(root, n, ext)) for ext in formats)]
    if absent:
        raise MissingTableError(f"missing tables under {root}: {', '.join(absent)}")
