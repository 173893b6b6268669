"""Streaming reads of the shop tables, in stored order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import is_dir
from cartwheel.sources.tables import table_path


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the files of table ``name`` from folder ``root`` as they land:
    either the single file ``<name>.parquet`` or, when that is a folder, its
    part files.

    Each row carries ``_file`` and ``_row`` (its file and row index), which give the
    stored order inside a micro-batch; later micro-batches hold files that arrived later. Files are
    read however old they are."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    reader = reader.option("maxFileAge", "36500d")
    if is_dir(spark, path):
        # A table kept as a folder of part files: each new file is new input.
        stream = reader.parquet(path)
    else:
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return stream.select(
        *schema.fieldNames(),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
