"""Keyed "latest version wins" streams.

Rows of one key may arrive many times: exact repeats, corrections, late
versions. Each micro-batch is reduced to one row per key, the one stored last in
it, and appended to a version log, one folder per batch id. Reading the log and
keeping, per key, the version of the latest batch gives the current rows. A late or
replacing row simply moves its key's contribution elsewhere. No state is kept between
batches.

Each batch is written once: a replayed batch id whose folder is already
committed is skipped, and an interrupted write leaves only an attempt folder
without a success marker, which readers ignore.

After ``MERGE_EVERY`` batches, the log is merged: the current version of every key is
written to one new folder, and from then on readers start there and add only later
batches. Readers that began earlier go on with the folders that they had found, since
nothing is changed. The run that wrote and merged a batch removes it one merge later;
batches of earlier runs stay, unread, for the owner of the folder to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import exists, list_dirs, remove_dir

SUCCESS = "_SUCCESS"
MERGE_EVERY = 16


def latest_versions(rows: DataFrame, key: str, values: list[Column]) -> DataFrame:
    """Per key, the version stored last in these rows. Files that arrive together
    are ordered by name, as a table read at once is."""
    return rows.groupBy(key).agg(F.max_by(F.struct(*values), F.struct("_file", "_row")).alias("v"))


def _committed(spark: SparkSession, folder: str) -> str | None:
    """The finished attempt in a folder of attempts."""
    return next((f"{folder}/{a}" for a in list_dirs(spark, folder) if exists(spark, f"{folder}/{a}/{SUCCESS}")), None)


def _write_once(df: DataFrame, folder: str) -> str | None:
    """Write unless that has been done; returns the folder if this call wrote it."""
    if _committed(df.sparkSession, folder):
        return None
    attempt = f"{folder}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(attempt)
    return attempt


def _number(folder: str) -> int:
    return int(folder.split("=")[1])


def committed_paths(spark: SparkSession, home: str) -> list[str]:
    """The last merged folder, if any, and one committed attempt of each later batch."""
    start, paths = -1, []
    for merged in reversed(list_dirs(spark, f"{home}/merged")):
        path = _committed(spark, f"{home}/merged/{merged}")
        if path:
            start, paths = _number(merged), [path]
            break
    later = [b for b in list_dirs(spark, f"{home}/versions") if _number(b) > start]
    return paths + [p for p in (_committed(spark, f"{home}/versions/{b}") for b in later) if p]


def _latest(spark: SparkSession, paths: list[str], key: str) -> DataFrame:
    log = spark.read.parquet(*paths)
    return log.groupBy(key).agg(F.max_by("v", "batch_id").alias("v"), F.max("batch_id").alias("batch_id"))


def current_versions(spark: SparkSession, home: str, key: str, schema: str) -> DataFrame:
    """Per key, the version from the latest committed batch."""
    paths = committed_paths(spark, home)
    if not paths:
        return spark.createDataFrame([], schema)
    return _latest(spark, paths, key).select(key, "v.*")


def last_batch(spark: SparkSession, home: str) -> int:
    """Number of the last batch in the log, -1 before the first."""
    return max(map(_number, list_dirs(spark, f"{home}/versions")), default=-1)


def replaced(df: DataFrame, home: str, name: str) -> DataFrame:
    """A maintained result, written as a whole under ``name`` in place of earlier ones.
    Written once for a name; returns the rows as written."""
    folder = f"{home}/result/{name}"
    _write_once(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(_committed(df.sparkSession, folder))


class VersionLog:
    """Writes the batches of one run of a stream and merges them now and then."""

    def __init__(self, spark: SparkSession, home: str, key: str, values: list[Column], merge_every: int = MERGE_EVERY):
        self.spark, self.home, self.key, self.values, self.merge_every = spark, home, key, values, merge_every
        self.written: list[str] = []  # by this run, and not merged yet
        self.merged: list[str] = []  # by this run, and replaced by its last merge

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` function appending one batch of changed keys."""
        rows = latest_versions(batch, self.key, self.values).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        path = _write_once(rows, f"{self.home}/versions/batch={batch_id:012d}")
        if path:
            self.written.append(path)
        if len(committed_paths(self.spark, self.home)) > self.merge_every:
            self.merge(batch_id)

    def merge(self, batch_id: int) -> None:
        """Write the current version of every key up to a batch to one folder."""
        path = _write_once(_latest(self.spark, committed_paths(self.spark, self.home), self.key), f"{self.home}/merged/upto={batch_id:012d}")
        if path:
            for old in self.merged:
                remove_dir(self.spark, old)
            self.merged, self.written = self.written, [path]


def run_stream(stream: DataFrame, spark: SparkSession, home: str, key: str, values: list[Column], merge_every: int = MERGE_EVERY) -> None:
    """Drain the input that has arrived and stop; progress is checkpointed."""
    query = (
        stream.writeStream.option("checkpointLocation", f"{home}/checkpoint")
        .foreachBatch(VersionLog(spark, home, key, values, merge_every).write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
