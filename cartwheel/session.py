"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC dates and adaptive execution with skew
# splitting. Broadcasts are decided only at run time from the measured size
# of a finished shuffle stage (the adaptive threshold), never from
# plan-time estimates, which at scale are guesses. Short text columns unpack to
# some thirty times their size in Parquet, and keys in a shuffle to ten times, so
# a task gets little of either; that bounds its memory whatever the tables' size.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8MB",
    "spark.sql.files.maxPartitionBytes": "4MB",
    "spark.sql.parquet.filterPushdown": "true",
}


# Settings fixed when the session starts: checkpoint files of intermediate
# results are removed by Spark once nothing refers to them any more.
STARTUP_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "cartwheel", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**STARTUP_CONF, **RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


#: Stored bytes for each partition of a shuffle: a task of a join or a ranking then gets as
#: much of a large table as of a small one, whatever the cluster's own number of partitions.
SHUFFLED_BYTES = 8 << 20


def size_shuffles(spark: SparkSession, stored_bytes: int) -> None:
    """Deal shuffles over enough partitions for tables of that size on disk; adaptive
    execution merges those that turn out small."""
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-stored_bytes // SHUFFLED_BYTES))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))


def shuffle_size(spark: SparkSession) -> int:
    """The number of partitions that ``size_shuffles`` has chosen."""
    return int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum"))


def stored_size(spark: SparkSession, path: str) -> int:
    """Bytes of a file or of all files of a folder; 0 when there is none."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getContentSummary(hpath).getLength() if fs.exists(hpath) else 0


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either gets a fresh folder of its own;
    a cluster session must name a folder every executor can reach.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="cartwheel-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def stable_dir(spark: SparkSession, kind: str, name: str) -> str:
    """A folder under the shared folder that stays the same across runs of
    one version of this package, for state a rerun must find (stream
    checkpoints, published loads). State written by another version, whose
    layout or logic may differ, lives elsewhere and is never resumed."""
    from cartwheel import __version__

    return f"{shared_dir(spark)}/cartwheel-{kind}/{__version__}/{name}"


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/cartwheel-out/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result as Parquet under the shared folder and read
    it back: computed once, safe from lost executors, and with no lineage."""
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint a result into the shared folder, which is set up if need be."""
    spark = df.sparkSession
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return df.checkpoint(eager=True)


def file_version(spark: SparkSession, path: str) -> str:
    """Size and modification time of a single file; empty for a folder."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return "" if status.isDirectory() else f"{status.getLen()}-{status.getModificationTime()}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder, empty when it does not exist."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file atomically (create, then rename into place)."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    final = jvm.org.apache.hadoop.fs.Path(path)
    fs = final.getFileSystem(conf)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, final):
        fs.delete(tmp, False)
        if not fs.exists(final):
            raise OSError(f"could not publish marker {path}")


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has written itself."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)
