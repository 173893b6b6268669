"""How much of a table one task gets."""

from pyspark.sql import functions as F

from cartwheel.plans import uploads
from cartwheel.plans.shop import Shop
from cartwheel.schema import SPECS
from cartwheel.session import apply_runtime_conf
from cartwheel.sources.tables import with_position


def test_large_files_are_read_in_small_splits(spark, scratch):
    spark.range(0, 3_000_000, 1, 1).select(F.xxhash64("id").alias("x")).write.parquet(f"{scratch}/t")  # 24 MB
    apply_runtime_conf(spark)
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    try:
        assert spark.read.parquet(f"{scratch}/t").rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def test_a_split_stays_small_however_large_the_table(spark, scratch):
    spark.range(0, 3_000_000, 1, 1).select(F.xxhash64("id").alias("x")).write.parquet(f"{scratch}/t")  # 24 MB
    apply_runtime_conf(spark)
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    try:
        assert spark.read.parquet(f"{scratch}/t").rdd.getNumPartitions() >= 5
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def test_uploaded_files_of_one_block_are_parsed_by_several_tasks(spark, scratch):
    # Made-up uploads for the test.
    files = spark.range(0, 200, 1, 1).select(
        F.col("id").alias("file_id"),
        F.concat(F.lit("f"), "id").alias("file_name"),
        F.lit("users").alias("target_table"),
        F.timestamp_seconds("id").alias("uploaded_at"),
        F.concat(F.lit("user_id,country\nU"), "id", F.lit(",FR\n")).alias("body"),
    )
    files.write.parquet(f"{scratch}/upload_files.parquet")
    cells = uploads.csv_scan(spark, scratch).select("file_id", F.spark_partition_id().alias("task")).distinct().collect()
    assert len({c["file_id"] for c in cells}) == 200
    assert len({c["task"] for c in cells}) > 1


def test_shuffles_of_large_tables_get_more_tasks_than_the_session_asks_for(spark, scratch):
    digits = F.concat(F.hex(F.xxhash64("id")), F.hex(F.xxhash64(-F.col("id"))))
    rows = spark.range(0, 1_000_000, 1, 4).select(digits.alias("user_id"), *[F.lit("x").alias(c) for c in SPECS["users"].columns[1:]])
    rows.write.parquet(f"{scratch}/users.parquet")  # about 30 MB
    own = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert Shop(spark, scratch).users.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", own)


def test_positions_keep_the_order_of_files_without_their_folder(spark, scratch):
    spark.range(0, 40, 1, 4).write.parquet(f"{scratch}/t")
    rows = with_position(spark.read.parquet(f"{scratch}/t")).select("*", F.input_file_name().alias("path")).collect()
    assert not any(scratch in r["_pos"]["file"] for r in rows)
    assert sorted(rows, key=lambda r: r["_pos"]) == sorted(rows, key=lambda r: (r["path"], r["_pos"]["row"]))
