"""Streaming jobs over the shop tables.

Each job keeps its checkpoint and output under a stable folder (by default
under the session's shared folder, named after the input folder), so
running it again resumes from the saved progress: only new input is read
and nothing is counted twice. Each run drains what has arrived
(``availableNow``) and returns the maintained result read back from the
committed output.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import parse as P
from cartwheel.schema import SPECS
from cartwheel.session import file_version, stable_dir
from cartwheel.sources import uploads as U
from cartwheel.sources.tables import table_path
from cartwheel.streaming.changelog import MERGE_EVERY, current_versions, last_batch, replaced, run_stream
from cartwheel.streaming.sources import table_stream


def stream_home(spark: SparkSession, job: str, root: str, table: str) -> str:
    """Where a job keeps its state. A table kept as one file starts afresh when
    the file has been written anew; a folder of part files goes on."""
    version = file_version(spark, table_path(root, table))
    return stable_dir(spark, "streams", f"{job}-{hashlib.sha1(f'{root} {version}'.encode()).hexdigest()[:16]}")


def _run_to_files(stream: DataFrame, home: str) -> None:
    writer = stream.writeStream.format("parquet").option("checkpointLocation", f"{home}/checkpoint").outputMode("append")
    query = writer.trigger(availableNow=True).start(f"{home}/output")
    query.awaitTermination()


# Daily payments ---------------------------------------------------------

PAYMENT_VERSION = "payment_id string, payment_date date, ok boolean, amount decimal(18,2)"


def payment_values() -> list[Column]:
    """What is kept of a payment's version."""
    return [
        P.date("payment_date").alias("payment_date"),
        F.coalesce(F.col("status") == "succeeded", F.lit(False)).alias("ok"),
        P.money("amount").alias("amount"),
    ]


def daily_payments(current: DataFrame) -> DataFrame:
    """Daily attempts, successes and collected amount over current versions."""
    return (
        current.filter(F.col("payment_date").isNotNull())
        .groupBy("payment_date")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count(F.when(F.col("ok"), 1)).alias("succeeded"),
            F.sum(F.when(F.col("ok"), F.col("amount"))).alias("collected"),
        )
        .select(
            "payment_date",
            F.col("attempts").cast("bigint"),
            F.col("succeeded").cast("bigint"),
            F.coalesce(F.col("collected"), F.lit(0)).cast(P.MONEY).alias("collected"),
        )
    )


def stream_daily_payments(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Daily payment attempts, successes and collected amount, maintained
    from the payments stream; a later version of a payment replaces the
    earlier one, and late rows are never dropped."""
    home = home or stream_home(spark, "daily_payments", root, "payments")
    run_stream(table_stream(spark, root, "payments"), spark, home, "payment_id", payment_values())
    return daily_payments(current_versions(spark, home, "payment_id", PAYMENT_VERSION))


# Orders per month -------------------------------------------------------

ORDER_VERSION = "order_id string, order_month string, total decimal(18,2)"


def order_values() -> list[Column]:
    """What is kept of an order's version."""
    return [P.month(P.date("order_date")).alias("order_month"), P.money("total_amount").alias("total")]


def order_months(current: DataFrame) -> DataFrame:
    """Orders and revenue per order month over current versions."""
    return (
        current.filter(F.col("order_month").isNotNull())
        .groupBy("order_month")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"))
        .select(
            "order_month",
            F.col("orders").cast("bigint"),
            F.coalesce(F.col("revenue"), F.lit(0)).cast(P.MONEY).alias("revenue"),
        )
    )


def stream_order_months(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Orders and order revenue per order month, maintained from the orders
    stream with replacement of earlier versions of an order."""
    home = home or stream_home(spark, "order_months", root, "customer_orders")
    run_stream(table_stream(spark, root, "customer_orders"), spark, home, "order_id", order_values())
    return order_months(current_versions(spark, home, "order_id", ORDER_VERSION))


# Current payments -------------------------------------------------------


def stream_current_payments(spark: SparkSession, root: str, home: str | None = None, merge_every: int = MERGE_EVERY) -> DataFrame:
    """The current row of every payment, all columns as stored. Old batches are merged
    as the stream goes on, so a read never touches more than ``merge_every`` of them."""
    home = home or stream_home(spark, "current_payments", root, "payments")
    columns = SPECS["payments"].columns
    run_stream(table_stream(spark, root, "payments"), spark, home, "payment_id", [F.col(c) for c in columns[1:]], merge_every)
    return current_versions(spark, home, "payment_id", ", ".join(f"{c} string" for c in columns))


# Unpaid orders ----------------------------------------------------------


def unpaid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders without a succeeded payment, and how often payment was tried."""
    tried = payments.where("order_id IS NOT NULL").groupBy("order_id").agg(F.count(F.lit(1)).alias("attempts"), F.max("ok").alias("settled"))
    return (
        orders.join(tried, "order_id", "left")
        .where("settled IS NULL OR NOT settled")
        .select("order_id", "user_id", "total_amount", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))
    )


def stream_unpaid_orders(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """The list of orders that no succeeded payment has settled, kept from two streams.

    Orders and payments are logged on their own, so that either may come first by any
    time. Every run that finds something new then writes the list anew: settled orders are gone,
    and an order is back when its payment was replaced or moved to another order."""
    logs = [f"{home}/{t}" if home else stream_home(spark, f"unpaid_orders-{t}", root, t) for t in ("customer_orders", "payments")]
    order = [F.col("user_id"), P.money("total_amount").alias("total_amount")]
    payment = [F.col("order_id"), F.coalesce(F.col("status") == "succeeded", F.lit(False)).alias("ok")]
    run_stream(table_stream(spark, root, "customer_orders"), spark, logs[0], "order_id", order)
    run_stream(table_stream(spark, root, "payments"), spark, logs[1], "payment_id", payment)
    rows = unpaid_orders(
        current_versions(spark, logs[0], "order_id", "order_id string, user_id string, total_amount decimal(18,2)"),
        current_versions(spark, logs[1], "payment_id", "payment_id string, order_id string, ok boolean"),
    )
    log_id = hashlib.sha1(logs[1].encode()).hexdigest()[:8]
    return replaced(rows, logs[0], f"{log_id}-{last_batch(spark, logs[0])}-{last_batch(spark, logs[1])}")


# Upload ingestion -------------------------------------------------------


def stream_upload_ingest(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Turn uploaded files into records as they arrive. The file sink commits
    each micro-batch once, so every file's records are appended exactly once
    across stops and restarts; a re-upload under a new file_id is its own
    file."""
    home = home or stream_home(spark, "upload_ingest", root, "upload_files")
    files = table_stream(spark, root, "upload_files").drop("_file", "_row")
    _run_to_files(U.csv_scan(U.parse_uploads(files)), home)
    return spark.read.parquet(f"{home}/output")
