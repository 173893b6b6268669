"""Streaming jobs: the maintained result equals the batch statement over
current rows, also when input arrives in several files with a stop between
them, and a rerun without new input changes nothing."""

import os

import pytest

from cartwheel.operators.expected import EXPECTED_SQL
from cartwheel.plans import uploads
from cartwheel.streaming import jobs
from tests.compare import check_against_sql, duck
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["stream_daily_payments", "stream_order_months"])
def test_stream_matches_batch(spark, scratch, name):
    root = data_dir("odd")
    df = getattr(jobs, name)(spark, root, home=f"{scratch}/home")
    ok, msg = check_against_sql(df, EXPECTED_SQL[name], root)
    assert ok, msg


@pytest.mark.parametrize("name,table", [("stream_daily_payments", "payments"), ("stream_order_months", "customer_orders")])
def test_restart_with_late_files(spark, scratch, name, table):
    src = data_dir("odd")
    raw = spark.read.parquet(f"{src}/{table}.parquet")
    rows = raw.collect()
    cut = len(rows) // 2
    landing = f"{scratch}/landing"
    folder = f"{landing}/{table}.parquet"
    home = f"{scratch}/home"
    # First half lands, the job runs and stops; the second half lands later.
    spark.createDataFrame(rows[:cut], raw.schema).coalesce(1).write.parquet(f"{folder}/batch=0")
    getattr(jobs, name)(spark, landing, home=home).collect()
    spark.createDataFrame(rows[cut:], raw.schema).coalesce(1).write.parquet(f"{folder}/batch=1")
    first = sorted(tuple(r) for r in getattr(jobs, name)(spark, landing, home=home).collect())
    again = sorted(tuple(r) for r in getattr(jobs, name)(spark, landing, home=home).collect())
    assert first == again
    ok, msg = check_against_sql(spark.createDataFrame(first, getattr(jobs, name)(spark, landing, home=home).schema), EXPECTED_SQL[name], src)
    assert ok, msg


def test_upload_ingest_equals_scan(spark, scratch):
    root = data_dir("sf0.1")
    home = f"{scratch}/home"
    streamed = sorted(tuple(r) for r in jobs.stream_upload_ingest(spark, root, home=home).collect())
    batch = sorted(tuple(r) for r in uploads.csv_scan(spark, root).collect())
    assert streamed == batch
    assert sorted(tuple(r) for r in jobs.stream_upload_ingest(spark, root, home=home).collect()) == batch
