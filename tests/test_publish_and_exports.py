"""Exports, fingerprints, manifests and all-or-nothing publication."""

import json

import pytest
from cartwheel.plans import loading, uploads
from cartwheel.schema import SPECS
from tests.conftest import data_dir


def test_json_export_round_trip(spark, scratch):
    root = data_dir("odd")
    lines = {r.payment_id: r.json_line for r in loading.json_export(spark, root, scratch).collect()}
    current = loading.typed_payments(spark, root)  # one row per current payment
    assert len(lines) == current.count()
    rows = spark.read.parquet(f"{root}/payments.parquet").collect()
    last = {r.payment_id: r.asDict() for r in rows}  # stored last wins
    cols = list(SPECS["payments"].columns)
    for pid, text in lines.items():
        obj = json.loads(text)
        assert list(obj) == sorted(cols)
        assert obj == last[pid]
    assert spark.read.text(f"{scratch}/payments").count() == len(lines)


def test_file_fingerprint_laws(spark):
    import hashlib

    root = data_dir("sf0.1")
    files = {r.file_id: r.body for r in spark.read.parquet(f"{root}/upload_files.parquet").collect()}
    got = {r.file_id: (r.sha1, r.first_file_id) for r in uploads.file_fingerprint(spark, root).collect()}
    for fid, body in files.items():
        digest = hashlib.sha1(body.encode("utf-8")).hexdigest()
        first = min(f for f, b in files.items() if hashlib.sha1(b.encode("utf-8")).hexdigest() == digest)
        assert got[fid] == (digest, first)


def test_manifest_is_stable_and_sorted(spark, scratch):
    root = data_dir("sf0.001")
    a = loading.load_manifest(spark, root, run_label="a", out_dir=f"{scratch}/a").first()
    b = loading.load_manifest(spark, root, run_label="b", seed=7, out_dir=f"{scratch}/b").first()
    assert a.source_sha1 == b.source_sha1 and len(a.source_sha1) == 40
    counts = json.loads(a.row_counts_json)
    assert list(counts) == sorted(counts) and len(counts) == 5
    assert counts["users"] == spark.read.parquet(f"{root}/users.parquet").count()
    assert b.seed == 7 and a.generated_at.microsecond == 0
    other = loading.load_manifest(spark, data_dir("odd"), out_dir=f"{scratch}/c").first()
    assert other.source_sha1 != a.source_sha1


def test_sql_query_reads_a_statement_file(spark, scratch, tmp_path):
    file = tmp_path / "users.sql"
    file.write_text("SELECT count(*) AS n\nFROM users;\n")
    df = loading.sql_query(spark, data_dir("sf0.001"), out_dir=f"{scratch}/file", statement_file=str(file))
    assert df.first().n == loading.typed_users(spark, data_dir("sf0.001")).count()
