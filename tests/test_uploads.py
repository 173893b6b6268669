"""Upload parsing and its derived jobs against a brute-force Python reader."""

from decimal import Decimal, InvalidOperation
import re

import pytest

from cartwheel.plans import uploads
from cartwheel.schema import SHOP_TABLES, SPECS
from cartwheel.sources import uploads as U
from tests.conftest import data_dir
from tests.plain_csv import parse_body, scan


def _files(spark, root):
    return [r.asDict() for r in spark.read.parquet(f"{root}/upload_files.parquet").collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_scan_matches_plain_reader(spark, scale):
    root = data_dir(scale)
    got = sorted(tuple(r) for r in uploads.csv_scan(spark, root).collect())
    want = sorted(scan(_files(spark, root)))
    assert got == want


def test_tricky_bodies(spark):
    # Made-up bodies for the test: BOM, CRLF, quoted commas, quotes and breaks.
    bodies = [
        '﻿a,b,c\r\n1,"x, y","he said ""hi"""\r\n2,,"line\nbreak"\r\n',
        "a,b\n",
        "",
        'a,b\n"only"\n\n3,4,5\n',
        'a,b\n"",x\n"q""",\n',
    ]
    df = spark.createDataFrame(
        [(i, f"f{i}.csv", "users", b) for i, b in enumerate(bodies)], "file_id long, file_name string, target_table string, body string"
    )
    got = sorted(tuple(r) for r in U.csv_scan(U.parse_uploads(df.withColumn("uploaded_at", df.file_id.cast("timestamp")))).collect())
    want = sorted(scan([{"file_id": i, "target_table": "users", "body": b} for i, b in enumerate(bodies)]))
    assert got == want


def test_file_row_counts(spark):
    root = data_dir("sf0.01")
    files = _files(spark, root)
    got = {r["file_id"]: r["records"] for r in uploads.file_row_counts(spark, root).collect()}
    want = {f["file_id"]: max(len(parse_body(f["body"])) - 1, 0) for f in files}
    assert got.pop(None) == sum(want.values())
    assert got == want


def test_schema_drift(spark):
    root = data_dir("sf0.01")
    got = {r["file_id"]: r for r in uploads.upload_schema_drift(spark, root).collect()}
    for f in _files(spark, root):
        recs = parse_body(f["body"])
        header = recs[0] if recs else []
        declared = list(SPECS[f["target_table"]].columns)
        r = got[f["file_id"]]
        assert r["missing_columns"] == sorted(set(declared) - set(header))
        assert r["extra_columns"] == sorted(set(header) - set(declared))
        present = [c for c in header if c in declared]
        assert r["reordered"] == (present != [c for c in declared if c in header])


def _money(text):
    if text is None:
        return None
    t = text.strip(" \t\r\n")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", t):
        return None
    try:
        return Decimal(t).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None


def test_fill_discount_default(spark):
    root = data_dir("odd")
    got = {(r["file_id"], r["record_no"]): (r["order_id"], r["discount_amount"]) for r in uploads.fill_discount_default(spark, root).collect()}
    want = {}
    for f in _files(spark, root):
        if f["target_table"] != "customer_orders":
            continue
        recs = parse_body(f["body"])
        header = recs[0]
        for n, rec in enumerate(recs[1:], start=1):
            val = lambda c: (rec[header.index(c)] or None) if c in header and header.index(c) < len(rec) else None
            disc = _money(val("discount_amount")) if "discount_amount" in header else Decimal("0.00")
            want[(f["file_id"], n)] = (val("order_id"), disc)
    assert got == want


def test_merge_winners(spark, scratch):
    root = data_dir("sf0.01")
    got = {(r["table_name"], r["row_key"]): (r["file_id"], r["record_no"], r["inserted"]) for r in uploads.merge_uploads(spark, root, scratch).collect()}
    stored = {t.name: {r[0] for r in spark.read.parquet(f"{root}/{t.name}.parquet").select(t.key).collect()} for t in SHOP_TABLES}
    best = {}
    for f in _files(spark, root):
        recs = parse_body(f["body"])
        header = recs[0]
        key = SPECS[f["target_table"]].key
        if key not in header:
            continue
        for n, rec in enumerate(recs[1:], start=1):
            k = rec[header.index(key)] if header.index(key) < len(rec) else ""
            if not k.strip(" \t\r\n"):
                continue
            rank = (f["uploaded_at"], f["file_id"], n)
            cur = best.get((f["target_table"], k))
            if cur is None or rank > cur:
                best[(f["target_table"], k)] = rank
    want = {k: (v[1], v[2], k[1] not in stored[k[0]]) for k, v in best.items()}
    assert got == want
    merged = spark.read.parquet(f"{scratch}/customer_orders.parquet")
    assert merged.count() == merged.select("order_id").distinct().count()
