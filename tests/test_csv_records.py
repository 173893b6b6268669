"""CSV files cut into many splits, some of them inside quoted fields."""

import csv
import random

from cartwheel.sources.tables import POS, read_raw_csv


def test_splits_inside_quoted_fields(spark, tmp_path):
    rng = random.Random(8)
    values = ["", "plain", "a, b", 'say "hi"', "two\nlines", "\n\n", "crlf\r\ninside", ' " ', "é ü", '""\n"', "x" * 300]
    rows = [[str(i), *rng.choices(values, k=3)] for i in range(4000)]
    for name, end in (("lf", "\n"), ("crlf", "\r\n")):
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator=end).writerows([["id", "b", "c", "note, long"], *rows])
        spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
        try:
            df = read_raw_csv(spark, str(tmp_path / f"{name}.csv"))
            got = df.orderBy(POS).collect()
            assert df.columns == ["id", "b", "c", "note, long", POS] and len({r[POS]["block"] for r in got}) > 20
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert [list(r)[:4] for r in got] == [[v or None for v in r] for r in rows]


def test_header_only(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b\n")
    df = read_raw_csv(spark, str(tmp_path / "t.csv"))
    assert df.columns == ["a", "b", POS] and df.count() == 0


def test_line_breaks_in_some_splits_only(spark, tmp_path):
    rows = [[str(i), 'a "b"\nc' if i == 1500 else "plain", ""] for i in range(3000)]
    with open(tmp_path / "t.csv", "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows([["id", "b", "c"], *rows])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        got = read_raw_csv(spark, str(tmp_path / "t.csv")).orderBy(POS).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [list(r)[:3] for r in got] == [[v or None for v in r] for r in rows]
