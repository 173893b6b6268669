"""The same jobs over CSV exports of the tables as over the Parquet tables."""

from cartwheel.plans import loading, reporting
from cartwheel.schema import SHOP_TABLES
from cartwheel.sources import files
from tests.conftest import data_dir


def test_jobs_read_csv_exports(spark, tmp_path):
    src = data_dir("odd")
    root = str(tmp_path / "csv")
    for t in SHOP_TABLES:
        df = spark.read.parquet(f"{src}/{t.name}.parquet")
        # One part file per table keeps the stored order of the rows.
        files.write_csv(df.coalesce(1), f"{root}/{t.name}.csv", list(t.columns))
    def rows(df):
        # CSV has no way to tell an empty field from a missing one: both read as null.
        return sorted((tuple(None if v == "" else v for v in r) for r in df.collect()), key=str)

    for job in (reporting.cohort_clv_result, reporting.product_revenue, loading.typed_users, loading.check_primary_key):
        got = rows(job(spark, root))
        want = rows(job(spark, src))
        assert got == want, job.__name__
    counts = {r.table_name: r.row_count for r in loading.table_row_counts(spark, src).collect()}
    assert {t.name: spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{root}/{t.name}.csv").count() for t in SHOP_TABLES} == {
        t.name: counts[t.name] for t in SHOP_TABLES
    }
