"""Classified tables are computed once, as several steps read them."""

from cartwheel.plans import loading
from tests.conftest import data_dir


def test_classified_tables_are_read_from_files(spark):
    for rows in loading.classify(loading._bound(spark, data_dir("sf0.001"))).values():
        assert rows.inputFiles() and all(f.endswith(".parquet") for f in rows.inputFiles())
