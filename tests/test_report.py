"""Quality report outputs: the JSON document and the Markdown lines."""

import json

from cartwheel.operators import report as RP
from cartwheel.plans import reporting
from tests.conftest import data_dir


def test_document_shape(spark, scratch):
    root = data_dir("odd")
    doc = json.loads(reporting.report_document(spark, root, scratch).first()["document"])
    assert list(doc) == list(RP.SECTIONS)
    assert list(doc["table_row_counts"]) == list(reporting.REPORT_TABLES)
    assert doc["table_row_counts"]["users"] == spark.read.parquet(f"{root}/users.parquet").count()
    assert [c["check"] for c in doc["validations"]] == ["orders_without_items", "payment_mismatches"]
    assert [p["rank"] for p in doc["top_products"]] == [1, 2, 3, 4, 5]
    months = [c["cohort_month"] for c in doc["cohort_insights"]]
    assert months[0] is None and months[1:] == sorted(months[1:])


def test_markdown_placeholder_without_anomalies(spark):
    entries = reporting.report_entries(spark, data_dir("sf0.001"))
    with_rows = [r.line for r in RP.markdown_lines(entries).orderBy("position").collect()]
    assert RP.NO_ANOMALIES not in with_rows and with_rows[0].startswith("# ")
    quiet = [r.line for r in RP.markdown_lines(entries.filter("section <> 'anomalies'")).orderBy("position").collect()]
    i = quiet.index(RP.heading("anomalies"))
    assert quiet[i + 1 : i + 3] == ["", RP.NO_ANOMALIES]
    start = with_rows.index(RP.heading("anomalies"))
    table = with_rows[start + 2 : with_rows.index("", start + 2)]
    assert table[0].startswith("| rank | payment id |") and len(table) == 7 and {line.count(" | ") for line in table[2:]} == {6}
