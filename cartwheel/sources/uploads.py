"""Parse uploaded CSV bodies with Spark built-ins.

A body is split on the quote character: segments at even positions lie
outside quotes, so only there do commas separate fields and LF / CRLF end
records. Those separators are replaced by private-use marker characters,
the segments are joined back, and the text is split on the markers. Quoted
fields then lose their outer quotes and doubled quotes become one. Every
step is a JVM-side array or string function; no Python runs per row.

Rules: a leading byte-order mark is dropped; a final empty line is no
record; the first record is the header, kept exactly; empty fields are null;
a short record gives null for the missing fields; extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_MARK = "\ue000"
FIELD_MARK = "\ue001"
ESCAPE = "\ue002"
# Where a text holds these characters itself, they are written as the escape and a
# digit until the text has been split.
ESCAPED = {ESCAPE: ESCAPE + "2", RECORD_MARK: ESCAPE + "0", FIELD_MARK: ESCAPE + "1"}
BOM = "\ufeff"


def _plain(x: Column) -> Column:
    """Undo the escapes, the escape character itself last."""
    for mark in reversed(ESCAPED):
        x = F.replace(x, F.lit(ESCAPED[mark]), F.lit(mark))
    return x


def _unquote_field(x: Column) -> Column:
    quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    inner = F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    return _plain(F.when(quoted, inner).otherwise(x))


def split_records(body: Column) -> Column:
    """array<array<string>>: every record (header first) as its fields."""
    text = F.regexp_replace(body, f"^{BOM}", "")
    for mark, escaped in ESCAPED.items():
        text = F.replace(text, F.lit(mark), F.lit(escaped))
    segments = F.split(text, '"', -1)
    marked = F.transform(
        segments,
        lambda s, i: F.when(
            i % 2 == 0, F.regexp_replace(F.regexp_replace(s, "\r?\n", RECORD_MARK), ",", FIELD_MARK)
        ).otherwise(s),
    )
    records = F.split(F.array_join(marked, '"'), RECORD_MARK, -1)
    records = F.when(F.element_at(records, -1) == "", F.slice(records, 1, F.size(records) - 1)).otherwise(records)
    return F.transform(records, lambda r: F.transform(F.split(r, FIELD_MARK, -1), _unquote_field))


def parse_uploads(files: DataFrame) -> DataFrame:
    """One row per uploaded file: its header and its data records (fields
    with empty values as null)."""
    parsed = files.select(
        "file_id", "file_name", "target_table", "uploaded_at", split_records(F.col("body")).alias("_recs")
    )
    records = F.when(F.size("_recs") > 1, F.slice("_recs", 2, F.size("_recs") - 1)).otherwise(F.array())
    return parsed.select(
        "file_id",
        "file_name",
        "target_table",
        "uploaded_at",
        F.coalesce(F.get("_recs", F.lit(0)), F.array()).alias("header"),
        F.transform(records, lambda r: F.transform(r, lambda v: F.when(v != "", v))).alias("records"),
    )


def field(header: Column, fields: Column, name: str) -> Column:
    """The record's field for column ``name``; null when the header lacks it
    or the record is too short."""
    pos = F.array_position(header, name)
    return F.when((pos > 0) & (pos <= F.size(fields)), F.element_at(fields, pos.cast("int")))


def records(parsed: DataFrame) -> DataFrame:
    """One row per data record: file columns, record_no (from 1), fields."""
    # Outer, as Spark would otherwise parse each body once more, where it is stored, to leave out files without records.
    return parsed.select(
        "file_id", "file_name", "target_table", "uploaded_at", "header",
        F.posexplode_outer("records").alias("_i", "fields"),
    ).where("_i IS NOT NULL").withColumn("record_no", (F.col("_i") + 1).cast("bigint")).drop("_i")


def csv_scan(parsed: DataFrame) -> DataFrame:
    """One row per (file_id, record_no, column_name) of every data record."""
    recs = records(parsed)
    cells = recs.select(
        "file_id", "target_table", "record_no", "fields", F.posexplode_outer("header").alias("_j", "column_name")
    ).where("_j IS NOT NULL")
    value = F.when(F.col("_j") < F.size("fields"), F.element_at("fields", (F.col("_j") + 1).cast("int")))
    return cells.select("file_id", "target_table", "record_no", "column_name", value.alias("value"))
