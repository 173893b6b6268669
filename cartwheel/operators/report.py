"""The data quality report: six sections as rows, as one JSON document and
as Markdown tables.

All six sections are computed in one plan: a union of small results (table
counts, the two checks, three top-k lists and the cohort table) in which
each entry also carries its JSON record and its Markdown line. That small
result is the only thing materialised; the report rows, the document and
the Markdown are projections of it. No section is joined to another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECTIONS = ("table_row_counts", "validations", "top_products", "high_value_customers", "anomalies", "cohort_insights")
REPORT_COLUMNS = ("section", "position", "entry_key", "figure", "status")
CHECK_ORDER = ("orders_without_items", "payment_mismatches")
NO_ANOMALIES = "There are no payments to review."
#: Columns of each section, in the JSON records and in the Markdown tables.
COLUMNS = {
    "table_row_counts": ("table_name", "row_count"),
    "validations": ("check", "status", "details"),
    "top_products": ("rank", "product_id", "name", "revenue"),
    "high_value_customers": ("rank", "user_id", "customer_name", "segment", "revenue"),
    "anomalies": ("rank", "payment_id", "order_id", "user_id", "order_status", "payment_status", "amount"),
    "cohort_insights": ("cohort_month", "customers", "cohort_revenue"),
}


def heading(section: str) -> str:
    return "## " + section.replace("_", " ").capitalize()


def _table_line(cells: list[Column]) -> Column:
    """One row of a Markdown table; bars and line breaks inside a cell are kept from ending it."""
    texts = [F.regexp_replace(F.regexp_replace(F.coalesce(c.cast("string"), F.lit("")), r"\|", r"\\|"), r"\s*[\r\n]+\s*", " ") for c in cells]
    return F.concat(F.lit("| "), F.concat_ws(" | ", *texts), F.lit(" |"))


def _entries(df: DataFrame, section: str, position: Column, key: str, figure: str, status: Column | None = None, record: Column | None = None) -> DataFrame:
    columns = COLUMNS[section]
    return df.select(
        F.lit(section).alias("section"),
        position.cast("int").alias("position"),
        F.col(key).cast("string").alias("entry_key"),
        F.col(figure).cast("double").alias("figure"),
        (status if status is not None else F.lit(None)).cast("string").alias("status"),
        (record if record is not None else _json(*columns)).alias("record"),
        _table_line([F.col(c) for c in columns]).alias("line"),
    )


def _json(*cols: str) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def report_entries(
    counts: DataFrame,
    validations: DataFrame,
    top_products: DataFrame,
    customers: DataFrame,
    anomalies: DataFrame,
    cohorts: DataFrame,
    table_order: tuple[str, ...],
) -> DataFrame:
    """One row per report entry: the report columns plus its JSON record and
    Markdown line."""
    table_pos = F.array_position(F.array(*[F.lit(t) for t in table_order]), F.col("table_name"))
    check_pos = F.array_position(F.array(*[F.lit(c) for c in CHECK_ORDER]), F.col("check"))
    month_pos = F.row_number().over(Window.orderBy(F.col("cohort_month").asc_nulls_first()))  # over the month rows only
    name = F.to_json(F.array("table_name"))
    count = F.concat(name.substr(F.lit(2), F.length(name) - 2), F.lit(":"), F.col("row_count").cast("string"))
    parts = [
        _entries(counts, "table_row_counts", table_pos, "table_name", "row_count", record=count),
        _entries(validations, "validations", check_pos, "check", "details", F.col("status")),
        _entries(top_products, "top_products", F.col("rank"), "product_id", "revenue"),
        _entries(customers, "high_value_customers", F.col("rank"), "user_id", "revenue"),
        _entries(anomalies, "anomalies", F.col("rank"), "payment_id", "amount"),
        _entries(cohorts.withColumn("_p", month_pos), "cohort_insights", F.col("_p"), "cohort_month", "cohort_revenue"),
    ]
    return reduce(DataFrame.unionByName, parts)


def report_rows(entries: DataFrame) -> DataFrame:
    """(section, position, entry_key, figure, status)."""
    return entries.select(*REPORT_COLUMNS)


def report_document(entries: DataFrame) -> DataFrame:
    """One row with ``document``: a JSON object with the six sections, the
    table counts as an object and the other sections as arrays in order."""
    sec = F.array_position(F.array(*[F.lit(s) for s in SECTIONS]), F.col("section"))
    ordered = F.array_sort(F.collect_list(F.struct("position", "record")))
    records = F.array_join(F.transform(ordered, lambda x: x["record"]), ",")
    per_section = entries.groupBy("section").agg(records.alias("body"))
    skeleton = entries.sparkSession.createDataFrame([(s,) for s in SECTIONS], "section string")
    pieces = skeleton.join(per_section, "section", "left").select(
        sec.alias("_o"),
        F.concat(
            F.lit('"'), F.col("section"), F.lit('":'),
            F.when(F.col("section") == "table_row_counts", F.concat(F.lit("{"), F.coalesce("body", F.lit("")), F.lit("}")))
            .otherwise(F.concat(F.lit("["), F.coalesce("body", F.lit("")), F.lit("]"))),
        ).alias("piece"),
    )
    body = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_o", "piece"))), lambda x: x["piece"]), ",")
    return pieces.agg(F.concat(F.lit("{"), body, F.lit("}")).alias("document"))


def markdown_lines(entries: DataFrame) -> DataFrame:
    """(position, line) of the Markdown report: a title, then a heading and a table
    for each section, or a sentence in place of the table when there are no anomalies."""
    spark = entries.sparkSession
    sec = F.array_position(F.array(*[F.lit(s) for s in SECTIONS]), F.col("section"))
    fixed = [(0, 0, "# Data quality report")]
    for i, (section, columns) in enumerate(COLUMNS.items(), 1):
        bars = [f"| {' | '.join(c.replace('_', ' ') for c in columns)} |", "|" + " --- |" * len(columns)]
        fixed += [(i, p - 3, line) for p, line in enumerate(["", heading(section), "", *bars], -1)]
    headers = spark.createDataFrame(fixed, "s int, p int, line string")
    lines = entries.select(sec.alias("s"), F.col("position").alias("p"), "line")
    anomalies = SECTIONS.index("anomalies") + 1
    none = (
        entries.filter(F.col("section") == "anomalies")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") == 0)
        .select(F.lit(anomalies).alias("s"), F.lit(1).alias("p"), F.lit(NO_ANOMALIES).alias("line"))
    )
    empty_table = none.select("s").withColumn("gone", F.lit(True))
    headers = headers.join(F.broadcast(empty_table), "s", "left").where("gone IS NULL OR p < -1").drop("gone")
    everything = reduce(DataFrame.unionByName, [headers, lines, none])
    # The window runs over the report's few dozen lines.
    return everything.select(F.row_number().over(Window.orderBy("s", "p")).cast("int").alias("position"), "line")
