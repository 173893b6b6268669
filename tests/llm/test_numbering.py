"""Numbers within groups, on rows made up for the test."""

from pyspark.sql import functions as F

from cartwheel.llm.numbering import numbered


def test_numbers_have_no_gaps_and_whole_rows_are_shuffled_once(spark):
    group = F.when(F.col("id") % 5 > 0, F.col("id") % 5).alias("kind")
    rows = spark.range(3000).select("id", group, F.repeat(F.lit("x"), 20).alias("load"))
    out = numbered(rows, "kind", [F.col("id")], "at", parts=7)
    found = {}
    for r in out.collect():
        found.setdefault(r["kind"], []).append(r["at"])
    assert set(found) == {None, 1, 2, 3, 4}
    assert all(sorted(numbers) == list(range(600)) for numbers in found.values())
    plan = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") == 4  # one of the rows, three of the counts of each part
