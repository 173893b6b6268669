"""Remove passages of three or more lines that occurred earlier in the corpus.

Every window of three consecutive lines is hashed. Of the windows found more than
once, the occurrence in the smallest document id (then the earliest line) stays;
all later ones are removed, overlapping ones together. Only hashes and positions
of windows are grouped and joined, and everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import stored

WINDOW = 3
VISIBLE = r"\S"


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", removed: str | None = None) -> DataFrame:
    """The documents without the lines of repeated windows.

    Lines end at a line feed and are compared as they are. Windows of blank lines
    don't count, nor do occurrences that overlap the first one. A document of which
    nothing is left is dropped; all others keep their columns, and null, short and
    unrepeated texts stay as they are. Rows that share id and text are the same
    document and are treated alike. ``removed`` names an optional extra column
    with the number of lines taken out.
    """
    lines = F.split(F.col(text_col), "\n", -1)
    starts = F.sequence(F.lit(0), F.size("_lines") - WINDOW)
    rows = docs.select(F.col(id_col).alias("_id"), F.xxhash64(F.col(text_col)).alias("_print"), lines.alias("_lines"))
    rows = rows.where(F.size("_lines") >= WINDOW)

    def window(at):  # two independent hashes of three lines, null for blank ones
        a, b, c = (F.get("_lines", at + i) for i in range(WINDOW))
        two = F.struct(F.xxhash64(a, b, c).alias("one"), F.xxhash64(F.lit(1), c, b, a).alias("two"), at.alias("at"))
        return F.when(F.concat(a, b, c).rlike(VISIBLE), two)

    windows = rows.select("_id", "_print", F.explode(F.transform(starts, window)).alias("w")).where("w is not null")
    windows = stored(windows.select("w.one", "w.two", F.struct("_id", "_print", "w.at").alias("place")), "repeated-lines")
    first = windows.groupBy("one", "two").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    first = stored(first.drop("n"), "repeated-lines")
    same = F.col("place._id").eqNullSafe(F.col("first._id")) & (F.col("place._print") == F.col("first._print"))
    later = windows.join(first, ["one", "two"]).where(~same | (F.col("place.at") >= F.col("first.at") + WINDOW))
    gone = later.groupBy("place._id", "place._print").agg(F.collect_set("place.at").alias("_gone"))

    # The documents travel as one column, so that none of theirs can clash with those of this job.
    doc = F.col("_doc")
    lines = F.split(doc[text_col], "\n", -1)
    covered = F.array_distinct(F.flatten(F.transform("_gone", lambda at: F.sequence(at, at + WINDOW - 1))))
    every = F.sequence(F.lit(0), F.size(lines) - 1)
    left = F.array_except(every, covered)
    text = F.array_join(F.transform(left, lambda at: F.get(lines, at)), "\n")
    own = doc[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(doc[text_col]) == F.col("_print"))
    out = docs.select(F.struct("*").alias("_doc")).join(gone, own, "left").where(F.col("_gone").isNull() | text.rlike(VISIBLE))
    kept = F.when(F.col("_gone").isNull(), doc[text_col]).otherwise(text)
    columns = [(kept if c == text_col else doc[c]).alias(c) for c in docs.columns]
    if removed:
        columns.append(F.coalesce(F.size(covered), F.lit(0)).alias(removed))
    return out.select(*columns)
