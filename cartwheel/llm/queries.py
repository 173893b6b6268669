"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder that holds ``documents.parquet`` and
its companions. Tokenizer files are found in the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.decontamination import find_passages
from cartwheel.llm.nearest import nearest
from cartwheel.llm.packing import pack_documents
from cartwheel.llm.piece_counts import piece_counts
from cartwheel.llm.repeated_lines import without_repeated_lines
from cartwheel.llm.repeated_passages import repeated_passages
from cartwheel.llm.secret_spans import secret_spans
from cartwheel.llm.sharding import shard_documents
from cartwheel.llm.similar_texts import similar_groups
from cartwheel.llm.surrogates import with_surrogates
from cartwheel.llm.toxicity import learnable, toxicity_scores


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages of lines that occurred earlier."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return without_repeated_lines(docs, removed="n_removed")


def sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents' pieces in sequences of 2048 tokens."""
    return pack_documents(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return similar_groups(table(spark, root, "documents"), size=3, percent=90)


def even_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    rows = shard_documents(table(spark, root, "documents"), shards=16)
    return rows.select("*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that documents share with earlier ones, small changes included."""
    return repeated_passages(table(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; a third of the labels is held out."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").where(learnable(F.col("doc_id")))
    scored = toxicity_scores(docs, labels, name="score").drop("text")
    return scored.select(
        "doc_id", (~learnable(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and word pieces of every document."""
    return piece_counts(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and whose."""
    found = find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def personal_data(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Documents with invented values in place of personal data and secrets. Without a
    ``key``, one is drawn that nobody knows; releases that must match need the same one."""
    return with_surrogates(table(spark, root, "documents"), key=key or token_hex(32))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and other secrets of every document: counts and places."""
    found = secret_spans(table(spark, root, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "tagged")
    return found.select(
        "doc_id",
        *map(number, ("assign", "access", "hex")),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
