"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a table that was
written and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.llm import decontamination, ngram_join, packing, pii, quality
from tickbook.llm.queries import TOKENIZER, read
from tickbook.llm.texts import store


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with neutral names for the columns that no stage reads, so that none meets a stage's own."""
    return docs.toDF(*(c if c in ("doc_id", "text") else f"aside_{i}" for i, c in enumerate(docs.columns)))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null and empty texts are judged as texts without words, repeated rows alike.
    """
    model = quality.train(docs, read(spark, folder, "labels"))
    scored = quality.with_quality_score(_set_aside(docs), model)
    return scored.where(F.col("quality_score") >= quality.ACCEPT_FROM).drop("quality_score").toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Ids may be shared or missing, so rows are told apart by a key made of id and
    text, which is the same whenever a task runs again. Only exact copies share
    it, and one of them is kept. Null and empty texts are near duplicates of nothing.
    """
    columns, docs = docs.columns, _set_aside(docs)
    key = F.xxhash64("doc_id", "text")
    groups = store(ngram_join.near_duplicate_groups(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "component_id"), "near-duplicates")
    ids = docs.select(key.alias("row_key"), F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key.alias("row_key")).alias("place")).distinct()
    kept = groups.distinct().join(ids, "row_key").groupBy("component_id").agg(F.min("place").alias("first")).select(F.col("first.row_key").alias("row_key"))
    docs_kept = docs.withColumn("row_key", key).join(kept, "row_key", "left_semi")
    copied = groups.groupBy("row_key").count().where("count > 1").select("row_key")
    if copied.isEmpty():
        return docs_kept.select(docs.columns).toDF(*columns)
    return docs_kept.join(copied, "row_key", "left_anti").unionByName(
        docs_kept.join(copied, "row_key", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns).toDF(*columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item; null and empty texts stay."""
    return decontamination.without_contaminated(docs, read(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts, and keep ``n_chars`` in step with them; null texts stay null."""
    length = F.coalesce(F.length("text"), F.lit(0))
    before = docs.withColumn("n_chars", F.col("n_chars") - length)
    return pii.redact_personal_data(before, pii.train(docs)).withColumn("n_chars", F.col("n_chars") + length).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences; a null or empty text is a separator alone."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
