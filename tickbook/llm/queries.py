"""Each operator over the tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.llm import decontamination, filter_audit, language, lexical_search, ngram_join, packing, pieces, pii, quality, secrets

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def id_remainder(n: int) -> Column:
    """Remainder by ``n`` of the CRC-32 of ``doc_id`` as text, which divides documents into folds."""
    return F.crc32(F.col("doc_id").cast("long").cast("string").cast("binary")) % n


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return pii.find_personal_data(read(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return secrets.find_secrets(read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return ngram_join.near_duplicate_groups(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from four fifths of the labels."""
    return quality.classify_quality(read(spark, folder, "documents"), read(spark, folder, "labels"), id_remainder(5) == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences; the tokenizer lies in ``$TOKENIZER_DIR``."""
    return packing.pack_documents(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.contaminated_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from two thirds of the labelled ones."""
    return language.identify_languages(read(spark, folder, "documents"), id_remainder(3) == 1)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order in which they may run."""
    outcomes = filter_audit.filter_outcomes(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return filter_audit.audit_filters(outcomes, filter_audit.TEXT_FILTERS)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents' piece ids and of the texts read back from them; the model lies in ``$TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    decoded = pieces.decode_pieces(pieces.encode_pieces(read(spark, folder, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
