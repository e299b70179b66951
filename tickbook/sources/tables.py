"""Fixed schemas and readers for the landed feeds.

Schemas are declared, never inferred, so that a malformed file fails loudly
instead of silently changing column types. Every reader returns a lazy
DataFrame; filters and projections applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("subject", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# Lines of both kinds in one upload; ``kind`` is ``quotes`` or ``positions``.
UPLOADS_SCHEMA = T.StructType([T.StructField("kind", T.StringType()), *LINES_SCHEMA])

PUBLISH_OUTCOMES_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("writer", T.StringType()),
    T.StructField("acked", T.BooleanType()),
    T.StructField("error", T.StringType()),
])

VALUE_PUBLISHES_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("writer", T.StringType()),
    T.StructField("acked", T.BooleanType()),
    T.StructField("payload", T.BinaryType()),
])


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    """The raw bus log (seq, ts, subject, payload bytes), redeliveries included."""
    return spark.read.schema(MESSAGE_LOG_SCHEMA).parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded text lines (seq, ts, line)."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def read_publish_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Completions of asynchronous publishes (seq, ts, writer, acked, error)."""
    return spark.read.schema(PUBLISH_OUTCOMES_SCHEMA).parquet(path)


def read_value_publishes(spark: SparkSession, path: str) -> DataFrame:
    """Attempts to publish a value update (seq, ts, writer, acked, payload bytes)."""
    return spark.read.schema(VALUE_PUBLISHES_SCHEMA).parquet(path)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
