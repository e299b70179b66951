"""Logs in segments, trimmed by dropping whole segments.

Each append makes one segment per log, of which the job's state keeps the path, the
number of messages and the first and last time. A segment is dropped once the log's
later ones hold all the messages it may keep, so trimming reads no message.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.operators.routing import retain_latest
from tickbook.sources.sinks import attempt_path

#: With more segments than this a log is written again as one.
MAX_SEGMENTS = 64
SCHEMA = "seq long, ts timestamp, subject string, payload string"

Segments = dict[str, list[dict]]


def needed_segments(segments: list[dict], limit: int) -> list[dict]:
    """Segments that may hold one of the newest ``limit`` messages, in whatever order they were appended."""
    return [s for s in segments if sum(later["messages"] for later in segments if later["first"] > s["last"]) < limit]


def _write(routed: DataFrame, folder: str, name: str) -> Segments:
    spark, path = routed.sparkSession, attempt_path(folder, name)
    routed.select("seq", "ts", "subject", "payload", "stream").write.mode("errorifexists").partitionBy("stream").parquet(path)
    written = spark.read.schema(f"{SCHEMA}, stream string").parquet(path)
    sizes = written.groupBy("stream").agg(F.count(F.lit(1)).alias("messages"), F.min(F.unix_micros("ts")).alias("first"), F.max(F.unix_micros("ts")).alias("last"))
    return {r["stream"]: [{"path": f"{path}/stream={r['stream']}", "messages": r["messages"], "first": r["first"], "last": r["last"]}]
            for r in sizes.collect()}


def append_to_logs(segments: Segments, routed: DataFrame, limits: Mapping[str, int], folder: str, name: str) -> Segments:
    """Append messages, each with its log in ``stream``, and return the segments that the logs still need."""
    added = _write(routed, folder, name)
    kept = {log: needed_segments(segments.get(log, []) + added.get(log, []), limits.get(log, 0)) for log in segments | added}
    for log, parts in kept.items():
        if len(parts) > MAX_SEGMENTS:
            whole = retain_latest(read_logs(routed.sparkSession, {log: parts}), limits)
            kept[log] = _write(whole, folder, f"{name}-{log}")[log]
    return kept


def read_logs(spark: SparkSession, segments: Segments) -> DataFrame:
    """All messages in the segments, with their log in ``stream``."""
    rows = spark.createDataFrame([], f"{SCHEMA}, stream string")
    for log, parts in segments.items():
        if parts:
            rows = rows.unionByName(spark.read.schema(SCHEMA).parquet(*(s["path"] for s in parts)).withColumn("stream", F.lit(log)))
    return rows
