"""Subject filtering, routing into the three logs, and per-log retention.

The bus stores three logs: ``QUOTES`` (subjects ``quotes.*``), ``POSITIONS``
(``positions``) and ``MVSTR`` (``mvupdates``). Messages of any other subject
are not stored. Each log keeps only its newest messages, by ``(ts, seq)``, up
to a message limit.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.subjects import matches
from tickbook.operators.ordering import DEFAULT_BUCKET_SECONDS, time_bucket

# Log name -> subscription pattern of the subjects it stores.
LOG_SUBJECTS = {
    "QUOTES": "quotes.*",
    "POSITIONS": "positions",
    "MVSTR": "mvupdates",
}

# Log name -> number of newest messages kept.
LOG_LIMITS = {
    "QUOTES": 1_000_000,
    "POSITIONS": 100_000,
    "MVSTR": 100_000,
}


def filter_subject(messages: DataFrame, pattern: str = "quotes.>") -> DataFrame:
    """Messages whose subject matches ``pattern``; columns unchanged."""
    return messages.where(matches(F.col("subject"), pattern))


def stream_of(subject) -> F.Column:
    """Name of the log that stores ``subject``, or null when none does."""
    expr = None
    for name, pattern in LOG_SUBJECTS.items():
        cond = matches(subject, pattern)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def route_messages(messages: DataFrame) -> DataFrame:
    """Messages stored by one of the logs, with ``stream`` naming it."""
    return (messages.withColumn("stream", stream_of(F.col("subject")))
            .where(F.col("stream").isNotNull()))


def _limit_column(limits: Mapping[str, int], key: str):
    expr = None
    for name, n in limits.items():
        cond = F.col(key) == F.lit(name)
        expr = F.when(cond, F.lit(int(n))) if expr is None else expr.when(cond, F.lit(int(n)))
    return expr


def _newest_buckets(bucketed: DataFrame, key: str, limits: Mapping[str, int]) -> DataFrame:
    """Each key's newest time buckets that reach its limit, with the room left for their rows."""
    counts = bucketed.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    newer = (Window.partitionBy(key).orderBy(F.col("_bucket").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    return (counts
            .withColumn("_newer", F.coalesce(F.sum("_n").over(newer), F.lit(0)))
            .withColumn("_limit", _limit_column(limits, key))
            .where(F.col("_limit").isNotNull() & (F.col("_newer") < F.col("_limit")))
            .withColumn("_room", F.col("_limit") - F.col("_newer"))
            .select(key, "_bucket", "_n", "_room"))


def newest_per_key(df: DataFrame, key: str, limits: Mapping[str, int],
                   bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Rows of each ``key`` value among its ``limits[key]`` greatest ``(ts, seq)``.

    Rows are counted per (key, time bucket). Buckets entirely within the
    newest ``N`` are kept without sorting, buckets entirely older are dropped,
    and only the one boundary bucket per key is ranked row by row. Keys
    missing from ``limits`` keep nothing.
    """
    b = df.withColumn("_bucket", time_bucket(F.col("ts"), bucket_seconds))
    plan = _newest_buckets(b, key, limits)
    tagged = b.join(plan, [key, "_bucket"])
    whole = tagged.where(F.col("_n") <= F.col("_room"))
    edge = tagged.where(F.col("_n") > F.col("_room"))
    rank = Window.partitionBy(key, "_bucket").orderBy(F.col("ts").desc(), F.col("seq").desc())
    edge_kept = (edge.withColumn("_rank", F.row_number().over(rank))
                 .where(F.col("_rank") <= F.col("_room")).drop("_rank"))
    return whole.unionByName(edge_kept).drop("_bucket", "_n", "_room")


def retain_latest(routed: DataFrame, limits: Mapping[str, int] | None = None,
                  bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Routed messages each log keeps: its ``N`` newest by ``(ts, seq)``."""
    limits = dict(LOG_LIMITS if limits is None else limits)
    return newest_per_key(routed, "stream", limits, bucket_seconds).select(*routed.columns)


def retained_since(log: DataFrame, limits: Mapping[str, int] | None = None,
                   bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> Column:
    """A condition on ``subject`` and ``ts`` that every message kept by :func:`retain_latest` meets.

    Counts messages by ``seq``, ``ts`` and ``subject`` alone, so a job can find
    where each log's newest messages begin before it reads any payload.
    """
    limits = dict(LOG_LIMITS if limits is None else limits)
    keys = route_messages(log.select("seq", "ts", "subject").distinct())
    newest = _newest_buckets(keys.withColumn("_bucket", time_bucket(F.col("ts"), bucket_seconds)), "stream", limits)
    since = {r["stream"]: F.timestamp_micros(F.lit(r["since"] * int(bucket_seconds * 1_000_000)))
             for r in newest.groupBy("stream").agg(F.min("_bucket").alias("since")).collect()}
    if not since:
        return F.lit(False)
    stored = [matches(F.col("subject"), LOG_SUBJECTS[name]) & (F.col("ts") >= start) for name, start in since.items()]
    return (F.col("ts") >= F.least(*since.values(), F.lit(None))) & reduce(or_, stored)
