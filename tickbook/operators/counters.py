"""Throughput counters: a rate report for every full block of B events.

Events are numbered 1, 2, ... in ``(ts, seq)`` order (per key where there is
one). Each full block of B gives one report; a final partial block gives
none. A block's elapsed time runs from its start to its last event, both
truncated to whole milliseconds: the first block starts at the first event
(or, for deliveries, at the writer's first completion of any kind), each later
block at the previous block's last event. The rate is ``1000.0 * B /
elapsed_ms``, infinite when no time elapsed.

Events are counted per key and minute first. Only minutes in which a block ends
are then put in order, each by itself, so no step needs all events of a key in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.operators.ordering import DEFAULT_BUCKET_SECONDS, number_in_order, time_bucket

DEFAULT_BLOCK = 10_000
REPORT_COLUMNS = ["block", "n", "elapsed_ms", "per_second", "last_seq"]


def rate(n: Column, elapsed_ms: Column) -> Column:
    """``1000.0 * n / elapsed_ms``; infinite (signed by n) when elapsed is zero."""
    return (F.when(elapsed_ms == 0, F.lit(float("inf")))
            .otherwise(F.lit(1000.0) * n / elapsed_ms.cast("double")))


def _bucket_counts(counted: DataFrame, keys: Sequence[str], bucket_seconds: float) -> DataFrame:
    """Rows per key and bucket of time, with the first time."""
    return (counted.groupBy(*keys, time_bucket(F.col("ts"), bucket_seconds).alias("_bucket"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first")))


def _block_ends(counted: DataFrame, keys: Sequence[str], block: int, counts: DataFrame, bucket_seconds: float) -> DataFrame:
    """The last row of each full block: keys, block, ``_end`` and ``last_seq``.

    ``counts`` has ``base_count``, the rows of the key counted before. Running
    sums of it show which buckets a block ends in; no other rows are sorted.
    """
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("base_count") + F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    with_end = (counts.withColumn("_before", before).where(f"(_before + _n) div {block} > _before div {block}")
                .select(*keys, "_bucket", "_before"))
    within = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy("ts", "seq"))
    return (counted.select(*keys, "ts", "seq", time_bucket(F.col("ts"), bucket_seconds).alias("_bucket"))
            .join(with_end, [*keys, "_bucket"]).withColumn("_idx", F.col("_before") + within)
            .where(F.col("_idx") % block == 0)
            .select(*keys, F.expr(f"_idx div {block} - 1").alias("block"), F.col("ts").alias("_end"), F.col("seq").alias("last_seq")))


def _reports(ends: DataFrame, keys: Sequence[str], block: int, open_blocks: DataFrame) -> DataFrame:
    """Rate reports from block ends, each of which also starts the next block.

    ``open_blocks`` gives the start of each key's first block here: keys, block, ``_start``.
    """
    sides = F.array(F.struct("block", "_end", "last_seq", F.lit(None).cast("timestamp").alias("_start")),
                    F.struct((F.col("block") + 1).alias("block"), F.lit(None).cast("timestamp").alias("_end"),
                             F.lit(None).cast("long").alias("last_seq"), F.col("_end").alias("_start")))
    elapsed = F.unix_millis("_end") - F.unix_millis("_start")
    return (ends.select(*keys, F.inline(sides)).unionByName(open_blocks, allowMissingColumns=True)
            .groupBy(*keys, "block").agg(*(F.max(c).alias(c) for c in ("_start", "_end", "last_seq")))
            .where("_end is not null")
            .select(*keys, "block", F.lit(block).cast("long").alias("n"), elapsed.alias("elapsed_ms"), "last_seq", F.col("_end").alias("end_ts"))
            .withColumn("per_second", rate(F.col("n"), F.col("elapsed_ms")))
            .select(*keys, *REPORT_COLUMNS, "end_ts"))


def block_reports(counted: DataFrame, keys: Sequence[str], block: int = DEFAULT_BLOCK,
                  clock_start: DataFrame | None = None,
                  bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
                  with_end_ts: bool = False) -> DataFrame:
    """Rate reports per ``keys`` for every full block of ``block`` counted rows.

    ``counted`` holds the rows that fill blocks (columns ``ts``, ``seq`` and
    the keys). ``clock_start`` gives, per key, ``start_ts`` of the first block;
    by default the key's first counted row. ``with_end_ts`` adds ``end_ts``,
    the time of the block's last row.
    """
    if block <= 0:
        raise ValueError("block size must be positive")
    keys = list(keys)
    if not keys:
        return block_reports(counted.withColumn("_all", F.lit(0)), ["_all"], block, clock_start, bucket_seconds, with_end_ts).drop("_all")
    counts = _bucket_counts(counted, keys, bucket_seconds)
    ends = _block_ends(counted, keys, block, counts.withColumn("base_count", F.lit(0)), bucket_seconds)
    if clock_start is None:
        clock_start = counts.groupBy(*keys).agg(F.min("_first").alias("start_ts"))
    first = clock_start.select(*keys, F.lit(0).cast("long").alias("block"), F.col("start_ts").alias("_start"))
    reports = _reports(ends, keys, block, first)
    return reports if with_end_ts else reports.drop("end_ts")


def throughput(messages: DataFrame, block: int = DEFAULT_BLOCK,
               bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Rate reports over all messages: block, n, elapsed_ms, per_second, last_seq."""
    return block_reports(messages, [], block, bucket_seconds=bucket_seconds)


def throughput_by_key(messages: DataFrame, key: str = "subject", block: int = DEFAULT_BLOCK,
                      bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Rate reports with a separate counter per ``key`` (the subject by default)."""
    return block_reports(messages, [key], block, bucket_seconds=bucket_seconds)


def delivery_throughput(outcomes: DataFrame, block: int = DEFAULT_BLOCK,
                        bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
                        with_end_ts: bool = False) -> DataFrame:
    """Per writer, the rate of acknowledged publishes per full block of acks.

    The clock starts at the writer's first completion of any kind, even a
    failure; only acknowledgements fill blocks.
    """
    acked = outcomes.where(F.col("acked"))
    start = outcomes.groupBy("writer").agg(F.min("ts").alias("start_ts"))
    return block_reports(acked, ["writer"], block, start, bucket_seconds, with_end_ts)


def delivery_errors(outcomes: DataFrame,
                    bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each failed publish with its writer's running error total.

    An error is a completion that was not acknowledged and carries an error
    text. The total counts the writer's errors up to and including this one
    in ``(ts, seq)`` order and never resets.
    """
    errors = outcomes.where(~F.col("acked") & F.col("error").isNotNull())
    numbered = number_in_order(errors.select("writer", "seq", "ts", "error"), ["writer"],
                               "total_errors", bucket_seconds)
    return numbered.select("writer", "seq", "ts", "error", "total_errors")


CARRY_COLUMNS = ["base_count", "base_start"]


def continue_blocks(counted: DataFrame, keys: Sequence[str], block: int, carry: DataFrame,
                    clock_start: DataFrame,
                    bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Block reports for a new slice of events, continuing counters from ``carry``.

    ``counted`` holds the slice's rows that fill blocks, all later in
    ``(ts, seq)`` than anything counted before. ``carry`` holds, per key,
    ``base_count`` (rows counted so far) and ``base_start`` (start of the open
    block); keys missing from it start from ``clock_start`` (keys,
    ``start_ts``) with a count of zero. Returns the slice's reports and the
    carry to keep for the next slice.
    """
    keys = list(keys)
    if not keys:
        counted = counted.withColumn("_all", F.lit(0))
        carry = carry.withColumn("_all", F.lit(0)) if "_all" not in carry.columns else carry
        clock_start = clock_start.withColumn("_all", F.lit(0))
        reports, new_carry = continue_blocks(counted, ["_all"], block, carry, clock_start,
                                             bucket_seconds)
        return reports.drop("_all"), new_carry.drop("_all")
    fresh = (clock_start.join(carry.select(*keys), keys, "left_anti")
             .select(*keys, F.lit(0).cast("long").alias("base_count"),
                     F.col("start_ts").alias("base_start")))
    carry_all = carry.select(*keys, *CARRY_COLUMNS).unionByName(fresh)
    counts = _bucket_counts(counted, keys, bucket_seconds)
    ends = _block_ends(counted, keys, block, counts.join(carry_all.select(*keys, "base_count"), keys), bucket_seconds)
    reports = _reports(ends, keys, block, carry_all.select(
        *keys, F.expr(f"base_count div {block}").alias("block"), F.col("base_start").alias("_start")))
    counts = counts.groupBy(*keys).agg(F.sum("_n").alias("_n"))
    last_end = ends.groupBy(*keys).agg(F.max(F.struct("block", "_end")).alias("_last"))
    new_carry = (carry_all.join(counts, keys, "left").join(last_end, keys, "left")
                 .select(*keys,
                         (F.col("base_count") + F.coalesce(F.col("_n"), F.lit(0))).alias("base_count"),
                         F.coalesce(F.col("_last._end"), F.col("base_start")).alias("base_start")))
    return reports, new_carry
