"""Data-quality reports on the bus log: redeliveries and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_LATE_SECONDS = 60
SEQS_PER_RANGE = 10_000
RANGES_PER_GROUP = 10_000


def dedupe_messages(log: DataFrame) -> DataFrame:
    """Messages stored more than once: seq, ts, subject and the number of copies."""
    return (log.groupBy("seq", "ts", "subject").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_messages(messages: DataFrame, late_seconds: float = DEFAULT_LATE_SECONDS,
                  seqs_per_range: int = SEQS_PER_RANGE,
                  ranges_per_group: int = RANGES_PER_GROUP) -> DataFrame:
    """Messages that arrived behind the event-time watermark a live job would hold.

    Arrival order is ``seq`` order. For each message ``max_prior_ts`` is the
    greatest ``ts`` of all messages with a smaller ``seq``; a message is late
    when ``ts < max_prior_ts - late_seconds``. The running maximum is taken
    within ranges of ``seq`` of a fixed width and carried across them in two
    levels, from summaries of ranges and of groups of ranges, so a task holds
    one range or one group's summaries.
    """
    b = messages.withColumn("_bucket", F.floor(F.col("seq") / F.lit(seqs_per_range)).cast("long"))
    within = (Window.partitionBy("_bucket").orderBy("seq")
              .rowsBetween(Window.unboundedPreceding, -1))
    per_bucket = b.groupBy("_bucket").agg(F.max("ts").alias("_bmax"))
    per_bucket = per_bucket.withColumn("_group", F.floor(F.col("_bucket") / F.lit(ranges_per_group)))
    groups = per_bucket.groupBy("_group").agg(F.max("_bmax").alias("_gmax"))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("_group", F.max("_gmax").over(before).alias("_gcarry"))
    earlier = (Window.partitionBy("_group").orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.withColumn("_bcarry", F.max("_bmax").over(earlier)).join(groups, "_group").select(
        "_bucket", F.greatest("_bcarry", "_gcarry").alias("_carry"))
    prior = (b.withColumn("_within", F.max("ts").over(within))
             .join(carry, "_bucket")
             .withColumn("max_prior_ts", F.greatest("_within", "_carry")))
    delay = F.expr(f"make_dt_interval(0, 0, 0, {float(late_seconds)})")
    lateness = F.floor((F.unix_micros("max_prior_ts") - F.unix_micros("ts")) / 1000).cast("long")
    return (prior.where(F.col("ts") < F.col("max_prior_ts") - delay)
            .select("seq", "ts", "subject", "max_prior_ts", lateness.alias("lateness_ms")))
