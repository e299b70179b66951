"""Order-dependent helpers that stay distributed when one key is hot.

Several operators are defined on the order ``(ts, seq)`` within a key (or over
all rows): numbering rows, finding the next row, running totals. A window
partitioned by the key alone would put a hot key, or everything when there is
no key, into one task. These helpers partition by ``(key, time bucket)``
instead and stitch buckets together through a small per-bucket summary, which
holds one row per key and bucket rather than one per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 60


def time_bucket(ts: Column, bucket_seconds: float) -> Column:
    """Index of the ``bucket_seconds``-wide interval holding ``ts``, from the epoch."""
    width = int(bucket_seconds * 1_000_000)
    if width <= 0:
        raise ValueError("bucket_seconds must be positive")
    return F.floor(F.unix_micros(ts) / F.lit(width)).cast("long")


def _window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def number_in_order(df: DataFrame, keys: Sequence[str], name: str = "idx",
                    bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``name`` = 1, 2, ... per ``keys`` in ``(ts, seq)`` order.

    Rows are numbered within ``(keys, bucket)``; each bucket then adds the
    number of rows of all earlier buckets of its key, taken from a running sum
    over the per-bucket counts. Key columns must be non-null.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", time_bucket(F.col("ts"), bucket_seconds))
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = _window(keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_bucket").orderBy("ts", "seq")
    numbered = b.withColumn("_rn", F.row_number().over(within))
    return (numbered.join(offsets, [*keys, "_bucket"])
            .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_bucket", "_rn", "_offset"))


def with_next(df: DataFrame, keys: Sequence[str], column: str, name: str,
              bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``name``: ``column`` of the next row of the same ``keys`` in ``(ts, seq)`` order.

    ``column`` must be non-null and never fall in that order, as ``ts`` itself or
    a running count. Null for the last row of a key. Within a bucket this is
    ``lead``; the last row of a bucket takes the first value of the key's next
    non-empty bucket. Key columns must be non-null.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", time_bucket(F.col("ts"), bucket_seconds))
    within = Window.partitionBy(*keys, "_bucket").orderBy("ts", "seq")
    led = b.withColumn("_lead", F.lead(column).over(within))
    firsts = b.groupBy(*keys, "_bucket").agg(F.min(column).alias("_first"))
    following = _window(keys).orderBy("_bucket")
    carry = firsts.select(*keys, "_bucket", F.lead("_first").over(following).alias("_carry"))
    return (led.join(carry, [*keys, "_bucket"])
            .withColumn(name, F.coalesce(F.col("_lead"), F.col("_carry")))
            .drop("_bucket", "_lead", "_carry"))


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: ``order`` and ``values`` of the row greatest in ``order``.

    A single ``max`` over a struct, aggregated partially on each input
    partition before the shuffle, so a hot key is combined map-side.
    """
    fields = [*order, *[v for v in values if v not in order]]
    agg = F.max(F.struct(*[F.col(c) for c in fields])).alias("_last")
    grouped = df.groupBy(*keys).agg(agg) if keys else df.agg(agg)
    return grouped.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in fields])
