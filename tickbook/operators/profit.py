"""What moved the market value of each holding: prices or changes of position."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.operators.ordering import time_bucket

BUCKET_SECONDS = 3600
#: Sums of a holding's changes in value, by what made them and their sign.
PARTS = {"price_gain": ("quote", 1), "price_loss": ("quote", -1),
         "position_added": ("position", 1), "position_removed": ("position", -1)}


def _part(change, trigger, name: str):
    kind, sign = PARTS[name]
    return F.coalesce(F.sum(F.when((trigger == kind) & (change * sign > 0), change)), F.lit(0.0)).alias(name)


def _sum_of(changes: str, sign: int):
    return F.aggregate(changes, F.lit(0.0), lambda total, change: F.when(change * sign > 0, total + change).otherwise(total))


def _finite(value):
    return F.abs(value) < float("inf")


def single_updates(updates: DataFrame) -> DataFrame:
    """Updates as stretches of one value each, for :func:`moved_values`."""
    place = F.struct("ts", (F.col("trigger") == "position").alias("late"), "seq")
    return updates.where(_finite(F.col("value"))).select(
        "owner", "symbol", place.alias("_place"), F.struct("trigger", "value").alias("_first"), F.col("value").alias("_last"),
        *(F.lit(0.0).alias(name) for name in PARTS))


def runs_of_values(runs: DataFrame) -> DataFrame:
    """Rows of :func:`valuation.values_per_run` as stretches of values that only prices moved."""
    values = F.col("_values")
    changes = F.zip_with(F.slice(values, F.lit(2), F.size(values)), values, lambda value, previous: value - previous)
    sums = {name: _sum_of("_changes", sign) if kind == "quote" else F.lit(0.0) for name, (kind, sign) in PARTS.items()}
    return (runs.where(F.exists("values", _finite)).withColumn("_values", F.filter("values", _finite)).withColumn("_changes", changes)
            .select("owner", "symbol", F.struct("ts", F.lit(False).alias("late"), "seq").alias("_place"),
                    F.struct(F.lit("quote").alias("trigger"), values[0].alias("value")).alias("_first"),
                    F.element_at(values, -1).alias("_last"), *(column.alias(name) for name, column in sums.items())))


def _joined(stretches: DataFrame, keys: list[str]) -> DataFrame:
    """Stretches that follow each other as one for each of ``keys``, with the changes from each to the next."""
    entering = F.col("_first.value") - F.lag("_last").over(Window.partitionBy(*keys).orderBy("_place"))
    return stretches.withColumn("_entering", entering).groupBy(*keys).agg(
        F.min("_place").alias("_place"), F.min_by("_first", "_place").alias("_first"), F.max_by("_last", "_place").alias("_last"),
        *((F.sum(name) + _part(F.col("_entering"), F.col("_first.trigger"), name)).alias(name) for name in PARTS))


def moved_values(stretches: DataFrame, bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Per owner and symbol, the first and last value and the sums of the changes between.

    Stretches of consecutive updates are put in order within a bucket of time; a
    bucket's first one follows the last one of the bucket before, so a busy
    holding is spread over its buckets and only one row for each of them is
    ordered as a whole.
    """
    holding = ["owner", "symbol"]
    buckets = _joined(stretches.withColumn("_bucket", time_bucket(F.col("_place.ts"), bucket_seconds)), [*holding, "_bucket"])
    return _joined(buckets, holding).select(*holding, F.col("_first.value").alias("open_value"), *PARTS, F.col("_last").alias("close_value"))


def profit_and_loss(updates: DataFrame, bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """:func:`moved_values` of a market value feed.

    Values that are NaN or infinite are left out. At equal time an arriving
    position comes after a tick.
    """
    return moved_values(single_updates(updates), bucket_seconds)
