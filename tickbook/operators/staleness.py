"""How old each symbol's price is while others keep ticking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.operators.ordering import time_bucket

BIN_SECONDS = 3600


def symbol_staleness(ticks: DataFrame, positions: DataFrame, width_seconds: float = 10,
                     stale_seconds: float = 60) -> DataFrame:
    """Per symbol and window end, the age of the symbol's last tick and its number of holders.

    ``ticks`` are conflated with ``width_seconds``. Each symbol has a row for
    every window end at which any symbol ticked, from its own first tick on.
    ``holders`` counts the owners with an earlier position, zero amounts
    included; a row is ``stale`` when someone holds the symbol and its price is
    older than ``stale_seconds``. Both are running values over one row per
    symbol and window, so a symbol's number of quotes or owners doesn't matter.
    """
    ends = ticks.select("window_end").distinct().withColumn("_bin", time_bucket(F.col("window_end"), BIN_SECONDS))
    last_bin = ends.agg(F.max("_bin")).first()[0]
    spans = ticks.groupBy("symbol").agg(F.min("window_end").alias("_first")).withColumn(
        "_bin", F.explode(F.sequence(time_bucket(F.col("_first"), BIN_SECONDS), F.lit(last_bin).cast("long"))))
    rows = (ends.join(spans, "_bin").where("window_end >= _first").select("symbol", "window_end")
            .join(ticks.select("symbol", "window_end", F.struct("window_end", "price").alias("_tick")),
                  ["symbol", "window_end"], "left")
            .withColumn("_new", F.lit(0).cast("long")).withColumn("_shown", F.lit(True)))
    width = int(round(width_seconds * 1_000_000))
    counted_from = F.timestamp_micros((time_bucket(F.col("_since"), width_seconds) + 1) * F.lit(width))
    holders = (positions.groupBy("owner", "symbol").agg(F.min("ts").alias("_since"))
               .groupBy("symbol", counted_from.alias("window_end")).agg(F.count(F.lit(1)).alias("_new"))
               .withColumn("_shown", F.lit(False)))
    so_far = Window.partitionBy("symbol").orderBy("window_end").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    age = F.unix_millis("window_end") - F.unix_millis("_last.window_end")
    return (rows.unionByName(holders, allowMissingColumns=True)
            .withColumn("_last", F.max("_tick").over(so_far)).withColumn("holders", F.sum("_new").over(so_far))
            .where("_shown")
            .select("symbol", "window_end", F.col("_last.window_end").alias("last_tick"), F.col("_last.price").alias("price"),
                    age.alias("age_ms"), "holders",
                    ((F.col("holders") > 0) & (age > F.lit(stale_seconds * 1000))).alias("stale")))
