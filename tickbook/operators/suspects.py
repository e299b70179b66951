"""Ticks whose price is implausible for their symbol, and what they distorted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.operators.valuation import arrivals_per_tick, revalue_on_quote

FACTOR = 2.0


def _usable(price):
    return (price > 0) & (price < float("inf"))


def usual_prices(ticks: DataFrame) -> DataFrame:
    """(symbol, usual_price): the median of each symbol's finite prices above zero.

    Equal prices are counted before they are put in order.
    """
    counts = ticks.where(_usable(F.col("price"))).groupBy("symbol", "price").agg(F.count(F.lit(1)).alias("n"))
    symbol = Window.partitionBy("symbol")
    placed = counts.select("symbol", "price", "n", F.sum("n").over(symbol.orderBy("price")).alias("upto"), F.sum("n").over(symbol).alias("total"))
    middle = placed.where("upto >= (total + 1) div 2 and upto - n < total div 2 + 1")
    return middle.groupBy("symbol").agg((F.min("price") / 2 + F.max("price") / 2).alias("usual_price"))


def suspect_ticks(ticks: DataFrame, factor: float = FACTOR) -> DataFrame:
    """Ticks that are unusable, or more than ``factor`` times above or below the usual price."""
    price, usual = F.col("price"), F.col("usual_price")
    odd = ~_usable(price) | (price > usual * factor) | (price < usual / factor)
    return (ticks.join(usual_prices(ticks), "symbol", "left").where(odd)
            .select("symbol", "window_end", "price", "seq", "usual_price"))


def with_updates(suspects: DataFrame, ticks: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``updates``, the number of market values computed from each suspect tick.

    These are one for each holder at the tick and one for each position that
    arrived while it was the latest. Only symbols with a suspect tick are valued,
    and holders at suspect ticks only. ``suspects`` is read several times, so pass
    a stored table.
    """
    symbols = suspects.select("symbol").distinct()
    ticks, positions = (df.join(symbols, "symbol", "left_semi") for df in (ticks, positions))
    held = revalue_on_quote(suspects, positions).groupBy("symbol", F.col("ts").alias("window_end")).agg(F.count(F.lit(1)).alias("n"))
    counts = (held.unionByName(arrivals_per_tick(ticks, positions))
              .groupBy("symbol", "window_end").agg(F.sum("n").alias("updates")))
    return (suspects.join(counts, ["symbol", "window_end"], "left")
            .select(*suspects.columns, F.coalesce("updates", F.lit(0)).alias("updates")))
