"""Price bars: how each symbol's quotes moved within a time window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.operators.ordering import time_bucket


def price_bars(quotes: DataFrame, width_seconds: float = 60) -> DataFrame:
    """Open, high, low and close price and the number of quotes per symbol and window.

    ``quotes`` are parsed and hold each message once. Windows are counted from the
    epoch, and one without quotes has no bar. The first and last quote are those
    with the least and greatest ``(ts, seq)``; quotes without a number for a price
    are left out. Each input partition sends one row per symbol and window, so a
    symbol with most of the quotes costs no more than others.
    """
    width = int(round(width_seconds * 1_000_000))
    place = F.struct("ts", "seq")
    return (quotes.where(~F.isnan("price"))
            .groupBy("symbol", time_bucket(F.col("ts"), width_seconds).alias("_window"))
            .agg(F.min_by("price", place).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max_by("price", place).alias("close"), F.count(F.lit(1)).alias("quotes"))
            .select("symbol", F.timestamp_micros(F.col("_window") * F.lit(width)).alias("window_start"), "open", "high", "low", "close", "quotes"))
