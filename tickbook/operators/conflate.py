"""Conflation: the last quote per symbol in each tumbling time window.

A conflated quote is called a tick. Windows are ``[k*W, (k+1)*W)`` counted from
the epoch; an empty window gives nothing and prices are not carried forward.
The last quote is the one with the greatest ``(ts, seq)``. A tick takes effect
at its window's end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.operators.ordering import latest_by


def window_spec(width_seconds: float) -> str:
    """Interval text for ``F.window`` from a width in seconds."""
    micros = int(round(width_seconds * 1_000_000))
    if micros <= 0:
        raise ValueError("window width must be positive")
    return f"{micros} microseconds"


def conflate_quotes(quotes: DataFrame, width_seconds: float = 1.0) -> DataFrame:
    """Ticks (symbol, window_start, window_end, price, seq) from parsed quotes.

    The reduction is partial per input partition (map-side combine), then
    final per (symbol, window), so a hot symbol costs one row per window and
    partition in the shuffle. Row order and redelivered copies do not matter.
    On a stream the window is Spark's event-time ``window`` so that a
    watermark can close it; on a table it is plain integer arithmetic on the
    epoch microseconds, which is cheaper and gives the same windows.
    """
    last = F.max(F.struct("ts", "seq", "price")).alias("_last")
    if quotes.isStreaming:
        w = F.window("ts", window_spec(width_seconds))
        grouped = quotes.groupBy("symbol", w.alias("w")).agg(last)
        start, end = F.col("w.start"), F.col("w.end")
    else:
        width = int(round(width_seconds * 1_000_000))
        index = F.floor(F.unix_micros("ts") / F.lit(width)).cast("long")
        grouped = quotes.groupBy("symbol", index.alias("_w")).agg(last)
        start = F.timestamp_micros(F.col("_w") * F.lit(width))
        end = F.timestamp_micros((F.col("_w") + 1) * F.lit(width))
    return grouped.select(
        "symbol",
        start.alias("window_start"),
        end.alias("window_end"),
        F.col("_last.price").alias("price"),
        F.col("_last.seq").alias("seq"),
    )


def latest_quotes(ticks: DataFrame) -> DataFrame:
    """The most recent tick of every symbol (symbol, window_end, price, seq)."""
    return latest_by(ticks, ["symbol"], ["window_end", "seq"], ["price"]).select(
        "symbol", "window_end", "price", "seq")


def latest_tick(ticks: DataFrame) -> DataFrame:
    """The single most recent tick over all symbols: greatest (window_end, seq).

    One row, or none when there are no ticks. This is the quote slot that
    valuation in ``last_tick`` scope remembers.
    """
    last = latest_by(ticks, [], ["window_end", "seq"], ["symbol", "price"])
    return (last.where(F.col("window_end").isNotNull())
            .select("symbol", "window_end", "price", "seq"))


def last_tick_per_window(ticks: DataFrame) -> DataFrame:
    """Per window end, the tick whose winning quote has the largest seq."""
    return latest_by(ticks, ["window_end"], ["seq"], ["symbol", "price"]).select(
        "window_end", "symbol", "price", "seq")
