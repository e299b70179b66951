"""Decoded bus messages: one row per log sequence, payload as UTF-8 text.

The bus redelivers: a message may appear several times in the log with the
same ``seq`` (rows equal in ``seq`` are copies). Every downstream operator
works on decoded, de-duplicated messages.

De-duplication groups by ``(seq, ts, subject)``. For copies this is the same
as grouping by ``seq`` alone, and because ``subject`` and ``ts`` are grouping
keys, Catalyst pushes subject and time filters of downstream operators below
the shuffle and into the Parquet scan. The payload
is decoded after the shuffle, once per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def decode_utf8(payload: Column) -> Column:
    """Bytes as UTF-8 text; each maximal invalid subsequence becomes U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def valid_utf8(payload: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (null stays null)."""
    return F.is_valid_utf8(payload.cast("string"))


def distinct_messages(log: DataFrame, where: Column | None = None) -> DataFrame:
    """Raw log rows, one per ``seq``, payload still as bytes.

    ``where`` is applied before de-duplication; it must be a predicate on
    ``seq``, ``ts`` or ``subject`` (the same for every copy).
    """
    if where is not None:
        log = log.where(where)
    return log.groupBy("seq", "ts", "subject").agg(F.first("payload").alias("payload"))


def read_messages(log: DataFrame, after_seq: int | None = None,
                  where: Column | None = None) -> DataFrame:
    """Decoded messages (seq, ts, subject, payload string), one per seq.

    ``after_seq`` is a durable cursor: only messages with a greater ``seq``
    are returned, so reading after ``a`` and then after the highest ``seq``
    returned gives, together, one complete read.
    """
    cond = where
    if after_seq is not None:
        c = F.col("seq") > F.lit(after_seq)
        cond = c if cond is None else (cond & c)
    raw = distinct_messages(log, cond)
    return raw.select("seq", "ts", "subject", decode_utf8(F.col("payload")).alias("payload"))


def decoded_copies(log: DataFrame, where: Column | None = None) -> DataFrame:
    """Decoded messages with redelivered copies kept (no shuffle).

    For reductions that keep the latest row by ``(ts, seq)`` (ticks, the
    book), a copy changes nothing: it equals its original in every column.
    Skipping de-duplication there lets the reduction combine rows map-side,
    so the log's largest part, the quotes, is never shuffled row by row.
    """
    if where is not None:
        log = log.where(where)
    return log.select("seq", "ts", "subject",
                              decode_utf8(F.col("payload")).alias("payload"))


def decoded_with_validity(log: DataFrame, where: Column | None = None) -> DataFrame:
    """Decoded messages plus ``utf8_ok``, whether the stored bytes were valid."""
    raw = distinct_messages(log, where)
    return raw.select(
        "seq", "ts", "subject",
        decode_utf8(F.col("payload")).alias("payload"),
        valid_utf8(F.col("payload")).alias("utf8_ok"),
    )
