"""Small hand-built inputs for tests."""

from __future__ import annotations

import datetime as dt

from tickbook.sources.tables import LINES_SCHEMA, MESSAGE_LOG_SCHEMA, PUBLISH_OUTCOMES_SCHEMA

EPOCH = dt.datetime(2024, 1, 1)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=round(seconds * 1_000_000))


def message_log(spark, rows):
    """rows: (seq, seconds, subject, payload str|bytes|None)."""
    data = []
    for seq, t, subject, payload in rows:
        if isinstance(payload, str):
            payload = payload.encode("utf-8")
        data.append((seq, at(t), subject, bytearray(payload) if payload is not None else None))
    return spark.createDataFrame(data, MESSAGE_LOG_SCHEMA)


def lines(spark, rows):
    """rows: (seq, seconds, line)."""
    return spark.createDataFrame([(s, at(t), line) for s, t, line in rows], LINES_SCHEMA)


def outcomes(spark, rows):
    """rows: (seq, seconds, writer, acked, error)."""
    return spark.createDataFrame([(s, at(t), w, a, e) for s, t, w, a, e in rows],
                                 PUBLISH_OUTCOMES_SCHEMA)
