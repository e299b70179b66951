"""Copies are dropped with little state, and logs are trimmed without reading them."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from tests.builders import message_log
from tests.compare import assert_same, spark_rows
from tickbook.operators import routing
from tickbook.sources import segments
from tickbook.sources.messages import read_messages
from tickbook.sources.sinks import read_state
from tickbook.streaming import jobs as sj
from tickbook.streaming.copies import RANGE, first_copies, mark_seen


def test_bitmap_tells_new_numbers_and_shrinks_when_complete():
    rng = random.Random(2)
    seen, known = bytes(RANGE // 8), set()
    while len(known) < RANGE:
        # from another range of numbers than the first
        seqs = [7 * RANGE + rng.randrange(RANGE) for _ in range(RANGE)] if len(known) < RANGE - 50 else list(range(7 * RANGE, 8 * RANGE))
        seen, new = mark_seen(seen, np.array(seqs))
        expected = []
        for s in seqs:
            expected.append(s not in known)
            known.add(s)
        assert new.tolist() == expected
    assert seen is None
    assert mark_seen(None, np.array([7 * RANGE]))[1].tolist() == [False]


def test_state_follows_ranges_and_not_messages(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "out")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    # one complete range, two numbers of the next, and copies in a second file
    rows = spark.range(RANGE, 2 * RANGE + 2).select(F.col("id").alias("seq"), F.timestamp_micros("id").alias("ts"), F.lit("quotes.AAA").alias("subject"),
                                                    F.lit("1").cast("binary").alias("payload"))
    for part in (rows, rows.where("seq % 50 = 0")):
        part.coalesce(1).write.mode("append").parquet(source)
    query = sj.land_messages(sj.message_stream(spark, source, 1), out, checkpoint)
    assert spark.read.parquet(out).count() == RANGE + 2
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    assert first_copies(sj.message_stream(spark, source)).schema == sj.message_stream(spark, source).schema


def test_needed_segments_in_any_order():
    def segment(first, last, messages):
        return {"first": first, "last": last, "messages": messages}

    old, overlapping, new = segment(0, 10, 5), segment(5, 25, 4), segment(20, 30, 6)
    assert segments.needed_segments([new, old, overlapping], 6) == [new, overlapping]
    assert segments.needed_segments([new, old, overlapping], 7) == [new, old, overlapping]
    assert segments.needed_segments([old, new], 0) == []


def test_retention_drops_and_joins_segments(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(segments, "MAX_SEGMENTS", 3)
    source, state = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "state")
    files = [[(10 * k + i, 10.0 * k + i, "quotes.AAA" if i % 3 else "positions", f"{k}") for i in range(9)] for k in (0, 1, 3, 2, 4, 5)]
    files.append([(900, 1.0, "sys.heartbeat", "x")])
    for rows in files:
        message_log(spark, rows).coalesce(1).write.mode("append").parquet(source)
    limits = {"QUOTES": 8, "POSITIONS": 14, "MVSTR": 1}
    sj.log_retention(sj.message_stream(spark, source, 1), state, os.path.join(scratch_dir, "checkpoint"), limits)
    logs = read_state(spark, state)["logs"]
    assert sum(s["messages"] for s in logs["QUOTES"]) < 8 + 6 and len(logs["POSITIONS"]) <= 3
    everything = routing.route_messages(read_messages(message_log(spark, [r for rows in files for r in rows])))
    assert_same(spark_rows(sj.retained_logs(spark, state)), spark_rows(routing.retain_latest(everything, limits), ["seq", "ts", "subject", "payload", "stream"]))
