"""Block-rate counters, error totals, retention and lateness against brute force."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from tests.builders import message_log, outcomes
from tests.conftest import data_root
from tickbook.operators import counters, quality, routing
from tickbook.sources.messages import read_messages
from tickbook.sources.tables import read_message_log, read_publish_outcomes


def test_delivery_worked_case(spark):
    df = outcomes(spark, [(1, 0.0, "w0", False, "timeout"), (2, 0.1, "w0", True, None),
                          (3, 0.5, "w0", True, None), (4, 0.6, "w0", False, "reset"),
                          (5, 1.0, "w0", True, None), (6, 1.5, "w0", True, None),
                          (7, 1.6, "w0", False, None)])
    got = sorted((r.block, r.elapsed_ms, r.per_second, r.last_seq)
                 for r in counters.delivery_throughput(df, 2).collect())
    assert got == [(0, 500, 4.0, 3), (1, 1000, 2.0, 6)]
    errs = sorted((r.seq, r.total_errors) for r in counters.delivery_errors(df).collect())
    assert errs == [(1, 1), (4, 2)]


def _brute_blocks(pdf: pd.DataFrame, block: int, start=None):
    pdf = pdf.sort_values(["ts", "seq"]).reset_index(drop=True)
    out = []
    begin = start if start is not None else (pdf.ts.iloc[0] if len(pdf) else None)
    for k in range(len(pdf) // block):
        end = pdf.iloc[(k + 1) * block - 1]
        ms = end.ts.value // 1_000_000 - begin.value // 1_000_000
        rate = math.inf if ms == 0 else 1000.0 * block / ms
        out.append((k, block, int(ms), rate, int(end.seq)))
        begin = end.ts
    return out


@pytest.fixture(scope="module")
def sf001_messages(spark):
    folder = os.path.join(data_root(), "sf0.001")
    return read_messages(read_message_log(spark, f"{folder}/message_log.parquet"))


def test_throughput_matches_brute_force(sf001_messages):
    pdf = sf001_messages.select("seq", "ts").toPandas()
    got = sorted(tuple(r) for r in counters.throughput(sf001_messages, 97, bucket_seconds=300)
                 .select("block", "n", "elapsed_ms", "per_second", "last_seq").collect())
    assert got == _brute_blocks(pdf, 97)


def test_throughput_by_key_matches_brute_force(sf001_messages):
    pdf = sf001_messages.select("seq", "ts", "subject").toPandas()
    expected = sorted((s, *row) for s, g in pdf.groupby("subject") for row in _brute_blocks(g, 5))
    got = sorted(tuple(r) for r in counters.throughput_by_key(sf001_messages, "subject", 5).collect())
    assert got == expected


def test_delivery_matches_brute_force(spark):
    df = read_publish_outcomes(spark, os.path.join(data_root(), "odd", "publish_outcomes.parquet"))
    pdf = df.toPandas()
    expected, errors = [], []
    for w, g in pdf.groupby("writer"):
        g = g.sort_values(["ts", "seq"])
        for row in _brute_blocks(g[g.acked], 50, start=g.ts.iloc[0]):
            expected.append((w, *row))
        errs = g[(~g.acked) & g.error.notna()]
        errors += [(w, int(s), i + 1) for i, s in enumerate(errs.seq)]
    got = sorted(tuple(r) for r in counters.delivery_throughput(df, 50).collect())
    assert got == sorted(expected)
    got_err = sorted((r.writer, r.seq, r.total_errors) for r in counters.delivery_errors(df).collect())
    assert got_err == sorted(errors)


def test_retention_matches_brute_force(sf001_messages):
    routed = routing.route_messages(sf001_messages)
    limits = {"QUOTES": 333, "POSITIONS": 50, "MVSTR": 7}
    got = sorted(r.seq for r in routing.retain_latest(routed, limits, bucket_seconds=120).collect())
    pdf = routed.select("seq", "ts", "stream").toPandas()
    expected = []
    for s, g in pdf.groupby("stream"):
        expected += list(g.sort_values(["ts", "seq"], ascending=False).seq[:limits[s]])
    assert got == sorted(int(x) for x in expected)


def test_late_messages_match_brute_force(spark):
    msgs = read_messages(read_message_log(
        spark, os.path.join(data_root(), "odd", "message_log.parquet")))
    pdf = msgs.select("seq", "ts").toPandas().sort_values("seq").reset_index(drop=True)
    prior = pdf.ts.cummax().shift(1)
    late = pdf[pdf.ts < prior - pd.Timedelta(seconds=60)]
    got = sorted((r.seq, r.lateness_ms)
                 for r in quality.late_messages(msgs, 60, seqs_per_range=50, ranges_per_group=3).collect())
    expected = sorted((int(s), int((prior[i] - pdf.ts[i]).value // 1_000_000))
                      for i, s in zip(late.index, late.seq))
    assert got == expected


def test_dedupe_counts_copies(spark):
    log = message_log(spark, [(1, 0, "a", "x"), (1, 0, "a", "x"), (1, 0, "a", "x"), (2, 1, "b", None),
                              (2, 1, "b", None), (3, 2, "c", "y")])
    assert sorted((r.seq, r.copies) for r in quality.dedupe_messages(log).collect()) == [(1, 3), (2, 2)]
