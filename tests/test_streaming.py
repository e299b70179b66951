"""Streaming jobs equal their batch counterparts across micro-batches and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.builders import message_log, outcomes
from tests.compare import assert_same, spark_rows
from tickbook.operators import conflate, counters, parse, routing, valuation
from tickbook.sources.messages import read_messages
from tickbook.streaming import jobs as sj

# seq, seconds, subject, payload. Copies of seq 3 and 12 arrive in later files;
# seqs 40 and 41 are more than the one-hour allowance behind the rest and are late.
FILES = [
    [(1, 0.1, "positions", "ann,AAA,10"), (2, 0.2, "quotes.AAA", "5.0"),
     (3, 0.7, "quotes.AAA", "6.0"), (4, 0.8, "quotes.BBB", "20.0")],
    [(5, 1.2, "positions", "bob,BBB,3"), (6, 1.3, "positions", "bob,AAA,-2"),
     (7, 1.5, "quotes.AAA", "7.0"), (3, 0.7, "quotes.AAA", "6.0"), (8, 1.6, "quotes.AAA", "oops")],
    [(9, 2.0, "positions", "ann,AAA,0"), (10, 3.0, "quotes.AAA", "7.0"),
     (11, 3.5, "sys.heartbeat", None), (12, 3.6, "quotes.CCC", "1e2")],
    [(13, 5000.0, "positions", "cat,CCC,4"), (12, 3.6, "quotes.CCC", "1e2"),
     (14, 5000.5, "quotes.CCC", "0x1p3"), (15, 5001.0, "quotes.AAA", "8")],
    [(40, 1000.0, "positions", "ann,AAA,99"), (16, 5002.2, "quotes.AAA", "9"),
     (17, 5003.0, "positions", "bob,AAA,1"), (41, 1.0, "positions", "cat,CCC,7")],
]
LATE_SEQS = {40, 41}


def _land(spark, folder, files):
    for rows in files:
        message_log(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _all_rows(spark, files, drop_late=True):
    rows = [r for f in files for r in f if not (drop_late and r[0] in LATE_SEQS)]
    return message_log(spark, rows)


def _two_runs(spark, scratch_dir, run_files):
    """Land the first three files, run, land the rest, run again (a restart)."""
    source = os.path.join(scratch_dir, "source")
    _land(spark, source, FILES[:3])
    run_files(source)
    _land(spark, source, FILES[3:])
    run_files(source)
    return source


@pytest.mark.parametrize("scope", ["per_symbol", "last_tick"])
def test_valuation_stream_equals_batch(spark, scratch_dir, scope):
    state = os.path.join(scratch_dir, "state")

    def run(source):
        proc = sj.valuation_processor(state, scope)
        sj.ordered(sj.message_stream(spark, source, 1), proc, os.path.join(scratch_dir, "chk"))

    _two_runs(spark, scratch_dir, run)
    proc = sj.valuation_processor(state, scope)
    proc.flush(spark)
    assert proc.late_rows(spark) == len(LATE_SEQS)
    got = sj.slice_output(spark, state, "values")
    msgs = read_messages(_all_rows(spark, FILES))
    ticks = conflate.conflate_quotes(parse.parse_quotes(msgs))
    expected = valuation.market_values(ticks, parse.parse_positions(msgs), scope)
    cols = ["trigger", "owner", "symbol", "amount", "value", "ts", "seq"]
    assert_same(spark_rows(got, cols), spark_rows(expected, cols))
    assert sj.value_log(spark, state).count() == expected.count()


def test_conflation_stream_equals_batch(spark, scratch_dir):
    state = os.path.join(scratch_dir, "state")

    def run(source, flush=False):
        sj.ordered(sj.message_stream(spark, source, 1), sj.conflation_processor(state), os.path.join(scratch_dir, "chk"), flush=flush)

    source = os.path.join(scratch_dir, "source")
    _land(spark, source, FILES[:3])
    run(source)
    _land(spark, source, FILES[3:])
    run(source, flush=True)
    msgs = read_messages(_all_rows(spark, FILES))
    expected = conflate.conflate_quotes(parse.parse_quotes(msgs), 10)
    got = sj.slice_output(spark, state, "ticks")
    assert_same(spark_rows(got, expected.columns), spark_rows(expected))
    assert got.where(F.col("text").startswith("windowed -> Quote{symbol='")).count() == got.count()


def test_landing_writes_each_message_once(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")

    def run(source):
        sj.land_messages(sj.message_stream(spark, source, 1), out, os.path.join(scratch_dir, "chk"))

    _two_runs(spark, scratch_dir, run)
    got = spark.read.parquet(out)
    expected = read_messages(_all_rows(spark, FILES, drop_late=False))
    assert_same(spark_rows(got, expected.columns), spark_rows(expected))


def test_throughput_by_key_stream(spark, scratch_dir):
    state = os.path.join(scratch_dir, "state")

    def run(source):
        proc = sj.throughput_by_key_processor(state, block=2)
        sj.ordered(sj.message_stream(spark, source, 1), proc, os.path.join(scratch_dir, "chk"))

    _two_runs(spark, scratch_dir, run)
    sj.throughput_by_key_processor(state, block=2).flush(spark)
    got = sj.slice_output(spark, state, "reports")
    expected = counters.throughput_by_key(read_messages(_all_rows(spark, FILES)), "subject", 2)
    assert_same(spark_rows(got, expected.columns), spark_rows(expected))


def test_delivery_streams(spark, scratch_dir):
    rows = [(i, i * 0.25, f"w{i % 2}", i % 5 != 0, None if i % 5 else f"err {i}")
            for i in range(1, 41)]
    source = os.path.join(scratch_dir, "source")
    for k in range(0, 40, 10):
        outcomes(spark, rows[k:k + 10]).coalesce(1).write.mode("append").parquet(source)
    rates = os.path.join(scratch_dir, "rates")
    errors = os.path.join(scratch_dir, "errors")
    p1 = sj.delivery_throughput_processor(rates, block=3, delay_seconds=1)
    sj.ordered(sj.outcomes_stream(spark, source, 1), p1, os.path.join(scratch_dir, "c1"), flush=True)
    p2 = sj.delivery_errors_processor(errors, delay_seconds=1)
    sj.ordered(sj.outcomes_stream(spark, source, 1), p2, os.path.join(scratch_dir, "c2"), flush=True)
    batch = outcomes(spark, rows)
    exp_rates = counters.delivery_throughput(batch, 3)
    assert_same(spark_rows(sj.slice_output(spark, rates, "reports"), exp_rates.columns),
                spark_rows(exp_rates))
    exp_err = counters.delivery_errors(batch)
    assert_same(spark_rows(sj.slice_output(spark, errors, "errors"), exp_err.columns),
                spark_rows(exp_err))


def test_routing_and_quarantine_streams(spark, scratch_dir):
    routed_out = os.path.join(scratch_dir, "routed")
    quote_rej = os.path.join(scratch_dir, "qrej")
    pos_rej = os.path.join(scratch_dir, "prej")
    logs = os.path.join(scratch_dir, "logs")
    limits = {"QUOTES": 4, "POSITIONS": 3, "MVSTR": 1}

    def run(source):
        sj.route_messages(sj.message_stream(spark, source, 1), routed_out,
                          os.path.join(scratch_dir, "c1"))
        sj.quote_rejects(sj.message_stream(spark, source, 1), quote_rej,
                         os.path.join(scratch_dir, "c2"))
        sj.position_rejects(sj.message_stream(spark, source, 1), pos_rej,
                            os.path.join(scratch_dir, "c3"))
        sj.log_retention(sj.message_stream(spark, source, 1), logs,
                         os.path.join(scratch_dir, "c4"), limits)

    _two_runs(spark, scratch_dir, run)
    everything = _all_rows(spark, FILES, drop_late=False)
    msgs = read_messages(everything)
    expected = routing.route_messages(msgs)
    got = spark.read.parquet(routed_out).select(*expected.columns)
    assert_same(spark_rows(got), spark_rows(expected))
    exp_q = parse.quote_rejects(everything)
    assert_same(spark_rows(spark.read.parquet(quote_rej), exp_q.columns), spark_rows(exp_q))
    exp_p = parse.position_rejects(everything)
    assert_same(spark_rows(spark.read.parquet(pos_rej), exp_p.columns), spark_rows(exp_p))
    kept = sj.retained_logs(spark, logs).select(*expected.columns)
    exp_kept = routing.retain_latest(expected, limits)
    assert_same(spark_rows(kept), spark_rows(exp_kept))


def test_conflation_stream_drops_and_counts_late_quotes(spark, scratch_dir):
    # Made-up quotes: the third is 7.5 s behind with 5 s allowed, though its window is still open.
    source, state = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "state")

    def run(flush):
        processor = sj.conflation_processor(state, delay_seconds=5)
        sj.ordered(sj.message_stream(spark, source, 1), processor, os.path.join(scratch_dir, "chk"), flush=flush)
        return processor.late_rows(spark), [(r.symbol, r.price) for r in sj.slice_output(spark, state, "ticks").orderBy("window_end", "symbol").collect()]

    _land(spark, source, [[(1, 1.0, "quotes.AAA", "1"), (2, 9.0, "quotes.BBB", "2")], [(3, 1.5, "quotes.CCC", "3"), (4, 9.5, "quotes.AAA", "4")]])
    assert run(flush=True) == (1, [("AAA", 4.0), ("BBB", 2.0)])
    # After the flush a quote for a released window counts as late; a later one makes a tick.
    _land(spark, source, [[(5, 9.7, "quotes.DDD", "5"), (6, 12.0, "quotes.DDD", "6")]])
    assert run(flush=True) == (2, [("AAA", 4.0), ("BBB", 2.0), ("DDD", 6.0)])
