"""Both jobs on a running bus, the value log they keep, and stores that batches barely touch."""

from __future__ import annotations

import os

from tests.builders import message_log
from tests.compare import assert_same, spark_rows
from tickbook.plans import jobs
from tickbook.sources.sinks import read_state
from tickbook.streaming import jobs as sj

# Made-up messages: the first file is on the bus before the service starts.
OLD = [(1, 0.0, "positions", "ann,AAA,5"), (2, 0.5, "quotes.AAA", "1")]
NEW = [[(3, 1.0, "positions", "bob,AAA,2"), (4, 1.5, "quotes.AAA", "3"), (5, 2.5, "positions", "bob,AAA,4")],
       [(6, 9000.0, "quotes.AAA", "7"), (7, 9000.2, "quotes.BBB", "2"), (4, 1.5, "quotes.AAA", "3")],
       [(8, 9001.0, "positions", "cat,AAA,1"), (9, 100.0, "positions", "ann,BBB,9"), (10, 9100.0, "quotes.AAA", "8")]]


def _land(spark, source, rows):
    message_log(spark, rows).coalesce(1).write.mode("append").parquet(source)


def test_service_sees_only_new_messages_and_resumes(spark, scratch_dir, capsys):
    source, folder = os.path.join(scratch_dir, "bus"), os.path.join(scratch_dir, "service")
    _land(spark, source, OLD)
    sj.live_service(spark, source, folder, available_now=True)
    for k, rows in enumerate(NEW):
        _land(spark, source, rows)
        sj.live_service(spark, source, folder, available_now=True, flush=k == 2, console=True)
    log = message_log(spark, [r for rows in NEW for r in rows if r[0] != 9])
    values = sj.slice_output(spark, f"{folder}/valuation/job", "values")
    expected = jobs.valuation_job(log)
    assert_same(spark_rows(values, expected.columns), spark_rows(expected))
    ticks = sj.slice_output(spark, f"{folder}/conflation/job", "ticks")
    expected = jobs.conflation_job(log)
    assert_same(spark_rows(ticks, expected.columns), spark_rows(expected))
    assert sorted(capsys.readouterr().out.split("\n")) == sorted(["", *(r.text for r in ticks.collect())])
    assert sj.valuation_processor(f"{folder}/valuation/job").late_rows(spark) == 1


def test_a_small_batch_leaves_other_buckets_alone(spark, scratch_dir):
    source, state = os.path.join(scratch_dir, "bus"), os.path.join(scratch_dir, "state")

    def run(rows):
        _land(spark, source, rows)
        sj.position_book(sj.message_stream(spark, source), state, os.path.join(scratch_dir, "checkpoint"))
        return read_state(spark, state)["book"]

    before = run([(i, float(i), "positions", f"o{i},AAA,{i}") for i in range(200)])
    after = run([(999, 999.0, "positions", "o7,AAA,1.5")])
    assert len(before) > 50 and sum(before[b] != after[b] for b in before) == 1
    book = {r.owner: r.amount for r in sj.stored_book(spark, state).collect()}
    assert book == {f"o{i}": 1.5 if i == 7 else float(i) for i in range(200)}


def test_waiting_messages_are_written_once(spark, scratch_dir):
    source, state = os.path.join(scratch_dir, "bus"), os.path.join(scratch_dir, "state")
    paths = []
    for rows in ([(i, i / 100, "quotes.AAA", str(i)) for i in range(50)], [(60, 2.0, "quotes.AAA", "5")], [(61, 4.0, "quotes.AAA", "6")]):
        _land(spark, source, rows)
        sj.ordered(sj.message_stream(spark, source), sj.conflation_processor(state), os.path.join(scratch_dir, "checkpoint"))
        paths.append([w["path"] for w in read_state(spark, state)["waiting"]])
    assert paths[0] == paths[2][:1] and len(paths[2]) == 3
    assert [spark.read.parquet(p).count() for p in paths[2]] == [1, 1, 1]


def test_positions_are_printed_once_as_they_arrive(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "bus"), os.path.join(scratch_dir, "printed")
    for rows in ([(1, 5000.0, "positions", "ann,AAA,5"), (2, 1.0, "positions", "junk")], [(1, 5000.0, "positions", "ann,AAA,5"), (3, 0.0, "positions", "bob,AAA,1")]):
        _land(spark, source, rows)
        sj.print_positions(sj.message_stream(spark, source), out, os.path.join(scratch_dir, "checkpoint"))
    assert sorted(r.text for r in spark.read.parquet(out).collect()) == [
        "Position{owner='ann', symbol='AAA', amount=5.0}", "Position{owner='bob', symbol='AAA', amount=1.0}"]
