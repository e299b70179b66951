"""What the market value feed costs to store and to render, next to its number of rows."""

from __future__ import annotations

import os
import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import at, message_log
from tickbook.functions.text import market_value_text
from tickbook.operators import  profit, valuation
from tickbook.plans import jobs
from tickbook.streaming import jobs as sj

# Made-up messages: 20 owners hold a symbol that ticks 200 times.
ROWS = [*((i, 0, "positions", f"owner{i},AAA,{i}") for i in range(1, 21)),
        *((100 + t, t + 0.5, "quotes.AAA", str(t)) for t in range(1, 201))]
VALUES = 20 * 200


def _stored_rows(spark, folder: str) -> int:
    files = [os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    return sum(spark.read.parquet(f).count() for f in files)


def test_streamed_values_take_the_room_of_their_input(spark, scratch_dir):
    source, state = f"{scratch_dir}/bus", f"{scratch_dir}/state"
    message_log(spark, ROWS).coalesce(1).write.parquet(source)
    sj.ordered(sj.message_stream(spark, source), sj.valuation_processor(state), f"{scratch_dir}/checkpoint", flush=True)
    assert sj.slice_output(spark, state, "values").count() == VALUES
    assert sj.value_log(spark, state).count() == VALUES
    outputs = [name for name in os.listdir(f"{state}/out") if name != "value_log"]
    assert sum(_stored_rows(spark, f"{state}/out/{name}") for name in outputs) < 2 * len(ROWS)


def test_value_log_is_filled_from_the_newest_values_only(spark, scratch_dir):
    values = jobs.valuation_job(message_log(spark, ROWS), value_log=f"{scratch_dir}/log", keep=50)
    assert values.count() == VALUES
    newest = values.orderBy(F.desc("ts"), F.desc("seq")).limit(40).select("ts", "owner", "text")
    kept = spark.read.parquet(f"{scratch_dir}/log")
    assert kept.count() == 50
    assert newest.join(kept.select("ts", "owner", F.col("payload").cast("string").alias("text")), ["ts", "owner", "text"]).count() == 40


def test_profit_is_summed_up_per_run_of_ticks(spark):
    ticks, positions = jobs.valuation_inputs(message_log(spark, ROWS))
    runs = profit.runs_of_values(valuation.values_per_run(*valuation.quote_runs(ticks, positions)))
    assert 0 < runs.count() < VALUES / 40
    expected = profit.profit_and_loss(valuation.market_values(ticks, positions)).collect()
    assert len(expected) == 20
    assert sorted(map(tuple, jobs.profit_and_loss(message_log(spark, ROWS)).collect())) == sorted(map(tuple, expected))


def test_rendering_stays_short_enough_to_run_compiled(spark, capsys):
    numbers = spark.range(10).select((F.col("id") * 1.5).alias("v"))
    numbers.select(market_value_text(F.lit("ann"), F.lit("AAA"), F.col("v"), F.col("v") * 3)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # the Java virtual machine never compiles a method of more than 8000 bytes
    assert sizes and max(sizes) < 8000


def test_positions_are_placed_among_ticks_once_for_both_kinds_of_values(spark, capsys):
    feed = jobs.market_values(message_log(spark, [*ROWS, (400, 90.2, "positions", "owner1,AAA,7")]), "last_tick")
    assert feed.count() == VALUES + 1
    feed.explain()
    assert capsys.readouterr().out.count("Union") == 1  # only that of the two kinds


def test_text_shared_by_a_run_is_rendered_before_its_values_arise(spark, capsys):
    jobs.valuation_job(message_log(spark, ROWS)).explain()
    plan = capsys.readouterr().out
    joined = plan.index("Join")
    assert "MarketValue{" not in plan[:joined]
    assert "MarketValue{" in plan[joined:]


def test_micro_batches_are_not_cached_with_their_payloads(spark, scratch_dir, capsys):
    def prepare(rows):
        rows.explain()
        return rows.select("seq", "ts", "_time")

    processor = sj.OrderedSlices(f"{scratch_dir}/state", 0, prepare, lambda spark, released, op, *_: op)
    processor(message_log(spark, ROWS), 0)
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "InMemory" not in plan


def _stored_feed(spark, slices):
    """Made-up slices of a stream, each with its ticks and positions, as runs of ticks."""
    stored = [[df.withColumn("slice", F.lit(k)) for df in valuation.quote_runs(ticks, positions)] for k, (ticks, positions) in enumerate(slices)]
    return [reduce(DataFrame.unionByName, tables) for tables in zip(*stored, strict=True)]
