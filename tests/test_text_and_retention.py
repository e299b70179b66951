"""Exact texts of doubles, and retention that reads only recent payloads."""

from __future__ import annotations

import random
import struct
from decimal import Decimal

from pyspark.sql import functions as F

from tests.builders import message_log
from tickbook.functions.text import double_text, market_value_text, position_text, quote_text
from tickbook.operators import routing
from tickbook.plans import jobs
from tickbook.sources.messages import read_messages
from tickbook.sources.tables import read_message_log

TEXTS = {
    2e23: "2.0E23", -2e23: "-2.0E23", 1e7: "1.0E7", 6.0: "6.0", 0.0005: "5.0E-4", 8.41e21: "8.41E21",
    1.2345678901234566e25: "1.2345678901234566E25", 4.9e-324: "4.9E-324", 1.7976931348623157e308: "1.7976931348623157E308",
    1.0013040949621707e17: "1.0013040949621707E17", 123456.789: "123456.789", -0.0: "-0.0", float("inf"): "Infinity", float("-inf"): "-Infinity",
}


def test_doubles_have_their_shortest_text(spark):
    df = spark.createDataFrame([(v, t) for v, t in TEXTS.items()], "v double, expected string")
    assert df.where(double_text(F.col("v")) != F.col("expected")).select("v", double_text(F.col("v"))).collect() == []


def test_random_doubles_of_any_size_have_their_shortest_text(spark):
    rnd = random.Random(11)
    values = [v for v in (struct.unpack("<d", rnd.randbytes(8))[0] for _ in range(60_000)) if v == v and 1e7 <= abs(v) < float("inf")]

    def digits(v):
        return len(Decimal(repr(v)).normalize().as_tuple().digits)

    df = spark.createDataFrame([(v, digits(v)) for v in values], "v double, digits int")
    text = double_text(F.col("v"))
    length = F.length(F.regexp_replace(text, r"E.*|\.0E.*|[-.]", ""))
    assert df.where((text.cast("double") != F.col("v")) | (length > F.greatest("digits", F.lit(2)))).select("v", text).collect() == []


def test_random_short_decimals_keep_their_digits(spark):
    rnd = random.Random(7)
    values = [float(f"{rnd.randint(1, 10 ** rnd.randint(1, 14))}e{rnd.randint(7, 280)}") for _ in range(20_000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", double_text(F.col("v")).alias("t")).collect()
    assert [r for r in rows if Decimal(r.t) != Decimal(repr(r.v))] == []


def test_whole_lines(spark):
    row = spark.range(1).select(
        market_value_text(F.lit("ann"), F.lit("AAA"), F.lit(3.0), F.lit(2e23)), quote_text(F.lit("AAA"), F.lit(0.5)),
        position_text(F.lit("ann"), F.lit("AAA"), F.lit(-2.0))).first()
    assert list(row) == ["MarketValue{owner='ann', symbol='AAA', amount='3.0', value=2.0E23}",
                         "windowed -> Quote{symbol='AAA', price=0.5}", "Position{owner='ann', symbol='AAA', amount=-2.0}"]


def test_retention_reads_only_recent_payloads(spark, sf001):
    log = read_message_log(spark, f"{sf001}/message_log.parquet")
    limits = {"QUOTES": 500, "POSITIONS": 70}
    kept = jobs.newest_messages(log, limits)
    plain = routing.retain_latest(routing.route_messages(read_messages(log)), limits)
    assert kept.groupBy("stream").count().orderBy("stream").collect() == [("POSITIONS", 70), ("QUOTES", 500)]
    assert kept.exceptAll(plain).count() == 0
    scans = [x for x in kept._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in x and "payload" in x]
    assert scans and all("GreaterThanOrEqual(ts," in x for x in scans)


def test_retention_of_an_empty_log(spark):
    assert jobs.newest_messages(message_log(spark, [])).count() == 0
