"""Subject patterns, quote and position validation, numbers and line ingestion."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import message_log
from tickbook.functions import numbers, subjects
from tickbook.operators import parse
from tickbook.sources.messages import read_messages


def _match(spark, subject_list, pattern):
    df = spark.createDataFrame([(s,) for s in subject_list], "subject string")
    return [r.m for r in df.select(subjects.matches(F.col("subject"), pattern).alias("m")).collect()]


def test_subject_patterns(spark):
    subs = ["quotes.A", "quotes.BRK.B", "quotes", "positions", "quotes.A.", "quotes."]
    assert _match(spark, subs, "quotes.*") == [True, False, False, False, False, False]
    assert _match(spark, subs, "quotes.>") == [True, True, False, False, True, False]
    assert _match(spark, subs, "positions") == [False, False, False, True, False, False]


def test_bad_pattern_rejected():
    with pytest.raises(ValueError):
        subjects.pattern_regex("a.>.b")


NUMBER_CASES = {
    "12.5": 12.5, " 12.5 ": 12.5, "12.5\n": 12.5, "1e3": 1000.0, "-3": -3.0, "+.5": 0.5,
    "5.": 5.0, "1d": 1.0, "2.5F": 2.5, "0x1p3": 8.0, "0x1.8p1": 3.0, "-Infinity": -math.inf,
    "Infinity": math.inf, "NaN": math.nan, "-NaN": math.nan, "1e400": math.inf,
    "nan": None, "inf": None, " inf ": None, "-inf": None, "INFINITY": None, "": None,
    "abc": None, "0x10": None, "1_000": None, "1,5": None, "１２": None,
    "Infinityd": None, "1e": None, ".": None, "0x.p1": None,
}


def test_numbers(spark):
    df = spark.createDataFrame([(k,) for k in NUMBER_CASES], "s string")
    got = {r.s: r.v for r in df.select("s", numbers.to_number(F.col("s")).alias("v")).collect()}
    for text, expected in NUMBER_CASES.items():
        v = got[text]
        if expected is None:
            assert v is None, text
        elif math.isnan(expected):
            assert v is not None and math.isnan(v), text
        else:
            assert v == expected, text


@settings(max_examples=40, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_number_round_trip(spark_session_for_hypothesis, x):
    df = spark_session_for_hypothesis.createDataFrame([(repr(x),)], "s string")
    assert df.select(numbers.to_number(F.col("s"))).first()[0] == x


@pytest.fixture(scope="module")
def spark_session_for_hypothesis(spark):
    return spark


def test_quote_subjects(spark):
    log = message_log(spark, [
        (1, 0, "quotes.A", "1"), (2, 0, "quotes.A.", "2"), (3, 0, "quotes", "3"),
        (4, 0, "quotes.", "4"), (5, 0, "quotes..A", "5"), (6, 0, "quotes.BRK.B", "6"),
        (7, 0, "QUOTES.A", "7"), (8, 0, "quotes.abc", "8"), (9, 0, "quotes.A", None),
        (10, 0, "quotes.A", b"\xff1"), (11, 0, "quotes.A", "nan"),
    ])
    got = {r.seq: r.symbol for r in parse.parse_quotes(read_messages(log)).collect()}
    assert got == {1: "A", 2: "A", 8: "abc"}
    rej = {r.seq: r.reason for r in parse.quote_rejects(log).collect()}
    assert rej == {5: "subject", 6: "subject", 9: "null", 10: "encoding", 11: "number"}


def test_position_payloads(spark):
    log = message_log(spark, [
        (1, 0, "positions", "a,b,1"), (2, 0, "positions", "a,b,1,,"),
        (3, 0, "positions", "a, b, 1"), (4, 0, "positions", ",,5"), (5, 0, "positions", "a,b,"),
        (6, 0, "positions", "a,b,1,x"), (7, 0, "positions", '"a,x",b,1'), (8, 0, "positions", None),
        (9, 0, "positions", "a,b,zz"), (10, 0, "positions.eu", "a,b,1"),
        (11, 0, "positions", b"a\xff,b,x"),
    ])
    got = {r.seq: (r.owner, r.symbol, r.amount)
           for r in parse.parse_positions(read_messages(log)).collect()}
    assert got == {1: ("a", "b", 1.0), 2: ("a", "b", 1.0), 3: ("a", " b", 1.0), 4: ("", "", 5.0)}
    rej = {r.seq: r.reason for r in parse.position_rejects(log).collect()}
    assert rej == {5: "fields", 6: "fields", 7: "fields", 8: "null", 9: "number", 11: "encoding"}


def test_rejects_partition_the_feed(spark, sf01):
    from tickbook.sources.tables import read_message_log
    log = read_message_log(spark, f"{sf01}/message_log.parquet")
    msgs = read_messages(log)
    valid = parse.valid_positions(msgs).select("seq")
    rejected = parse.position_rejects(log).select("seq")
    everything = msgs.where(F.col("subject") == "positions").select("seq")
    assert valid.join(rejected, "seq").count() == 0
    assert valid.union(rejected).exceptAll(everything).count() == 0
    assert everything.exceptAll(valid.union(rejected)).count() == 0
    vq = parse.valid_quotes(msgs).select("seq")
    rq = parse.quote_rejects(log).select("seq")
    allq = msgs.where(subjects.matches(F.col("subject"), "quotes.>")).select("seq")
    assert vq.join(rq, "seq").count() == 0
    assert vq.count() + rq.count() == allq.count()


def test_decoding_replaces_invalid_bytes(spark):
    log = message_log(spark, [(1, 0, "x", b"ab\xffcd"), (2, 0, "x", b"\xe2\x82"), (3, 0, "x", None),
                              (1, 5, "x", b"ab\xffcd")])
    got = {r.seq: r.payload for r in read_messages(log).collect()}
    assert got == {1: "ab�cd", 2: "�", 3: None}


def test_cursor_reads_join_up(spark):
    log = message_log(spark, [(i, i, "s", str(i)) for i in range(1, 9)] + [(3, 3, "s", "3")])
    first = read_messages(log, after_seq=2)
    top = first.agg(F.max("seq")).first()[0]
    assert read_messages(log, after_seq=top).count() == 0
    assert sorted(r.seq for r in first.collect()) == list(range(3, 9))


def test_value_update_round_trip(spark):
    from tickbook.functions.text import market_value_text
    rows = [("ann", "AAA", 10.0, 60.0), ("o', symbol='x", "S", -0.0, float("nan")),
            ("", "", 1e7, 1e-4)]
    df = spark.createDataFrame(rows, "owner string, symbol string, amount double, value double")
    texts = df.select(market_value_text(*[F.col(c) for c in df.columns]).alias("payload"))
    first = texts.first().payload
    assert first == "MarketValue{owner='ann', symbol='AAA', amount='10.0', value=60.0}"
    msgs = texts.select(F.lit(1).cast("long").alias("seq"), F.current_timestamp().alias("ts"),
                        F.lit("mvupdates").alias("subject"), "payload")
    back = parse.parse_value_updates(msgs)
    assert back.count() == 3
    plain = back.where(F.col("owner") == "ann").first()
    assert (plain.symbol, plain.amount, plain.value) == ("AAA", 10.0, 60.0)
    again = back.select(market_value_text(F.col("owner"), F.col("symbol"), F.col("amount"),
                                          F.col("value")).alias("payload"))
    assert sorted(r.payload for r in again.collect()) == sorted(r.payload for r in texts.collect())


def test_wildcard_in_the_middle_of_a_pattern(spark):
    subs = ["quotes.ABC.X", "quotes.ABC.Y", "quotes..X", "quotes.A.B.X", "quotes.ABC.X.Y"]
    assert _match(spark, subs, "quotes.*.X") == [True, False, False, False, False]
    assert _match(spark, subs, "quotes.*.>") == [True, True, False, True, True]
