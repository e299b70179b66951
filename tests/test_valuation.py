"""Conflation, book and valuation: a hand-worked scenario and DuckDB equivalence."""

from __future__ import annotations

import pytest

from tests.builders import at, message_log
from tickbook.operators import conflate, parse, valuation
from tickbook.sources.messages import read_messages
from tickbook.sources.tables import read_message_log

# seq, seconds after 2024-01-01, subject, payload
SCENARIO = [
    (1, 0.1, "positions", "ann,AAA,10"),
    (2, 0.2, "quotes.AAA", "5.0"),
    (3, 0.7, "quotes.AAA", "6.0"),
    (4, 0.8, "quotes.BBB", "20.0"),
    (5, 1.2, "positions", "bob,BBB,3"),
    (6, 1.3, "positions", "bob,AAA,-2"),
    (7, 1.5, "quotes.AAA", "7.0"),
    (8, 1.6, "quotes.AAA", "oops"),
    (9, 2.0, "positions", "ann,AAA,0"),
    (10, 3.0, "quotes.AAA", "7.0"),
    (3, 0.7, "quotes.AAA", "6.0"),
]

EXPECTED_BOTH = {
    (1.0, "quote", "ann", "AAA", 10.0, 60.0),
    (1.2, "position", "bob", "BBB", 3.0, 60.0),
    (2.0, "quote", "ann", "AAA", 10.0, 70.0),
    (2.0, "quote", "bob", "AAA", -2.0, -14.0),
    (2.0, "position", "ann", "AAA", 0.0, 0.0),
    (4.0, "quote", "ann", "AAA", 0.0, 0.0),
    (4.0, "quote", "bob", "AAA", -2.0, -14.0),
}
PER_SYMBOL_ONLY = {(1.3, "position", "bob", "AAA", -2.0, -12.0)}


@pytest.fixture(scope="module")
def scenario(spark):
    msgs = read_messages(message_log(spark, SCENARIO))
    return parse.parse_quotes(msgs), parse.parse_positions(msgs)


def _rows(df):
    return {(round((r.ts - at(0)).total_seconds(), 6), r.trigger, r.owner, r.symbol,
             r.amount, r.value) for r in df.collect()}


def test_ticks(scenario):
    quotes, _ = scenario
    ticks = {(r.symbol, round((r.window_end - at(0)).total_seconds(), 6), r.price)
             for r in conflate.conflate_quotes(quotes).collect()}
    assert ticks == {("AAA", 1.0, 6.0), ("BBB", 1.0, 20.0), ("AAA", 2.0, 7.0), ("AAA", 4.0, 7.0)}


@pytest.mark.parametrize("bucket_seconds", [0.5, 1, 60])
def test_scenario_per_symbol(scenario, bucket_seconds):
    quotes, positions = scenario
    ticks = conflate.conflate_quotes(quotes)
    got = valuation.market_values(ticks, positions, "per_symbol", bucket_seconds=bucket_seconds)
    assert _rows(got) == EXPECTED_BOTH | PER_SYMBOL_ONLY
    assert got.count() == len(EXPECTED_BOTH | PER_SYMBOL_ONLY)


def test_scenario_last_tick(scenario):
    quotes, positions = scenario
    ticks = conflate.conflate_quotes(quotes)
    assert _rows(valuation.market_values(ticks, positions, "last_tick")) == EXPECTED_BOTH


def test_current_holding_values(scenario):
    quotes, positions = scenario
    got = {(r.owner, r.symbol, r.value)
           for r in valuation.current_holding_values(positions, conflate.conflate_quotes(quotes)).collect()}
    assert got == {("ann", "AAA", 0.0), ("bob", "AAA", -14.0), ("bob", "BBB", 60.0)}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(request, spark):
    import os

    from tests.conftest import data_root
    folder = os.path.join(data_root(), request.param)
    log = read_message_log(spark, f"{folder}/message_log.parquet")
    msgs = read_messages(log)
    q = parse.parse_quotes(msgs)
    p = parse.parse_positions(msgs)
    return folder, q, p, conflate.conflate_quotes(q)
