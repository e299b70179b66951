"""Price bars of small hand-built logs."""

from __future__ import annotations

import math

from tests.builders import at, message_log
from tickbook.operators.bars import price_bars
from tickbook.operators.parse import parse_quotes
from tickbook.sources.messages import read_messages


def test_bars_by_time_and_number_without_nan_and_copies(spark):
    rows = [(5, 30.0, "quotes.AAA", "3"), (4, 30.0, "quotes.AAA", "9"), (6, 59.999999, "quotes.AAA", "-1"), (6, 59.999999, "quotes.AAA", "-1"),
            (1, 60.0, "quotes.AAA", "7"), (7, 10.0, "quotes.AAA", "NaN"), (8, 200.0, "quotes.BBB", "NaN"), (9, 200.0, "quotes.aaa", "Infinity")]
    bars = {(r.symbol, r.window_start): tuple(r)[2:] for r in price_bars(parse_quotes(read_messages(message_log(spark, rows)))).collect()}
    assert bars == {("AAA", at(0)): (9.0, 9.0, -1.0, -1.0, 3), ("AAA", at(60)): (7.0, 7.0, 7.0, 7.0, 1),
                    ("aaa", at(180)): (math.inf, math.inf, math.inf, math.inf, 1)}


def test_no_quotes_no_bars(spark):
    assert price_bars(parse_quotes(read_messages(message_log(spark, [])))).collect() == []
