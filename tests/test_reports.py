"""Reports on the book, prices and failed updates against plain SQL, and publishing again."""

from __future__ import annotations

import os

import pytest

from tests.builders import at
from tickbook.operators.profit import profit_and_loss
from tickbook.operators.suspects import usual_prices
from tickbook.plans import queries


def test_changes_across_buckets_of_time(spark):
    rows = [("quote", 0.0, 1, 10.0), ("position", 1.0, 2, 30.0), ("quote", 1.0, 9, 12.0), ("quote", 500.0, 3, float("inf")),
            ("quote", 900.0, 4, 25.0), ("position", 2000.0, 5, 5.0)]
    feed = spark.createDataFrame([(t, "ann", "AAA", v, at(s), n) for t, s, n, v in rows],
                                 "trigger string, owner string, symbol string, value double, ts timestamp, seq long")
    for seconds in (0.5, 60, 100_000):
        assert [tuple(r) for r in profit_and_loss(feed, seconds).collect()] == [("ann", "AAA", 10.0, 2.0, -5.0, 18.0, -20.0, 5.0)]


def test_usual_price_is_the_median_of_usable_prices(spark):
    prices = {"odd": [3.0, 1.0, 2.0, float("nan"), -5.0], "even": [1.0, 1.0, 4.0, 9.0], "none": [0.0, float("inf")]}
    ticks = spark.createDataFrame([(s, p) for s, ps in prices.items() for p in ps], "symbol string, price double")
    assert {r.symbol: r.usual_price for r in usual_prices(ticks).collect()} == {"odd": 2.0, "even": 2.5}


def _attempt(seq, owner, value, acked):
    """A made-up attempt to publish a holding's value."""
    return seq, at(seq), "writer", acked, bytearray(f"MarketValue{{owner='{owner}', symbol='AAA', amount='1.0', value={value}}}".encode())
