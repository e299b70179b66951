"""Owner balances and late corrections against plain recomputation, and work on old holdings."""

from __future__ import annotations

import math
import random

import pytest

from tests.builders import at, message_log
from tickbook.operators import conflate, parse, valuation
from tickbook.plans import jobs
from tickbook.sources.messages import read_messages


def _feed(log):
    msgs = read_messages(log)
    return valuation.market_values(conflate.conflate_quotes(parse.parse_quotes(msgs)), parse.parse_positions(msgs))


def _random_log(seed: int, late_share: float = 0.0):
    """Whole prices and amounts, so that sums are exact; some prices aren't finite or very large."""
    rnd = random.Random(seed)
    rows = []
    for seq in range(1, 160):
        t = seq * 1.7 - (rnd.uniform(61, 120) if rnd.random() < late_share else 0)
        if rnd.random() < 0.6:
            price = rnd.choice(["NaN", "Infinity", "1e300"]) if rnd.random() < 0.05 else str(rnd.randint(-5, 20))
            rows.append((seq, t, f"quotes.{rnd.choice('ABCDE')}", price))
        else:
            rows.append((seq, t, "positions", f"{rnd.choice('xyz')},{rnd.choice('ABCDE')},{rnd.randint(0, 9)}"))
    return rows + rows[::40]


def _expected_balances(updates, width):
    rows = sorted(updates, key=lambda r: (r.ts, r.trigger == "position", r.seq))
    found = {}
    for owner, window in {(r.owner, math.floor((r.ts - at(0)).total_seconds() / width)) for r in rows}:
        last = {r.symbol: r.value for r in rows
                if r.owner == owner and (r.ts - at(0)).total_seconds() < (window + 1) * width}
        found[owner, at((window + 1) * width)] = (str(float(sum(last.values()))), len(last))
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_owner_balances(spark, seed):
    log = message_log(spark, _random_log(seed))
    got = jobs.owner_balances(log, 10).collect()
    found = {(r.owner, r.window_end): (str(r.balance), r.holdings) for r in got}
    assert len(found) == len(got) > 50
    assert found == _expected_balances(_feed(log).collect(), 10)


def test_owner_balances_of_an_empty_log(spark):
    assert jobs.owner_balances(message_log(spark, [])).count() == 0


@pytest.mark.parametrize("seed", [4, 5])
def test_late_value_corrections(spark, seed):
    rows = _random_log(seed, late_share=0.05)
    newest, on_time = -math.inf, []
    for row in sorted(set(rows)):
        if row[1] >= newest - 60:
            on_time.append(row)
        newest = max(newest, row[1])
    assert len(on_time) < len(set(rows))
    live, full = ({tuple(map(str, r)) for r in _feed(message_log(spark, x)).collect()} for x in (on_time, rows))
    expected = {("retract", *r) for r in live - full} | {("add", *r) for r in full - live}
    got = [tuple(map(str, r)) for r in jobs.late_value_corrections(message_log(spark, rows)).collect()]
    unsigned = lambda found: sorted(tuple("0.0" if v == "-0.0" else v for v in r) for r in found)
    assert unsigned(got) == unsigned(expected)
    assert got


def test_no_corrections_without_late_messages(spark):
    assert jobs.late_value_corrections(message_log(spark, _random_log(6))).count() == 0
