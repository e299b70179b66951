"""Valuation against an event-by-event model, on random small feeds."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import at, message_log
from tickbook.operators import conflate, parse, valuation
from tickbook.sources.messages import read_messages

WIDTH = 1.0

events = st.lists(
    st.one_of(
        st.tuples(st.just("q"), st.integers(0, 24), st.sampled_from("AB"), st.integers(-3, 9)),
        st.tuples(st.just("p"), st.integers(0, 24), st.sampled_from("AB"), st.integers(-3, 9),
                  st.sampled_from("xyz")),
    ),
    min_size=1, max_size=30)


def _model(rows, scope):
    """Replay ticks and positions in time order; ticks first at equal time."""
    quotes = [(seq, t, s, float(v)) for seq, kind, t, s, v, _ in rows if kind == "q"]
    best = {}
    for seq, t, s, price in quotes:
        key = (s, int(t // WIDTH))
        if key not in best or (t, seq) > (best[key][0], best[key][1]):
            best[key] = (t, seq, price)
    timeline = [((k + 1) * WIDTH, 0, seq, ("tick", s, price)) for (s, k), (t, seq, price) in best.items()]
    timeline += [(t, 1, seq, ("pos", o, s, float(v)))
                 for seq, kind, t, s, v, o in rows if kind == "p"]
    book, last, slot, out = {}, {}, None, []
    for t, _, seq, ev in sorted(timeline):
        if ev[0] == "tick":
            _, s, price = ev
            for (o, s2), amount in book.items():
                if s2 == s:
                    out.append(("quote", o, s, amount, amount * price, round(t, 6), seq))
            last[s] = price
            slot = (s, price)
        else:
            _, o, s, amount = ev
            book[(o, s)] = amount
            if scope == "per_symbol" and s in last:
                out.append(("position", o, s, amount, amount * last[s], round(t, 6), seq))
            if scope == "last_tick" and slot is not None and slot[0] == s:
                out.append(("position", o, s, amount, amount * slot[1], round(t, 6), seq))
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events, st.sampled_from(["per_symbol", "last_tick"]), st.randoms(use_true_random=False))
def test_matches_event_model(spark, generated, scope, rnd):
    seqs = rnd.sample(range(1, 1000), len(generated))
    rows, log_rows = [], []
    for seq, ev in zip(seqs, generated):
        t = ev[1] * 0.25
        if ev[0] == "q":
            rows.append((seq, "q", t, ev[2], ev[3], None))
            log_rows.append((seq, t, f"quotes.{ev[2]}", str(ev[3])))
        else:
            rows.append((seq, "p", t, ev[2], ev[3], ev[4]))
            log_rows.append((seq, t, "positions", f"{ev[4]},{ev[2]},{ev[3]}"))
    msgs = read_messages(message_log(spark, log_rows))
    ticks = conflate.conflate_quotes(parse.parse_quotes(msgs), WIDTH)
    got = valuation.market_values(ticks, parse.parse_positions(msgs), scope, bucket_seconds=0.75)
    actual = sorted((r.trigger, r.owner, r.symbol, r.amount, r.value,
                     round((r.ts - at(0)).total_seconds(), 6), r.seq) for r in got.collect())
    assert actual == _model(rows, scope)
