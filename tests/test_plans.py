"""Plan checks: JVM-side operators only, no all-pairs joins, filters at the scan."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tickbook.plans import queries as q

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas")
ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", [
    "parse_quotes", "parse_positions", "quote_rejects", "position_rejects", "conflate_quotes",
     "revalue_on_quote", "value_on_position",
    "value_on_position_last_tick", "market_values", "current_holding_values", "route_messages",
    "retain_latest", "throughput_by_key", "delivery_throughput", "delivery_errors",
    "late_messages", "value_uploaded_lines",
])
def test_no_python_and_no_all_pairs(spark, folder, name):
    plan = _plan(getattr(q, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in ALL_PAIRS), plan


@pytest.mark.parametrize("name,pushed", [
    ("parse_quotes", "StringStartsWith(subject,quotes.)"),
    ("parse_positions", "EqualTo(subject,positions)"),
    ("parse_value_updates", "EqualTo(subject,mvupdates)"),
    ("delivery_throughput", "EqualTo(acked,true)"),
])
def test_subject_filters_reach_the_scan(spark, folder, name, pushed):
    plan = _plan(getattr(q, name)(spark, folder))
    assert pushed in plan, plan


def test_reject_filters_reach_the_scan(spark, folder):
    from tickbook.operators import parse
    from tickbook.sources.tables import read_message_log
    log = read_message_log(spark, os.path.join(folder, "message_log.parquet"))
    assert "StringStartsWith(subject,quotes.)" in _plan(parse.quote_rejects(log))
    assert "EqualTo(subject,positions)" in _plan(parse.position_rejects(log))


@pytest.mark.parametrize("name", ["conflate_quotes", "revalue_on_quote",
                                  "value_on_position", "market_values"])
def test_keyed_work_is_never_gathered_into_one_partition(spark, folder, name):
    assert "SinglePartition" not in _plan(getattr(q, name)(spark, folder))


def test_counters_read_no_payload(spark, folder):
    plan = _plan(q.throughput_by_key(spark, folder))
    assert "payload" not in plan
