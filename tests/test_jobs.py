"""Batch jobs with stored state: book merge, incremental ticks, backfill, publishing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tests.conftest import data_root
from tickbook.operators import  routing
from tickbook.plans import jobs
from tickbook.sources.messages import read_messages
from tickbook.sources.tables import read_message_log


@pytest.fixture(scope="module")
def log(spark):
    return read_message_log(spark, os.path.join(data_root(), "odd", "message_log.parquet"))


def _cut(log, fraction):
    row = log.agg(F.expr(f"percentile_approx(seq, {fraction})").alias("c")).first()
    return int(row["c"])


def test_log_retention_job_writes_partitions(spark, log, scratch_dir):
    out = os.path.join(scratch_dir, "logs")
    limits = {"QUOTES": 1000, "POSITIONS": 100, "MVSTR": 10}
    kept = jobs.log_retention_job(log, out, limits)
    assert sorted(os.listdir(out)) == ["MVSTR", "POSITIONS", "QUOTES", "_SUCCESS"] or \
        {"stream=MVSTR", "stream=POSITIONS", "stream=QUOTES"} <= set(os.listdir(out))
    counts = {r.stream: r["count"] for r in kept.groupBy("stream").count().collect()}
    assert counts == {"QUOTES": 1000, "POSITIONS": 100, "MVSTR": 10}
    routed = routing.route_messages(read_messages(log))
    assert routed.where(F.col("stream") == "QUOTES").count() > 1000
