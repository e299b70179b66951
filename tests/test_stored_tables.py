"""Queries over stored tables: staleness of prices, merging into a stored book."""

from __future__ import annotations

import os

import pytest

from tests.builders import message_log
from tests.compare import assert_same, duckdb_rows, spark_rows
from tickbook.operators import duckdb_sql
from tickbook.plans import queries


def test_staleness_matches_sql(spark, scratch_dir):
    rows = [(i, i * 7.0 % 400, f"quotes.{'ABC'[i % 11 % 3]}", str(i)) for i in range(1, 40)]
    rows += [(i, i * 37.0 % 300, "positions", f"{'xyz'[i % 3]},{'ABD'[i % 5 % 3]},{i % 4}") for i in range(40, 60)]
    rows += [(60, 4000.0, "quotes.A", "1"), (61, 9000.0, "quotes.E", "NaN"), (60, 4000.0, "quotes.A", "1")]
    message_log(spark, rows).coalesce(1).write.parquet(f"{scratch_dir}/log")
    part = next(f for f in os.listdir(f"{scratch_dir}/log") if f.endswith(".parquet"))
    os.symlink(f"{scratch_dir}/log/{part}", f"{scratch_dir}/message_log.parquet")
    got = queries.symbol_staleness(spark, scratch_dir)
    actual = spark_rows(got)
    assert {r[got.columns.index("stale")] for r in actual} == {True, False}
    assert_same(actual, duckdb_rows(duckdb_sql.SYMBOL_STALENESS_SQL, scratch_dir, got.columns))


def test_staleness_of_an_empty_log(spark, scratch_dir):
    message_log(spark, []).write.parquet(f"{scratch_dir}/message_log.parquet")
    assert queries.symbol_staleness(spark, scratch_dir).count() == 0
