"""Row-multiset comparison of Spark results with DuckDB or Python results."""

from __future__ import annotations

import math
import os

import pandas as pd

TABLES = ["message_log", "quote_lines", "position_lines", "publish_outcomes", "value_publishes"]


def _norm_value(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("~ts", v.value // 1000)
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("~ts", ts.value // 1000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("~bytes", bytes(v))
    return v


def _rows(records) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in records]
    return sorted(out, key=repr)


def spark_rows(df, columns=None):
    if columns is not None:
        df = df.select(*columns)
    return _rows([tuple(r) for r in df.collect()])


def duckdb_rows(sql: str, folder: str, columns=None):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    data = rel.fetchall()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        data = [tuple(r[i] for i in idx) for r in data]
    return _rows(data)


def assert_same(actual: list[tuple], expected: list[tuple]):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert a == e, f"row {i} differs:\n spark  {a}\n expect {e}"
