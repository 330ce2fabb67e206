"""Comparing Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = ("yellow_trips", "green_trips", "hvfhv_trips", "taxi_zones", "load_runs", "load_events")


def duck(data: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    """Sort key pairing rows of the two engines: exact columns first, floats (rounded) last."""
    exact, approx = [], []
    for v in row:
        if v is None:
            exact.append((0, ""))
        elif isinstance(v, float):
            approx.append(round(v, 6))
        else:
            exact.append((2, str(v)))
    return exact, approx


def _same(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(spark_rows, duck_rows, columns, ordered: bool = False):
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: widths differ"
        for c, x, y in zip(columns, a, b):
            assert _same(x, y), f"row {i} column {c}: spark {x!r} vs reference {y!r}\n{a}\n{b}"


def check_against_sql(df, sql: str, data: str, ordered: bool = False):
    con = duck(data)
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    assert df.columns == duck_cols, f"columns differ: {df.columns} vs {duck_cols}"
    assert_same(df.collect(), duck_rows, df.columns, ordered)
