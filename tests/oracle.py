"""Compare a Spark result with SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def _sort_key(v):
    if isinstance(v, float):
        return ("f", "nan" if math.isnan(v) else round(v, 3))
    if isinstance(v, tuple):
        return ("t", tuple(_sort_key(x) for x in v))
    if v is None:
        return ("n", "")
    return (type(v).__name__, v)


def _close(a, b, rel: float, absol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=absol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, absol) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql: str, cols):
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    assert not missing, f"columns missing from SQL result: {missing}"
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same(df, con, sql: str, rel: float = 1e-6, absol: float = 1e-9):
    cols, left = spark_rows(df)
    right = duck_rows(con, sql, cols)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    left.sort(key=_sort_key)
    right.sort(key=_sort_key)
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b, rel, absol)]
    assert not bad, f"{len(bad)} differing rows of {len(left)}, first: {bad[:2]}"
