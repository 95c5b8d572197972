"""Helpers to compare Spark results with DuckDB reference SQL or with brute-force rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

LANDED = ("pool_points", "pool_snapshots", "api_responses", "protocols", "load_markers")


def norm(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return 0.0 if v == 0 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def _shape(row):
    return tuple("float" if isinstance(x, float) else x for x in row)


def same_multiset(a: Counter, b: Counter) -> bool:
    """Equal multisets, doubles compared with a relative tolerance (summation order differs)."""
    if a == b:
        return True
    left, right = list((a - b).elements()), list((b - a).elements())
    if len(left) != len(right):
        return False
    pool = {}
    for r in right:
        pool.setdefault(_shape(r), []).append(r)
    for row in left:
        candidates = pool.get(_shape(row), [])
        for i, r in enumerate(candidates):
            if _close(row, r):
                candidates.pop(i)
                break
        else:
            return False
    return True


def assert_same(spark_df, sql: str, root: str):
    cols, expected = duckdb_rows(sql, root)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, b = rows_of(got), rows_of(expected)
    if not same_multiset(a, b):
        only_spark = list((a - b).items())[:5]
        only_sql = list((b - a).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; only in Spark: {only_spark}; only in SQL: {only_sql}")
