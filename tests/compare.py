"""Order-insensitive comparison of a Spark result with DuckDB reference rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from tillage.sources.tables import RAW_TABLES


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def close(a, b, rel=1e-6, abs_tol=0.011) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_cols, spark_rows, ref_cols, ref_rows):
    assert list(spark_cols) == list(ref_cols), (spark_cols, ref_cols)
    assert len(spark_rows) == len(ref_rows), (len(spark_rows), len(ref_rows))
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    bad = []
    for a, b in zip(left, right):
        if not all(close(x, y) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
