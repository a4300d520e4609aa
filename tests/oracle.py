"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("customers", "products", "shop_orders", "order_items", "pg_sample")


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(source_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, decimal.Decimal)):
        return (2, round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, round(v, 6))
    if isinstance(v, dt.datetime):
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    return (6, str(v))


def _rows(names, rows, cols):
    idx = [names.index(c) for c in cols]
    return sorted(tuple(_norm(r[i]) for i in idx) for r in rows)


def assert_same(spark_df, source_dir: str, sql: str, ignore=("refreshed_at",), rel=1e-9):
    """The Spark DataFrame and the SQL give the same multiset of rows."""
    spark_names = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_names, d_rows = duck_rows(source_dir, sql)
    cols = [c for c in spark_names if c not in ignore]
    assert [c for c in d_names if c not in ignore] == cols, (d_names, spark_names)
    left = _rows(spark_names, s_rows, cols)
    right = _rows(d_names, d_rows, cols)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if x[0] == 2 and y[0] == 2:
                assert math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
    return len(left)
