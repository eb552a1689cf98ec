"""Helpers for comparing Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("members", "expenses", "raw_pages", "party_terms")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == "f" and b[0] in ("f", "d"):
        x, y = a[1], float(b[1])
        if x is None or y is None:
            return False
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "d" and b[0] == "f":
        return _close(b, a)
    if a[0] == "l" and b[0] == "l" and len(a[1]) == len(b[1]):
        return all(_close(x, y) for x, y in zip(a[1], b[1]))
    return False


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False) -> None:
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: width {len(a)} != {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y), f"row {i} col {j}: {x!r} != {y!r}\nspark: {a}\nduckdb: {b}"
