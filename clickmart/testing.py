"""Helpers for checking job results against DuckDB statements of them.

Used by the test suite: DuckDB runs a SQL statement over the same Parquet
tables, and the two results are compared as multisets of rows, with a
relative tolerance on floating-point values.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

TABLES = ("wire_events", "stored_events", "product_catalog", "metric_samples")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table registered as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v).hex())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan", 0)
        return ("n", float(v))
    if v is None:
        return ("null", "")
    return ("s", str(v))


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y), 1e-9)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return a == b


def spark_rows(df: DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def diff_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> str | None:
    """None when the two row multisets match; otherwise a short description."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=repr)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            return f"first difference: {x} vs {y}"
    return None


def compare_with_sql(df: DataFrame, tables_dir: str, sql: str, rel: float = 1e-9) -> str | None:
    cols, expected = duckdb_rows(tables_dir, sql)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        return f"columns missing from result: {missing}"
    return diff_rows(spark_rows(df, cols), expected, rel)
