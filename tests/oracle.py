"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("user_purchase", "movie_review", "log_reviews", "api_pages", "archives")


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def diff(spark_df, root: str, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets of rows (floats to 1e-9, decimals to 1e-6), else a report."""
    cols, expected = duck_rows(root, sql)
    got = spark_df.select(*cols).collect() if set(cols) <= set(spark_df.columns) else None
    if got is None:
        return f"columns differ: spark {spark_df.columns} duckdb {cols}"
    a, b = normalise(got), normalise(expected)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:limit]
    only_duck = [r for r in b if r not in sa][:limit]
    return f"rows spark {len(a)} duckdb {len(b)}; only spark {only_spark}; only duckdb {only_duck}"
