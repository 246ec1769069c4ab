"""Comparison helpers: DuckDB views over the test tables and order-insensitive row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

PROJECT_TABLES = [
    "user_events", "event_docs", "products", "user_logins", "topic_messages", "app_users", "app_user_edits", "users_audit",
]


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    """Comparable form of a value from Spark or DuckDB: naive UTC times, rounded floats, plain tuples."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(con, sql)
    missing = list((want - got).elements())[:3]
    extra = list((got - want).elements())[:3]
    assert got == want, f"missing {missing} extra {extra}"
