"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ["catalog_pages", "instruments", "trades", "quotes", "depth", "bar_requests", "bar_responses",
          "load_ledger", "order_log", "order_events", "executions", "news", "order_terms", "exchange_hours", "account_values"]


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 8)
    if hasattr(v, "tzinfo") and hasattr(v, "hour"):
        if v.tzinfo is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(df, sql: str, root: str):
    """Assert the Spark DataFrame and the SQL give the same columns and rows."""
    cols, expected = duckdb_rows(sql, root)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = normalized(df.collect())
    want = normalized(expected)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row:\n spark {g}\n sql   {w}"
