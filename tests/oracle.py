"""Compare a Spark result with an independent DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
import datetime as dt

import duckdb

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "couponflow", "jobs", "sql")
TABLES = ("store_receipts", "web_actions", "score_receipts", "work_calendar", "train_features", "score_features")


def sql_text(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int,)):
        return float(v)
    if isinstance(v, float):
        return round(v, 6) + 0.0
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10]
    try:
        return round(float(v), 6) + 0.0  # Decimal
    except (TypeError, ValueError):
        return str(v)


def _key(row):
    return tuple((x is None, "" if x is None else (x if isinstance(x, str) else f"{x:020.6f}")) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(df, tables_dir: str, sql: str):
    """The Spark DataFrame and the SQL result hold the same multiset of rows and the same columns."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = normalized([tuple(r) for r in df.collect()])
    exp = normalized(expected)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
