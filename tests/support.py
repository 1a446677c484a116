"""Helpers shared by the tests: canonical row comparison and DuckDB views."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["order_status_log", "order_paid_log", "user_click_log", "user_register_log",
          "user_behavior", "dim_product", "patients", "departments", "doctors",
          "medicines", "visits", "prescriptions"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return "∅"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, float):
        return f"{v:.6f}"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def canon_rows(rows, columns=None) -> Counter:
    return Counter(tuple(_canon(x) for x in r) for r in rows)


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return [tuple(r) for r in df.select(*cols).collect()], cols


def duck_rows(con, sql, drop=()):
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    return [tuple(r) for r in rel.select(*[f'"{c}"' for c in cols]).fetchall()], cols


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only spark ({sum((a - b).values())}): {only_a}\nonly sql ({sum((b - a).values())}): {only_b}"
