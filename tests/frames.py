"""Comparing DataFrames with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = (
    "main_goals strava_goals fitbit_goals main_datapoints strava_datapoints fitbit_datapoints main_pledges"
    " main_slope_history fitbit_autodata strava_autodata"
).split()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def multiset_diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return f"{len(a)} vs {len(b)} rows; only in first: {only_a}; only in second: {only_b}"
