"""Running reference SQL on DuckDB and comparing its rows with a DataFrame's."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

RAW_TABLES = ("symbol_directory", "equity_history", "vendor_daily", "bar_polls",
              "news_payloads", "news_archive", "history_restated")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    def one(x):
        if x is None:
            return (0, "")
        if isinstance(x, float):
            return (1, f"{x:.6e}")
        return (2, str(x))
    return tuple(one(x) for x in row)


def rows_of(records, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=_key)


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare(df, sql: str, folder: str, keys: list[str] | None = None, rel: float = 1e-9):
    """Return (mismatch count, first mismatches) between a DataFrame and the SQL result."""
    con = duck(folder)
    expected = con.execute(sql).fetchdf()
    columns = list(expected.columns)
    got = df.select(*columns).toPandas()
    e_rows = rows_of(expected.to_dict("records"), columns)
    g_rows = rows_of(got.to_dict("records"), columns)
    if keys:
        idx = [columns.index(k) for k in keys]
        e_map = {tuple(r[i] for i in idx): r for r in e_rows}
        g_map = {tuple(r[i] for i in idx): r for r in g_rows}
        problems = []
        for k in sorted(set(e_map) | set(g_map), key=_key):
            e, g = e_map.get(k), g_map.get(k)
            if e is None or g is None or not all(close(x, y, rel) for x, y in zip(e, g)):
                problems.append((k, e, g))
        return len(problems) + abs(len(e_rows) - len(e_map)) + abs(len(g_rows) - len(g_map)), \
            problems[:5], columns
    problems = []
    if len(e_rows) != len(g_rows):
        problems.append(("row count", len(e_rows), len(g_rows)))
    for e, g in zip(e_rows, g_rows):
        if not all(close(x, y, rel) for x, y in zip(e, g)):
            problems.append((e, g))
    return len(problems), problems[:5], columns
