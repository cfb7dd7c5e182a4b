"""Helpers for comparing a query's rows with rows computed another way (DuckDB, pandas)."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "emissions_wide", "emission_panel", "emission_messages", "co2_clusters", "cluster_stats",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``data_dir`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, tuple) else str(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, ordered: bool = False) -> str | None:
    """None when the two row lists match (as multisets unless ``ordered``), else a short description."""
    a = [tuple(_norm(v) for v in r) for r in left]
    b = [tuple(_norm(v) for v in r) for r in right]
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return f"row {i} differs: {x} vs {y}"
    return None
