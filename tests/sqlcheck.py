"""Comparison of Spark results with DuckDB answers over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "production_facts", "areas", "products", "elements", "flags", "home_listings", "motor_readings",
    "insurance_policies", "cover_plots", "daily_returns", "series_starts",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.{digits + 3}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df_rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df_rows), key=repr)


def assert_matches_sql(df, sql: str, folder: str, digits: int = 6):
    """Order-insensitive comparison of a Spark result with DuckDB's answer."""
    got = rows_of([tuple(r) for r in df.collect()], digits)
    want = rows_of(duck(folder).execute(sql).fetchall(), digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
