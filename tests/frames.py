"""Reference results from DuckDB, and their comparison with query results in any order."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

STORED_TABLES = ("staged_sales", "csv_records", "prior_countries", "prior_customers")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the stored tables of ``tables_dir`` as views."""
    con = duckdb.connect()
    for t in STORED_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def canonical(v):
    """One comparable form per value: numbers as normalised decimals, dates as ISO text."""
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return Decimal(repr(v)).normalize()
    if isinstance(v, (int, Decimal)):
        return Decimal(v).normalize()
    if hasattr(v, "item"):
        return canonical(v.item())
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(canonical(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is not None, str(x)) for x in r))


def diff(actual: pd.DataFrame, expected: pd.DataFrame, float_tol: float = 0.0) -> str | None:
    """None when both frames hold the same rows (any order), else a short description."""
    if list(actual.columns) != list(expected.columns):
        return f"columns differ: {list(actual.columns)} != {list(expected.columns)}"
    a, b = rows(actual), rows(expected)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        if ra != rb:
            if float_tol and all(
                x == y or (isinstance(x, Decimal) and isinstance(y, Decimal) and abs(x - y) <= float_tol)
                for x, y in zip(ra, rb)
            ):
                continue
            return f"first differing row: {ra} != {rb}"
    return None
