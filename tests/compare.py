"""Comparing Spark results with DuckDB results as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections.abc import Iterable

import duckdb

SOURCE_TABLES = (
    "milk_production", "cheese_production", "honey_production", "coffee_production",
    "yogurt_production", "state_lookup", "state_regions", "dashboard_requests",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the source tables of a folder as views."""
    con = duckdb.connect()
    for table in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _plain(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, float(f"{v:.6g}") if math.isfinite(v) else str(v)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(left: Iterable[tuple], right: Iterable[tuple]) -> tuple[bool, str]:
    """Whether two results hold the same rows, in any order, floats nearly equal."""
    a = sorted((tuple(_plain(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_plain(v) for v in r) for r in right), key=_sort_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"first difference: {x} against {y}"
    return True, ""
