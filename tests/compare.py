"""Helpers that run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

from shelfcast.sources.schemas import OPTIONAL_TABLES, RETAIL_TABLES


def data_root(scale: str) -> str:
    """The folder of one test scale (``sf0.01``, ``odd`` ...), under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RETAIL_TABLES + OPTIONAL_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) if not isinstance(v, float)
                 else (1, "float", round(v, 6)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff(spark_rows: list[tuple], sql_rows: list[tuple], rel: float = 1e-9) -> str | None:
    """None when both row multisets agree (floats within ``rel``), else a short description."""
    if len(spark_rows) != len(sql_rows):
        return f"row counts differ: spark {len(spark_rows)} vs sql {len(sql_rows)}"
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    bad = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(same_value(u, v, rel) for u, v in zip(x, y)):
            bad.append((x, y))
            if len(bad) >= 3:
                break
    if bad:
        return "rows differ, e.g. " + "; ".join(f"spark={x} sql={y}" for x, y in bad)
    return None
