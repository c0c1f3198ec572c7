"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import glob
import os

import duckdb


def normalize(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def as_sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with every Parquet table of ``data_dir`` as a view of the same name."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def optimized_plan(df) -> str:
    """Spark's optimised plan of ``df``, the last steps first."""
    return df._jdf.queryExecution().optimizedPlan().toString()
