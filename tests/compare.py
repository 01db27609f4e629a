"""Comparing Spark results with DuckDB reference SQL, ignoring row order."""

from __future__ import annotations

import decimal
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table file of ``folder``."""
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW \"{name[:-8]}\" AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def same_rows(actual: list[tuple], expected: list[tuple]) -> bool:
    return sorted(actual, key=_order) == sorted(expected, key=_order)


def assert_matches_sql(df, folder: str, sql: str) -> None:
    expected = [tuple(norm(v) for v in r) for r in duck(folder).execute(sql).fetchall()]
    actual = rows(df)
    missing = set(expected) - set(actual)
    extra = set(actual) - set(expected)
    assert same_rows(actual, expected), f"{len(actual)} vs {len(expected)} rows; extra {list(extra)[:3]}; missing {list(missing)[:3]}"
