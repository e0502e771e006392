"""Compare a Spark result with equivalent SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "taxi_lines", "bike_lines", "service_requests", "collisions", "weather_obs", "complaints",
    "poverty_units", "json_docs", "demographics", "boroughs",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, places: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if hasattr(value, "__int__") and not isinstance(value, (bool, str, dt.date)):
        try:
            return int(value)
        except (TypeError, ValueError):
            return value
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, places: int = 6) -> int:
    """Both sides hold the same multiset of rows (floats compared to ``places``)."""
    cols, expected = duckdb_rows(data_dir, sql)
    actual = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    exp = sorted((tuple(_norm(v, places) for v in r) for r in expected), key=_key)
    act = sorted((tuple(_norm(v, places) for v in r) for r in actual), key=_key)
    if exp != act:
        missing = list((Counter(map(repr, exp)) - Counter(map(repr, act))))[:5]
        extra = list((Counter(map(repr, act)) - Counter(map(repr, exp))))[:5]
        raise AssertionError(
            f"{len(act)} rows from Spark, {len(exp)} from SQL; only in SQL: {missing}; only in Spark: {extra}"
        )
    return len(act)
