"""Comparing Spark results with DuckDB results, row for row."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["rail_ways", "rail_relations", "station_nodes", "survey_routes", "lidar_points", "dtm_tiles"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(v, digits: int = 9):
    """A hashable, order-free form of a value: floats rounded, rows and dicts as tuples."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, normalise(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, normalise(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x, digits) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, source_dir: str, sql: str, digits: int = 9) -> int:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(source_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    left = sorted((normalise(r, digits) for r in s_rows), key=repr)
    right = sorted((normalise(r, digits) for r in d_rows), key=repr)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert a == b, (a, b)
    return len(left)
