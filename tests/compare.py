"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import math
import os

import duckdb


def normalise(value, digits=6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits) if abs(value) < 1e12 else float(f"{value:.9e}")
    if hasattr(value, "item"):
        return normalise(value.item(), digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    return value


def rows_of_spark(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duckdb(sql, tables_dir, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    out = con.execute(sql).fetchall()
    return sorted((tuple(normalise(v) for v in r) for r in out), key=repr)


def first_difference(a, b):
    for x, y in zip(a, b):
        if x != y:
            return x, y
    return len(a), len(b)
