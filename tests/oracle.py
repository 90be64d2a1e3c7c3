"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("txn_raw", "txn_csv_lines", "score_requests", "documents", "labels")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return round(v, max(0, digits - int(math.floor(math.log10(abs(v)))) - 1))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _same(x, y, digits: int) -> bool:
    """Equal, or numbers that agree to so many digits (rounding alone parts 1.25 and 1.2499...)."""
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(i, j, digits) for i, j in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=10.0**-digits)
    return x == y


def differing(spark_rows, duck_rows, digits: int = 9, ordered: bool = False) -> list[tuple]:
    """Pairs of rows that differ; unless ``ordered``, rows are paired by their rounded values."""
    both = []
    for rows in (spark_rows, duck_rows):
        exact = [tuple(_norm(v, 17) for v in r) for r in rows]
        if not ordered:
            exact.sort(key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
        both.append(exact)
    return [(a, b) for a, b in zip(*both) if not _same(a, b, digits)]


def assert_matches_sql(df, sql: str, data_dir: str, digits: int = 9, ordered: bool = False):
    con = duck(data_dir)
    rel = con.sql(sql)
    duck_cols = rel.columns
    duck_rows = rel.fetchall()
    assert list(df.columns) == list(duck_cols), (df.columns, duck_cols)
    spark_rows = [tuple(r) for r in df.collect()]
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    mismatches = differing(spark_rows, duck_rows, digits, ordered)
    assert not mismatches, mismatches[:5]
