"""Helpers to compare Spark results with the expected DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["activity", "event_batches", "event_deletes", "erasure_requests", "archive_lines", "archive_files"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(values) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def same(spark_df, con, sql: str) -> tuple[list, list]:
    got = rows(spark_df.collect())
    want = rows(con.execute(sql).fetchall())
    return got, want
