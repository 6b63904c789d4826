"""Helpers that compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ("access_log", "click_log", "token_feed", "text_lines")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df, columns: list[str]):
    return [tuple(r) for r in df.select(*columns).collect()]


def sql_rows(con, sql: str, columns: list[str]):
    cols = ", ".join(f'"{c}"' for c in columns)
    return [tuple(r) for r in con.sql(f"SELECT {cols} FROM ({sql})").fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> tuple[int, int, list, list]:
    """(spark rows, sql rows, sample only in spark, sample only in sql)."""
    cols = spark_df.columns
    a = rows_multiset(spark_rows(spark_df, cols))
    b = rows_multiset(sql_rows(con, sql, cols))
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return sum(a.values()), sum(b.values()), only_a, only_b
