"""Comparing a Spark result with rows from DuckDB as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def normalize(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.date() if value.time() == dt.time(0) else value
    return value


def row_multiset(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def duckdb_rows(con, sql: str):
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def differences(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Human-readable differences; empty when the results are equal."""
    problems = []
    s_cols = spark_df.columns
    d_cols, d_rows = duckdb_rows(con, sql)
    if s_cols != d_cols:
        problems.append(f"columns differ: spark {s_cols} vs sql {d_cols}")
        return problems
    s = row_multiset(spark_df.collect())
    d = row_multiset(d_rows)
    if s != d:
        only_s = list((s - d).elements())[:limit]
        only_d = list((d - s).elements())[:limit]
        problems.append(f"rows differ: {sum(s.values())} spark vs {sum(d.values())} sql; only spark {only_s}; only sql {only_d}")
    return problems


def duckdb_over(folder: str):
    import duckdb

    con = duckdb.connect()
    for table in ("providers", "taxonomy", "deactivations"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con
