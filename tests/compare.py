"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return rows_of(df.collect())


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(base_dir)
    rel = con.sql(sql)
    return list(rel.columns), rows_of(rel.fetchall())


def diff(spark_df, base_dir: str, sql: str) -> str | None:
    """None when the Spark result equals the SQL result as a bag of rows."""
    cols, want = duck_rows(base_dir, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} sql {cols}"
    got = spark_rows(spark_df)
    if got == want:
        return None
    gs, ws = set(got), set(want)
    only_g = [r for r in got if r not in ws][:3]
    only_w = [r for r in want if r not in gs][:3]
    return f"rows differ: spark {len(got)} sql {len(want)}; spark only {only_g}; sql only {only_w}"
