"""Compare a Spark result with DuckDB's answer to the reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def sort_key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def oracle_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(source_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, normalise(rel.fetchall())


def assert_same(spark_df, source_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = oracle_rows(source_dir, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = normalise(spark_df.collect())
    if not ordered:
        got = sorted(got, key=sort_key)
        expected = sorted(expected, key=sort_key)
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    for g, e in zip(got, expected):
        assert g == e, f"row differs:\n spark  {g}\n duckdb {e}"
