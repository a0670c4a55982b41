"""Helpers that compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("2nan",)
        return ("1num", round(v, 6) + 0.0)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("1bytes", bytes(v))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("1ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("1date", v.isoformat())
    if isinstance(v, dict):
        return ("1map", tuple(sorted(v.items())))
    if isinstance(v, list):
        return ("1list", tuple(v))
    return ("1val", v)


def _is_missing(v) -> bool:
    if v is None or v is pd.NaT:
        return True
    return False


def rows_of(records) -> list[tuple]:
    out = [tuple(("0null",) if _is_missing(v) else _norm(v) for v in rec) for rec in records]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
