"""Helpers: DuckDB views over the raw inputs and exact multiset comparison of results."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

RAW_TABLES = ["ae_visits", "ward_census", "return_lines"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t + '.parquet')}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_of(rows, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, duck_rows, digits: int = 6):
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    want = rows_of(duck_rows, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
