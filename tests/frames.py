"""Comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


class Result:
    """Column names and rows as Python values."""

    def __init__(self, columns: list[str], data: list[tuple]):
        self.columns = columns
        self.data = data


def duck(sql: str, data_dir: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def collect(spark_df) -> Result:
    return Result(spark_df.columns, [tuple(r) for r in spark_df.collect()])


def value(v, digits: int = 6):
    """A comparable form of one cell: times as UTC microseconds, numbers as rounded floats."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("t", int(ts.value // 1000))
    if isinstance(v, dt.date):
        return ("t", int(pd.Timestamp(v).value // 1000))
    if isinstance(v, (bool, np.bool_)):
        return float(bool(v))
    if isinstance(v, (int, np.integer)):
        return float(v)
    if isinstance(v, (float, np.floating)):
        return "NaN" if math.isnan(v) else round(float(v), digits)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(value(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(value(x, digits) for x in v.values())
    return str(v)


def rows(res: Result, digits: int = 6) -> list[tuple]:
    items = [tuple(value(v, digits) for v in r) for r in res.data]
    return sorted(items, key=repr)


def assert_same(spark_df, expected: Result, digits: int = 6) -> None:
    got = collect(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows(got, digits), rows(expected, digits)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
