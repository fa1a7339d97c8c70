"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None or v is pd.NA:
        return (0, "")
    if isinstance(v, int) and not isinstance(v, bool):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, float(f"{v:.{digits}g}"))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
        if isinstance(v, int) and not isinstance(v, bool):
            v = float(v)
        if isinstance(v, float):
            return (0, "") if math.isnan(v) else (1, float(f"{v:.{digits}g}"))
    if v is pd.NaT:
        return (0, "")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, datetime.datetime):
        return (1, v.replace(tzinfo=None).isoformat())
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x, digits) for x in v))
    try:
        import numpy as np
        if isinstance(v, np.ndarray):
            return (1, tuple(_norm(x, digits) for x in v.tolist()))
    except ImportError:
        pass
    return (1, str(v) if not isinstance(v, (int, bool)) else v)


def rows_of(frame: pd.DataFrame, columns, digits: int):
    out = []
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=repr)


def assert_matches_duckdb(spark_df, tables_dir: str, sql: str, digits: int = 9):
    """The Spark result equals the DuckDB result as a multiset of rows (floats to ``digits``)."""
    expected = duckdb_frame(tables_dir, sql)
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = rows_of(actual, actual.columns, digits)
    e = rows_of(expected, expected.columns, digits)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first difference:\n spark  {x}\n duckdb {y}"
