"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _num(x: float):
    x = round(x, 6)
    return int(x) if x.is_integer() else x


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if isinstance(v, (decimal.Decimal, np.floating, float)):
        return _num(float(v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, limit: int = 5) -> str | None:
    """None when both hold the same multiset of rows (by column name), else a message."""
    if sorted(spark_pdf.columns) != sorted(duck_pdf.columns):
        return f"columns differ: spark {list(spark_pdf.columns)} vs reference {list(duck_pdf.columns)}"
    cols = list(spark_pdf.columns)
    a = sorted(rows_of(spark_pdf, cols), key=_key)
    b = sorted(rows_of(duck_pdf, cols), key=_key)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only in spark {only_a}; only in reference {only_b}; cols {cols}"
