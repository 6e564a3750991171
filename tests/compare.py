"""Compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["image_files", "image_archives", "image_features", "models"]


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=cols, coerce_float=False)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm(x) for x in list(v)]
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
    if isinstance(v, np.generic):
        return v.item()
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple("" if v is None else str(v) for v in row)


def assert_same(spark_df, expected: pd.DataFrame, key=None, rel=1e-9, abs_=1e-12):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False, name=None)]
    e = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)]
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if key:
        idx = [list(got.columns).index(k) for k in key]

        def kf(r):
            return tuple("" if r[i] is None else str(r[i]) for i in idx)

    else:
        kf = _sort_key
    g.sort(key=kf)
    e.sort(key=kf)
    for rg, re_ in zip(g, e):
        assert all(_close(a, b, rel, abs_) for a, b in zip(rg, re_)), (rg, re_)
