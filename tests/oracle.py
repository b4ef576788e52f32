"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: bytes(v) if isinstance(v, (bytearray, memoryview)) else v)
    return out


def _missing(v):
    return v is None or v is pd.NaT or v is pd.NA or (isinstance(v, (float, np.floating)) and math.isnan(v))


def _close(a, b, rel):
    if _missing(a) or _missing(b):
        return _missing(a) == _missing(b)
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        na = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
        nb = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
        return na == nb
    if isinstance(a, (datetime.date, pd.Timestamp)) and isinstance(b, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same(spark_df, sql: str, tables_dir: str, rel: float = 1e-9) -> int:
    """Row multiset equality with a relative tolerance on doubles; returns
    the number of rows compared."""
    got = _normalise(spark_df.toPandas())
    want = _normalise(duckdb_frame(sql, tables_dir))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    cols = list(got.columns)

    def key(frame):
        k = frame.copy()
        for c in cols:
            k[c] = k[c].map(lambda v: (1, "") if _missing(v)
                            else (0, round(v, 6) if isinstance(v, float) else str(v)))
        order = sorted(range(len(k)), key=lambda i: tuple(k.iloc[i]))
        return frame.iloc[order].reset_index(drop=True)

    g, w = key(got), key(want)
    bad = []
    for i in range(len(g)):
        for c in cols:
            a, b = g.at[i, c], w.at[i, c]
            a = None if a is pd.NaT else a
            b = None if b is pd.NaT else b
            if not _close(a, b, rel):
                bad.append((i, c, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
    return len(g)
