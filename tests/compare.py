"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["quote_rows", "entities", "indicator_series", "indicator_obs", "ratio_obs",
          "forecast_requests", "market_events"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype) in ("boolean", "Int64", "Int32"):
            df[c] = df[c].astype(object).where(df[c].notna(), None)
        if str(df[c].dtype).startswith("datetime"):
            df[c] = pd.to_datetime(df[c]).dt.strftime("%Y-%m-%d %H:%M:%S.%f")
        elif df[c].dtype == object:
            df[c] = df[c].map(_scalar)
    return df


def _scalar(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(v)
    if hasattr(v, "strftime"):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f") if hasattr(v, "hour") else v.strftime("%Y-%m-%d 00:00:00.000000")
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    return v


def assert_same(spark_df, sql: str, base_dir: str, rtol: float = 1e-9) -> None:
    a = _normalise(spark_df.toPandas())
    b = _normalise(duck(base_dir).execute(sql).df()[list(a.columns)])
    keys = list(a.columns)
    a = a.sort_values(keys, na_position="first").reset_index(drop=True)
    b = b.sort_values(keys, na_position="first").reset_index(drop=True)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for c in keys:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            same = (np.isnan(xv) & np.isnan(yv)) | np.isclose(xv, yv, rtol=rtol, atol=1e-9)
        else:
            same = x.astype(str).to_numpy() == y.astype(str).to_numpy()
        assert same.all(), f"column {c}: {int((~same).sum())} rows differ, e.g. {a.loc[~same].head(2).to_dict('records')} vs {b.loc[~same].head(2).to_dict('records')}"
