"""Forecast scoring, approximate sketches and pipelines against brute force."""

import datetime as dt
import math
import os
import tempfile

import numpy as np
import pandas as pd
from panelcast.plans import jobs


def predictions(spark):
    rng = np.random.default_rng(0)
    rows = []
    for sym in ("A", "B"):
        for model in ("additive", "sarimax"):
            for i in range(30):
                d = (pd.Timestamp("2019-01-31") + pd.offsets.MonthEnd(i)).date()
                y = float(rng.normal(5, 1))
                yhat = y + float(rng.normal(0, 0.5))
                rows.append((sym, "price", model, d, False, y, yhat, yhat - 0.6, yhat + 0.6))
            rows.append((sym, "price", model, dt.date(2022, 1, 31), True, None, 5.0, 4.0, 6.0))
    schema = ("symbol string, target string, model string, date date, is_future boolean, y double, "
              "yhat double, yhat_lower double, yhat_upper double")
    return spark.createDataFrame(rows, schema), pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])


def test_approximate_sketches_within_bounds(spark, sf001):
    returns = jobs.period_returns(spark, sf001).toPandas()
    ents = pd.read_parquet(os.path.join(sf001, "entities.parquet"))[["symbol", "sector"]]
    r = returns.dropna(subset=["ret"]).merge(ents, on="symbol", how="left")
    r["sector"] = r["sector"].fillna("unknown")
    approx = jobs.approx_return_quantiles(spark, sf001).toPandas()
    for _, row in approx.iterrows():
        vals = np.sort(r[r.sector == row.sector].ret.to_numpy())
        n = len(vals)
        assert row.n == n
        lo, hi = math.floor(row.q * n - 0.01 * n), math.ceil(row.q * n + 0.01 * n)
        ranks = np.flatnonzero(vals == row.value) + 1
        assert ((ranks >= lo) & (ranks <= hi)).any()
    days = jobs.approx_distinct_symbols_by_day(spark, sf001).toPandas()
    q = pd.read_parquet(os.path.join(sf001, "quote_rows.parquet"))
    q["symbol"] = q.source_file.str.split("/").str[-1].str.replace("_monthly_stock_data.csv", "").str.strip().str.upper()
    exact = q.groupby(q.loaded_at.dt.date).agg(s=("symbol", "nunique"), exact_rows=("symbol", "size"))
    m = days.set_index("day").join(exact)
    assert len(m) == len(exact) and (m["rows"] == m["exact_rows"]).all()
    assert ((m.symbols - m.s).abs() <= np.maximum(0.05 * m.s, 1)).all()
