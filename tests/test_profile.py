"""The entity profile's summary, recalculated with pandas from the frame and the written tables."""

import datetime
import os

import numpy as np
import pandas as pd
import pytest

from panelcast.operators import profile
from panelcast.operators.panel import MEASURES


def population_skewness(x):
    d = x.dropna() - x.mean()
    return (d ** 3).mean() / (d ** 2).mean() ** 1.5 if len(d) and (d ** 2).mean() > 0 else np.nan


def test_correlation_takes_one_matrix_per_symbol(spark):
    """One row per pair of measures, undefined for a constant one; no aggregate per pair."""
    rng = np.random.default_rng(5)
    values = rng.normal(size=(30, 3)).cumsum(axis=0)
    rows = [("A", datetime.date(2000 + i // 12, i % 12 + 1, 1), *map(float, v), 0.1) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "symbol string, month date, a double, b double, c double, same double")
    columns = ["a", "b", "c", "same"]
    matrix = profile.correlation_matrix(frame, columns)
    wide = profile.transform_wide(frame, ["symbol"], columns).select(*columns).toPandas()
    found = {(r.col_a, r.col_b): r["corr"] for r in matrix.collect()}
    assert len(found) == 16
    for (a, b), corr in found.items():
        if "same" in (a, b):
            assert corr is None
        else:
            assert corr == pytest.approx(np.corrcoef(wide[a], wide[b])[0, 1], abs=1e-12)
    assert "covar_pop" not in matrix._jdf.queryExecution().toString()
