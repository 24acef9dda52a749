"""Properties: results do not depend on row order, partitioning or copies."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelcast.operators import ingest
from panelcast.operators.calendar import interpolate_monthly
from panelcast.sources.tables import QUOTE_ROWS

MONTHS = [d.date() for d in pd.date_range("2020-01-31", periods=18, freq="ME")]


def curated(df):
    pdf = ingest.price_history(df).toPandas()
    return pdf.sort_values(["symbol", "month"]).reset_index(drop=True).astype(str)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["A", "b ", "C"]), st.integers(0, 17), st.integers(0, 3),
                          st.integers(2, 40), st.floats(1, 100)), min_size=1, max_size=40),
       st.integers(1, 6), st.randoms())
def test_price_curation_ignores_order_partitions_and_copies(spark, rows, parts, rnd):
    # Made-up landed lines: symbol, month index, download number, line, price.
    landed = [(f"{s}_monthly_stock_data.csv", dt.datetime(2024, 1, 1 + k), line,
               MONTHS[m].isoformat(), 1.0, 2.0, 0.5, p, p, 1.0, 0.0) for s, m, k, line, p in rows]
    base = curated(spark.createDataFrame(landed, QUOTE_ROWS))
    shuffled = landed + landed[: len(landed) // 2]
    rnd.shuffle(shuffled)
    again = curated(spark.createDataFrame(shuffled, QUOTE_ROWS).repartition(parts))
    assert base.equals(again)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.floats(-50, 50)), min_size=1, max_size=18), st.integers(1, 5))
def test_interpolation_keeps_known_points_and_ignores_partitioning(spark, values, parts):
    rows = [("S", MONTHS[i], v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "series_code string, month date, value double")
    a = interpolate_monthly(df, ["series_code"], decimals=None).toPandas().sort_values("month")
    b = interpolate_monthly(df.repartition(parts), ["series_code"], decimals=None).toPandas().sort_values("month")
    assert a.reset_index(drop=True).equals(b.reset_index(drop=True))
    known = {MONTHS[i]: v for i, v in enumerate(values) if v is not None}
    for _, r in a.iterrows():
        if r["month"] in known:
            assert r["value"] == known[r["month"]] and r["observed"]
    assert len(a) == len(values)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.floats(-1e6, 1e6), min_size=1, max_size=18))
def test_histogram_counts_add_up(spark, values):
    from panelcast.operators.profile import value_histograms
    rows = [("S", MONTHS[i], v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "symbol string, month date, adjusted_close double")
    out = value_histograms(df, ["adjusted_close"]).toPandas()
    for phase, g in out.groupby("phase"):
        assert len(g) == 30 and g["count"].sum() == len(values)
        assert (g.sort_values("bin")["lower"].diff().dropna() > 0).all()
