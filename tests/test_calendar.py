"""Calendar operators on small hand-made series."""

import datetime as dt

import numpy as np

from panelcast.functions import columns
from panelcast.operators.calendar import interpolate_monthly, quarterly_means
from panelcast.operators.profile import value_histograms, kernel_density_curves, gaussian_kde_grid


def d(s):
    return dt.date.fromisoformat(s)


def test_interpolation_by_month_position(spark):
    rows = [("G", d("2024-01-31"), 67672.0), ("G", d("2024-04-30"), 68070.0),
            ("H", d("2023-10-31"), None), ("H", d("2024-01-31"), 3.0), ("H", d("2024-03-31"), None),
            ("H", d("2024-07-31"), 6.0), ("H", d("2024-08-31"), None)]
    df = spark.createDataFrame(rows, "series_code string, month date, value double")
    out = interpolate_monthly(df, ["series_code"]).toPandas().set_index(["series_code", "month"])
    assert out.loc[("G", d("2024-02-29")), "value"] == 67804.67
    assert out.loc[("G", d("2024-03-31")), "value"] == 67937.33
    assert ("G", d("2024-05-31")) not in out.index
    assert np.isnan(out.loc[("H", d("2023-11-30")), "value"])       # before the first value
    assert out.loc[("H", d("2024-04-30")), "value"] == 4.5           # 3 + 3 * 3 / 6
    assert out.loc[("H", d("2024-08-31")), "value"] == 6.0           # after the last value
    assert not out.loc[("H", d("2024-04-30")), "observed"]
    assert len(out.loc["H"]) == 11


def test_leap_february_and_quarter_means(spark):
    rows = [("A", d("2024-01-31"), 1.0), ("A", d("2024-02-29"), 2.0), ("A", d("2024-03-31"), 3.0),
            ("A", d("2024-10-31"), 9.0)]
    df = spark.createDataFrame(rows, "symbol string, month date, v double")
    out = quarterly_means(df, ["symbol"], ["v"]).toPandas().set_index("quarter_end")
    assert out.loc[d("2024-03-31"), "v"] == 2.0
    assert np.isnan(out.loc[d("2024-06-30"), "v"]) and np.isnan(out.loc[d("2024-09-30"), "v"])
    assert out.loc[d("2024-12-31"), "v"] == 9.0


def test_histogram_counts_add_up_and_edges(spark):
    vals = [0.0, 1.0, 2.0, 3.0, 30.0, 30.0, 7.5]
    rows = [("S", d(f"2020-{i + 1:02d}-01"), v) for i, v in enumerate(vals)]
    rows = [(s, m, v) for s, m, v in rows]
    df = spark.createDataFrame(rows, "symbol string, month date, adjusted_close double")
    out = value_histograms(df, ["adjusted_close"]).toPandas()
    orig = out[out.phase == "original"].sort_values("bin")
    assert len(orig) == 30 and orig["count"].sum() == len(vals)
    assert orig.iloc[-1]["count"] == 2          # the maximum sits in the last bin
    assert orig.iloc[0]["count"] == 1 and orig.iloc[1]["count"] == 1   # 1.0 is the edge of bin 2


def test_constant_group_uses_half_unit_span(spark):
    rows = [("S", d(f"2020-0{i + 1}-01"), 5.0) for i in range(3)]
    df = spark.createDataFrame(rows, "symbol string, month date, adjusted_close double")
    out = value_histograms(df, ["adjusted_close"]).toPandas()
    orig = out[out.phase == "original"].sort_values("bin")
    assert orig.iloc[0]["lower"] == 4.5 and orig.iloc[-1]["upper"] == 5.5
    assert orig["count"].sum() == 3
    assert kernel_density_curves(df, ["adjusted_close"]).count() == 0


def test_kde_matches_brute_force():
    v = np.array([1.0, 2.0, 2.5, 4.0, 7.0])
    x, dens, scaled = gaussian_kde_grid(v)
    h = v.std(ddof=1) * len(v) ** -0.2
    brute = [np.mean(np.exp(-0.5 * ((xi - v) / h) ** 2)) / (h * np.sqrt(2 * np.pi)) for xi in x]
    assert np.allclose(dens, brute) and x[0] == 1.0 and x[-1] == 7.0
    assert np.allclose(scaled, dens * 5 * 6.0 / 30)


def test_dates_are_cast_without_a_format(spark):
    """Matching each landed date to a format takes most of the time of reading it."""
    texts = {" 2020-02-29 ": "2020-02-29", "2021-02-29": None, "2021-13-01": None, "2021-1-01": None, "2021-01-31x": None, "": None, None: None}
    found = spark.createDataFrame([(t,) for t in texts], "d string").select("d", columns.parse_date_text("d").alias("date"))
    assert {r.d: r.date and str(r.date) for r in found.collect()} == texts
    assert "gettimestamp" not in found._jdf.queryExecution().toString()
