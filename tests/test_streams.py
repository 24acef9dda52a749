"""Streams and incremental merges end equal to a full rebuild, whatever the
order of arrival, and survive a restart from their checkpoint."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest

from panelcast.operators import ingest
from panelcast.plans import stream_jobs
from panelcast.sources import tables
from panelcast.streaming import ingest_streams as st
from panelcast.streaming.panel_refresh import read_panel, refresh_panel


def ts(s):
    return dt.datetime.fromisoformat(s)


def price_rows(file, loaded, lines):
    # Made-up price file lines for the test: (line_no, date text, close, adjusted close).
    return [(file, ts(loaded), n, d, 1.0, 2.0, 0.5, c, a, 10.0, 0.0) for n, d, c, a in lines]


def land(spark, folder, name, rows, schema, part):
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    return path


def frame(df):
    pdf = df.toPandas()
    return pdf.sort_values(list(pdf.columns)).reset_index(drop=True).astype(str)


def test_price_stream_restart_with_late_file(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="state-")
    newer = price_rows("AAA_monthly_stock_data.csv", "2024-05-01 10:00:00",
                       [(2, "2024-04-30", 11.0, 10.0), (3, "2024-03-31", 12.0, 11.0), (4, "n/a", 1.0, 1.0)])
    land(spark, landing, "quote_rows", newer, tables.QUOTE_ROWS, 1)
    stream_jobs.price_stream(spark, landing, root).awaitTermination()
    # A late, older download of the same file arrives after the restart.
    older = price_rows("landing/x/AAA_monthly_stock_data.csv", "2024-01-01 10:00:00",
                       [(2, "2024-03-31", 99.0, 98.0), (3, "2024-02-29", 13.0, float("nan"))])
    land(spark, landing, "quote_rows", older, tables.QUOTE_ROWS, 2)
    stream_jobs.price_stream(spark, landing, root).awaitTermination()
    streamed = st.curated_price_table(spark, root)
    batch = ingest.price_history(tables.read_table(spark, landing, "quote_rows"))
    assert frame(streamed).equals(frame(batch))
    got = streamed.toPandas().set_index("month")
    assert got.loc[dt.date(2024, 3, 31), "close"] == 12.0        # the newer download wins
    assert pd.isna(got.loc[dt.date(2024, 2, 29), "adjusted_close"])  # NaN lands as NULL
    assert st.price_quarantine_table(spark, root).count() == 1


def test_strict_download_retracted_when_bad_line_arrives_later(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="state-")
    catalog = [("R_cpi_value", "R", "cpi_value", "monthly", "last", "B", "strict", None, "R/CPI_data.csv")]
    cat_path = os.path.join(landing, "indicator_series.parquet")
    spark.createDataFrame(catalog, tables.INDICATOR_SERIES).write.parquet(cat_path)
    old = [("R/CPI_data.csv", ts("2024-01-01 00:00:00"), 2, None, "2023-12-31", "1.0")]
    good_part = [("R/CPI_data.csv", ts("2024-02-01 00:00:00"), 2, None, "2024-01-31", "2.0"),
                 ("R/CPI_data.csv", ts("2024-02-01 00:00:00"), 3, None, "2023-12-31", "1.5")]
    land(spark, landing, "indicator_obs", old + good_part, tables.INDICATOR_OBS, 1)
    stream_jobs.indicator_stream(spark, landing, root).awaitTermination()
    first = st.curated_indicator_table(spark, root).toPandas().set_index("month")
    assert first.loc[dt.date(2023, 12, 31), "value"] == 1.5
    # The same download's bad line arrives later: the whole download is retracted.
    bad = [("R/CPI_data.csv", ts("2024-02-01 00:00:00"), 4, None, "2023-11-30", "n.a.")]
    land(spark, landing, "indicator_obs", bad, tables.INDICATOR_OBS, 2)
    stream_jobs.indicator_stream(spark, landing, root).awaitTermination()
    after = st.curated_indicator_table(spark, root).toPandas().set_index("month")
    assert list(after.index) == [dt.date(2023, 12, 31)] and after.iloc[0]["value"] == 1.0
    batch = ingest.indicator_history(tables.read_table(spark, landing, "indicator_obs"),
                                     tables.read_table(spark, landing, "indicator_series"))
    assert frame(st.curated_indicator_table(spark, root)).equals(frame(batch))


def test_replay_after_a_stop_refreshes_the_panel(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="state-")
    panel = os.path.join(root, "panel")
    catalog = spark.createDataFrame([(f"{r}_cpi_value", r, "cpi_value", "monthly", "last", "B", "strict", None, f"{r}/CPI_data.csv")
                                     for r in "RS"], tables.INDICATOR_SERIES)

    def batch(regions, loaded, value):
        return spark.createDataFrame([(f"{r}/CPI_data.csv", ts(loaded), 2, None, "2024-01-31", value) for r in regions], tables.INDICATOR_OBS)

    def values():
        return {r.region_code: r.cpi_value for r in read_panel(spark, panel).collect()}

    def stop(*_):
        raise RuntimeError("stopped for the test")

    def refresh():
        return refresh_panel(spark, panel, st.curated_indicator_table(spark, root))

    st.merge_indicator_lines(spark, root, batch("RS", "2024-02-01 00:00:00", "1.0"), catalog)
    assert refresh() == ["R", "S"]
    newer = batch("R", "2024-03-01 00:00:00", "2.0")
    # Once between the merges of one batch, once between the merges and the panel.
    with monkeypatch.context() as m:
        m.setattr(st.ingest, "month_end", stop)
        with pytest.raises(RuntimeError):
            st.merge_indicator_lines(spark, root, newer, catalog)
    assert refresh() == []
    st.merge_indicator_lines(spark, root, newer, catalog)
    with monkeypatch.context() as m:
        m.setattr("panelcast.streaming.panel_refresh.indicator_panel", stop)
        with pytest.raises(RuntimeError):
            refresh()
    assert values() == {"R": 1.0, "S": 1.0}
    st.merge_indicator_lines(spark, root, newer, catalog)
    assert refresh() == ["R"] and values() == {"R": 2.0, "S": 1.0}
    assert refresh() == []


def test_region_without_series_leaves_the_panel(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="panel-"), "panel")
    curated = spark.sql("""SELECT concat(r, '_cpi_value') series_code, r region_code, 'cpi_value' indicator, last_day(m) month, 1.0D value
        FROM (SELECT explode(array('A', 'B c')) r) CROSS JOIN (SELECT explode(sequence(date'2020-01-01', date'2020-04-01', interval 1 month)) m)""")
    assert refresh_panel(spark, path, curated) == ["A", "B c"]
    assert {r.region_code for r in read_panel(spark, path).collect()} == {"A", "B c"}
    files = set(os.listdir(path))
    assert refresh_panel(spark, path, curated.filter("region_code = 'A'")) == ["B c"]
    assert {r.region_code for r in read_panel(spark, path).collect()} == {"A"} and files < set(os.listdir(path))
    assert refresh_panel(spark, path, curated.filter("region_code = 'A'")) == []
    assert refresh_panel(spark, path, curated) == ["B c"] and read_panel(spark, path).count() == 8


def test_merging_goes_on_in_a_compacted_folder(spark):
    root = tempfile.mkdtemp(prefix="state-")
    target = os.path.join(tempfile.mkdtemp(prefix="state-"), "compacted")
    batches = [price_rows("AAA_monthly_stock_data.csv", f"2024-0{m}-01 10:00:00", [(2, "2023-12-31", float(m), 1.0), (3, "bad", 1.0, 1.0)])
               for m in (2, 1, 3)]
    first, second, third = [spark.createDataFrame(b, tables.QUOTE_ROWS) for b in batches]
    for batch in (first, second, first):
        st.merge_price_batch(spark, root, batch)
    st.compact(spark, root, target, ["prices", "price_quarantine"])
    assert spark.read.parquet(os.path.join(target, "prices")).count() == 1
    assert frame(st.curated_price_table(spark, target)).equals(frame(st.curated_price_table(spark, root)))
    for batch in (second, third):
        st.merge_price_batch(spark, target, batch)
    assert frame(st.curated_price_table(spark, target)).equals(frame(ingest.price_history(first.union(second).union(third))))
    assert st.price_quarantine_table(spark, target).count() == 3


def test_replayed_batch_changes_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="state-")
    rows = tables.read_table(spark, sf0001, "ratio_obs")
    st.merge_ratio_batch(spark, root, rows)
    once = frame(st.curated_ratio_table(spark, root))
    st.merge_ratio_batch(spark, root, rows)
    assert frame(st.curated_ratio_table(spark, root)).equals(once)
    assert once.equals(frame(ingest.ratio_history(rows)))


def test_latest_price_and_activity_streams_match_brute_force(spark, sf0001):
    from panelcast.plans import jobs
    from panelcast.plans.session import ensure_checkpoint_root
    ensure_checkpoint_root(spark, tempfile.mkdtemp(prefix="state-"))
    latest = stream_jobs.latest_price_stream(spark, sf0001).toPandas().set_index("symbol").sort_index()
    curated = jobs.price_history_ingest(spark, sf0001).toPandas()
    expected = curated.loc[curated.groupby("symbol").month.idxmax()].set_index("symbol")[latest.columns]
    assert latest.astype(str).equals(expected.sort_index().astype(str))
    activity = stream_jobs.download_activity_stream(spark, sf0001).toPandas().set_index(["day", "kind"]).sort_index()
    parts = []
    for kind, table, line in (("price", "quote_rows", ["line_no"]), ("indicator", "indicator_obs", ["line_no"]),
                              ("ratio", "ratio_obs", ["sheet_index", "row_no"])):
        p = pd.read_parquet(os.path.join(sf0001, f"{table}.parquet"))
        p["day"], p["kind"] = p.loaded_at.dt.date, kind
        for (day, k), g in p.groupby(["day", "kind"]):
            parts.append({"day": day, "kind": k,
                          "downloads": len(g[["source_file", "loaded_at"]].drop_duplicates()),
                          "rows": len(g),
                          "distinct_rows": len(g[["source_file", "loaded_at", *line]].drop_duplicates())})
    expected = pd.DataFrame(parts).set_index(["day", "kind"]).sort_index()
    assert (activity[["downloads", "rows", "distinct_rows"]].to_numpy() == expected.to_numpy()).all()
