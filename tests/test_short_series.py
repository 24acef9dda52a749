"""Entities listed for about a year are forecast beside the others."""

import pytest
from pyspark.sql import functions as F

from panelcast.functions.columns import price_file_symbol
from panelcast.plans import jobs, model_jobs
from panelcast.sources.tables import SCHEMAS, Tables


@pytest.fixture(scope="module")
def listed_lately(spark, sf0001, tmp_path_factory):
    """Landed tables of two entities; all but the last 12 months of the first one's prices are left out."""
    t, folder = Tables(spark, sf0001), tmp_path_factory.mktemp("landed")
    months = jobs.built_frame(t).groupBy("symbol").agg(F.sort_array(F.collect_list(F.col("month").cast("string")), False).alias("m")).orderBy("symbol").limit(2).collect()
    short, other = months
    symbol = price_file_symbol("source_file")
    kept = {"quote_rows": (symbol == other.symbol) | ((symbol == short.symbol) & F.col("date").isin(short.m[:12])),
            "entities": F.col("symbol").isin(short.symbol, other.symbol)}
    for name in SCHEMAS:
        getattr(t, name).filter(kept.get(name, F.lit(True))).write.parquet(f"{folder}/{name}.parquet")
    return short.symbol, str(folder)


@pytest.mark.parametrize("job", [
    model_jobs.sarimax_order_search,
    model_jobs.price_forecast_sarimax,
    model_jobs.forecast_interval_coverage,
    model_jobs.forecast_original_scale,
], ids=lambda job: job.__name__)
def test_short_price_series(spark, listed_lately, job):
    symbol, folder = listed_lately
    found = job(spark, folder)
    if "target" in found.columns:
        found = found.filter(F.col("target") == "price")
    symbols = {r.symbol for r in found.select("symbol").distinct().collect()}
    assert len(symbols) == 2 and symbol in symbols
