"""Jobs that write their results return exactly what they wrote, with the
rejected rows or scores beside it."""

import os

import pytest

from panelcast.plans import jobs, model_jobs
from panelcast.plans.session import write_table


def folder_of(df):
    """Folder holding the written table and its neighbours."""
    return os.path.dirname(os.path.dirname(df.inputFiles()[0])).removeprefix("file://")


def test_ingest_writes_rejected_rows_beside_the_curated_table(spark, sf0001):
    prices = jobs.price_history_ingest(spark, sf0001)
    rejected = spark.read.parquet(os.path.join(folder_of(prices), "price_quarantine"))
    assert rejected.count() == jobs.price_quarantine(spark, sf0001).count()
    indicators = jobs.indicator_ingest(spark, sf0001)
    files = spark.read.parquet(os.path.join(folder_of(indicators), "rejected_files"))
    assert files.count() == jobs.indicator_rejected_files(spark, sf0001).count()


def test_forecast_writes_scores_of_every_series(spark, sf0001):
    forecasts = model_jobs.ratio_forecast_additive(spark, sf0001)
    scores = spark.read.parquet(os.path.join(folder_of(forecasts), "scores"))
    assert scores.count() == forecasts.select("symbol", "metric").distinct().count()


def test_a_written_folder_is_never_replaced(spark, tmp_path):
    path = str(tmp_path / "kept")
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="(?i)already exists"):
        write_table(spark.range(1), path)
    assert spark.read.parquet(path).count() == 3
