"""Streaming jobs over landed tables.

Each job reads a landed table as a file stream, appends every micro-batch in
reduced form, checkpoints its progress, and returns the current curated table. Run with ``available_now=True`` a job processes
everything that has landed and stops, which is how a scheduled run or a
restart catches up; a long-running deployment uses a processing-time
trigger instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.session import scratch_path
from panelcast.sources import tables
from panelcast.streaming import ingest_streams as st


def price_stream(spark: SparkSession, base_dir: str, root: str, available_now: bool = True,
                 checkpoint: str | None = None):
    source = st.stream_source(spark, base_dir, "quote_rows", tables.QUOTE_ROWS)
    return st.run_stream(source, lambda b, i: st.merge_price_batch(spark, root, b),
                         checkpoint or os.path.join(root, "_checkpoint"), available_now)


def indicator_stream(spark: SparkSession, base_dir: str, root: str, available_now: bool = True,
                     checkpoint: str | None = None):
    catalog = tables.read_table(spark, base_dir, "indicator_series")
    source = st.stream_source(spark, base_dir, "indicator_obs", tables.INDICATOR_OBS)
    return st.run_stream(source, lambda b, i: st.merge_indicator_lines(spark, root, b, catalog),
                         checkpoint or os.path.join(root, "_checkpoint"), available_now)


def ratio_stream(spark: SparkSession, base_dir: str, root: str, available_now: bool = True,
                 checkpoint: str | None = None):
    source = st.stream_source(spark, base_dir, "ratio_obs", tables.RATIO_OBS)
    return st.run_stream(source, lambda b, i: st.merge_ratio_batch(spark, root, b),
                         checkpoint or os.path.join(root, "_checkpoint"), available_now)


def request_stream(spark: SparkSession, base_dir: str, root: str, available_now: bool = True,
                   checkpoint: str | None = None):
    entities = tables.read_table(spark, base_dir, "entities")
    source = st.stream_source(spark, base_dir, "forecast_requests", tables.FORECAST_REQUESTS)
    return st.run_stream(source, lambda b, i: st.merge_request_batch(spark, root, b, entities),
                         checkpoint or os.path.join(root, "_checkpoint"), available_now)


def latest_price_stream_query(spark: SparkSession, base_dir: str, root: str, available_now: bool = True,
                              checkpoint: str | None = None):
    source = st.stream_source(spark, base_dir, "quote_rows", tables.QUOTE_ROWS)
    return st.run_stream(source, lambda b, i: st.merge_latest_price_batch(spark, root, b),
                         checkpoint or os.path.join(root, "_checkpoint"), available_now)


def activity_streams(spark: SparkSession, base_dir: str, root: str, available_now: bool = True):
    """One stream per landed table; each writes its batches' line counts."""
    queries = []
    for kind, name, schema in (("price", "quote_rows", tables.QUOTE_ROWS),
                               ("indicator", "indicator_obs", tables.INDICATOR_OBS),
                               ("ratio", "ratio_obs", tables.RATIO_OBS)):
        source = st.stream_source(spark, base_dir, name, schema)

        def handle(batch, batch_id, kind=kind):
            st.merge_activity_batch(spark, root, st.activity_lines(kind, batch), f"{kind}-{batch_id}")

        queries.append(st.run_stream(source, handle, os.path.join(root, f"_checkpoint_{kind}"),
                                     available_now))
    return queries


def _finish(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def price_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated prices kept current by a checkpointed stream of landed rows."""
    root = scratch_path(spark, "price_stream")
    _finish(price_stream(spark, base_dir, root))
    return st.curated_price_table(spark, root)


def indicator_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated indicators kept current by a stream, strict downloads retracted
    once a bad line arrives."""
    root = scratch_path(spark, "indicator_stream")
    _finish(indicator_stream(spark, base_dir, root))
    return st.curated_indicator_table(spark, root)


def ratio_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated ratios kept current by a stream of landed workbook rows."""
    root = scratch_path(spark, "ratio_stream")
    _finish(ratio_stream(spark, base_dir, root))
    return st.curated_ratio_table(spark, root)


def request_stream_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated requests kept current by a stream of submitted requests."""
    root = scratch_path(spark, "request_stream")
    _finish(request_stream(spark, base_dir, root))
    return st.validated_request_table(spark, root)


def latest_price_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's most recent curated month, kept by a stream."""
    root = scratch_path(spark, "latest_price_stream")
    _finish(latest_price_stream_query(spark, base_dir, root))
    return st.latest_price_table(spark, root)


def download_activity_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Downloads and rows per load day and file kind, kept by three streams."""
    root = scratch_path(spark, "download_activity")
    _finish(activity_streams(spark, base_dir, root))
    return st.download_activity_table(spark, root)
