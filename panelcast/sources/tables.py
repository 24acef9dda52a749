"""Readers for the landed tables, each with an explicit schema.

Landed rows arrive as Parquet files under one folder per table
(``<base>/<name>.parquet``). Reading with a fixed schema means a drifting
file fails loudly instead of silently changing types, and lets Spark prune
columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUOTE_ROWS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adjusted_close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("dividend_amount", T.DoubleType()),
])

ENTITIES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("is_bank", T.BooleanType()),
    T.StructField("transform_ratios", T.BooleanType()),
    T.StructField("currency", T.StringType()),
    T.StructField("first_month", T.DateType()),
])

INDICATOR_SERIES = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("day_stamp", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("parse_mode", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("file_name", T.StringType()),
])

INDICATOR_OBS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("row_index", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("value", T.StringType()),
])

RATIO_OBS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("n_years", T.IntegerType()),
    T.StructField("models", T.ArrayType(T.StringType())),
    T.StructField("compare_symbols", T.ArrayType(T.StringType())),
])

MARKET_EVENTS = T.StructType([
    T.StructField("event_id", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("color", T.StringType()),
])

SCHEMAS = {
    "quote_rows": QUOTE_ROWS,
    "entities": ENTITIES,
    "indicator_series": INDICATOR_SERIES,
    "indicator_obs": INDICATOR_OBS,
    "ratio_obs": RATIO_OBS,
    "forecast_requests": FORECAST_REQUESTS,
    "market_events": MARKET_EVENTS,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the landed tables of one folder: ``Tables(spark, d).quote_rows``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._memo: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.derived(name, lambda: read_table(self.spark, self.base_dir, name))

    def derived(self, name: str, build) -> DataFrame:
        """The DataFrame ``build()`` returns, built once per instance: every
        branch of one query then shares one plan, so Spark reuses its
        shuffles instead of recomputing them."""
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]
