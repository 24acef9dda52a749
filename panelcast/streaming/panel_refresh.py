"""Refresh of the monthly indicator panel after incremental indicator merges.

A refresh appends a new version of the regions whose curated indicators differ
from those their panel was made of; readers take each region's last version.
Files of other regions are not touched. A region's version lies in one file, so
a refresh that breaks off leaves whole regions done, and the next does the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.panel import INDICATORS, indicator_panel
from panelcast.streaming.ingest_streams import appended_rows

PANEL_COLUMNS = ["region_code", "month", *INDICATORS]
# ``made_of`` sums up the indicator rows of a version; a region without a panel has one row without a month.
PANEL_VERSIONS = T.StructType([T.StructField("region_code", T.StringType()),
                               T.StructField("month", T.DateType()),
                               *[T.StructField(c, T.DoubleType()) for c in INDICATORS],
                               T.StructField("version", T.LongType()),
                               T.StructField("made_of", T.StringType())])


def _last_versions(spark: SparkSession, path: str) -> DataFrame:
    rows = appended_rows(spark, path, PANEL_VERSIONS)
    return rows.join(rows.groupBy("region_code").agg(F.max("version").alias("version")), ["region_code", "version"])


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    return _last_versions(spark, path).filter("month IS NOT NULL").select(*PANEL_COLUMNS)


def _summaries(indicators: DataFrame) -> DataFrame:
    """Row count and combined hash of each region's curated values."""
    rows = F.xxhash64("series_code", "indicator", "month", F.coalesce(F.col("value").cast("string"), F.lit("none")))
    return indicators.groupBy("region_code").agg(F.concat_ws(":", F.count(F.lit(1)), F.bit_xor(rows)).alias("made_of"))


def refresh_panel(spark: SparkSession, path: str, indicators: DataFrame) -> list[str]:
    """Bring the panel at ``path`` up to the curated ``indicators``, computing
    only regions whose values changed; a region without values leaves it.
    Returns the refreshed region codes. Run one refresh of a panel at a time."""
    before = _last_versions(spark, path).select("region_code", "version", F.col("made_of").alias("was")).distinct()
    both = _summaries(indicators).join(before, "region_code", "full")
    # One small row per changed region: bounded by the number of regions.
    changed = both.filter(~F.col("made_of").eqNullSafe(F.col("was"))).select(
        "region_code", (F.coalesce("version", F.lit(0)) + 1).cast("long").alias("version"), "made_of").collect()
    regions = sorted(r.region_code for r in changed)
    if regions:
        fresh = indicator_panel(indicators.filter(F.col("region_code").isin(regions)))
        made = spark.createDataFrame(changed, "region_code string, version long, made_of string")
        (made.join(fresh, "region_code", "left").select(*PANEL_VERSIONS.fieldNames())
         .repartition("region_code").write.mode("append").parquet(path, compression="zstd"))
    return regions
