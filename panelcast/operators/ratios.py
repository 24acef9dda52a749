"""Quarterly financial ratios (P/E, ROE, CET1): comparison, transform and
the quarterly feature frame they are modelled on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import is_quarter_end, quarter_end, two_decimals
from panelcast.functions.transforms import NONE, apply_transform, choose_transform
from panelcast.operators.calendar import quarterly_means
from panelcast.operators.panel import INDICATORS
from panelcast.operators.profile import transform_wide
from panelcast.plans.session import broadcast_if_small

# Ratio metrics that are modelled (CET1 is only compared).
MODELLED_METRICS = ["pe", "roe"]
# Metrics shown as percentages in labels.
PERCENT_METRICS = ["roe", "cet1"]
# Request targets and the ratio metric each one forecasts.
TARGET_METRIC = {"pe_ratio": "pe", "roe": "roe"}


def ratio_label(mean: F.Column, metric: str) -> F.Column:
    """Mean with exactly two decimals, with '%' for percentage metrics."""
    percent = F.when(F.col(metric).isin(PERCENT_METRICS), F.lit("%")).otherwise(F.lit(""))
    return F.concat(two_decimals(mean), percent)


def ratio_comparison(ratios: DataFrame) -> DataFrame:
    """Per (symbol, metric): number of reports, date range, mean and label."""
    stats = (ratios.groupBy("symbol", "metric")
             .agg(F.count(F.lit(1)).alias("n"), F.min("date").alias("first_date"),
                  F.max("date").alias("last_date"), F.avg("value").alias("mean")))
    return stats.withColumn("label", ratio_label(F.col("mean"), "metric"))


def ratio_skew_transform(ratios: DataFrame, entities: DataFrame) -> DataFrame:
    """P/E and ROE series transformed by their own skewness where the entity
    allows it (``transform_ratios`` true); gaps and out-of-domain values
    become 0."""
    enabled = broadcast_if_small(entities.select("symbol", F.col("transform_ratios").alias("__en")))
    series = (ratios.filter(F.col("metric").isin(MODELLED_METRICS))
              .join(enabled, "symbol", "left"))
    w = Window.partitionBy("symbol", "metric")
    skew = F.when(F.var_pop("value").over(w) > 0, F.skewness("value").over(w))
    out = (series.withColumn("skewness", skew)
           .withColumn("transform", F.when(F.coalesce(F.col("__en"), F.lit(False)),
                                           choose_transform("skewness")).otherwise(F.lit(NONE))))
    return out.select("symbol", "metric", "date", "skewness", "transform",
                      F.coalesce(apply_transform("value", "transform"), F.lit(0.0)).alias("value"))


def quarterly_feature_means(frame: DataFrame) -> DataFrame:
    """Transformed monthly indicators averaged per calendar quarter, labelled
    at quarter end; empty quarters inside a symbol's range are NULL rows."""
    wide = transform_wide(frame, ["symbol"])
    return quarterly_means(wide.select("symbol", "month", *INDICATORS), ["symbol"], INDICATORS)


def ratio_feature_frame(transformed_ratios: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Transformed P/E or ROE beside the same quarter's indicator means, on the
    exact quarter-end date; rows with any NULL drop."""
    target = transformed_ratios.select("symbol", "metric", "date", F.col("value").alias("target"))
    q = quarterly.withColumnRenamed("quarter_end", "date")
    return (target.join(q, ["symbol", "date"])
            .na.drop(subset=["target", *INDICATORS])
            .select("symbol", "metric", "date", "target", *INDICATORS))


def ratio_date_alignment_audit(ratios: DataFrame) -> DataFrame:
    """Reports whose date is not a calendar quarter end, per symbol and metric,
    with the largest distance in days to the next quarter end."""
    off = ~is_quarter_end("date")
    gap = F.when(off, F.datediff(quarter_end("date"), F.col("date")))
    return (ratios.groupBy("symbol", "metric")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(off, F.lit(1))).alias("off_quarter"),
                 F.max(gap).cast("int").alias("nearest_gap_days")))
