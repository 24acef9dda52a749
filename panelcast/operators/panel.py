"""Regional indicator panels and the per-entity modelling frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.calendar import interpolate_monthly
from panelcast.plans.session import broadcast_if_small

# The eight indicators of a regional panel, in panel column order.
INDICATORS = ["cpi_value", "unemployment", "retail", "interest", "gdp",
              "treasure_yield", "durables", "payroll"]
# The calendar of a panel is fixed by this indicator's months.
SPINE_INDICATOR = "cpi_value"
# The quarterly indicator interpolated to months inside a panel.
INTERPOLATED_INDICATOR = "gdp"
# Measure columns of the modelling frame: the target, then the indicators.
TARGET = "adjusted_close"
MEASURES = [TARGET, *INDICATORS]


def quarterly_to_monthly(indicators: DataFrame, indicator_series: DataFrame) -> DataFrame:
    """Monthly values for every quarterly series of the curated indicator table,
    interpolated by month position and rounded to 2 decimals."""
    quarterly = broadcast_if_small(
        indicator_series.filter(F.col("frequency") == "quarterly").select("series_code"))
    rows = indicators.join(quarterly, "series_code", "left_semi").select("series_code", "month", "value")
    return interpolate_monthly(rows, ["series_code"])


def indicator_panel(indicators: DataFrame) -> DataFrame:
    """Per region, one row per month of its CPI series with the eight
    indicators as columns; GDP interpolated to months.

    The curated long table is pivoted with one conditional aggregation, so
    all indicators land in a single shuffle on (region_code, month) instead
    of a chain of seven joins.
    """
    gdp = indicators.filter(F.col("indicator") == INTERPOLATED_INDICATOR)
    gdp_monthly = (interpolate_monthly(gdp.select("series_code", "region_code", "month", "value"),
                                       ["series_code", "region_code"])
                   .select("region_code", "month", F.lit("__gdp_monthly").alias("indicator"), "value"))
    others = indicators.filter(F.col("indicator") != INTERPOLATED_INDICATOR).select(
        "region_code", "month", "indicator", "value")
    long = others.unionByName(gdp_monthly)

    def pick(name: str):
        return F.first(F.when(F.col("indicator") == name, F.col("value")), ignorenulls=True)

    aggs = [F.max((F.col("indicator") == SPINE_INDICATOR).cast("int")).alias("__spine")]
    for ind in INDICATORS:
        source = "__gdp_monthly" if ind == INTERPOLATED_INDICATOR else ind
        aggs.append(pick(source).alias(ind))
    panel = long.groupBy("region_code", "month").agg(*aggs)
    return panel.filter(F.col("__spine") == 1).select("region_code", "month", *INDICATORS)


def modelling_frame(prices: DataFrame, panel: DataFrame, entities: DataFrame) -> DataFrame:
    """Each listed entity's month-end adjusted close beside its region's panel.

    Only complete months (the price date is the month's last day) count.
    Entities is a dimension table and is broadcast after a size check; the
    panel join is left to adaptive execution, which broadcasts it when the
    runtime size allows and shuffles otherwise.
    """
    listed = broadcast_if_small(entities.select("symbol", "region_code"))
    complete = prices.filter(F.col("date") == F.last_day("date")).select("symbol", "month", TARGET)
    return (complete.join(listed, "symbol")
            .join(panel, ["region_code", "month"])
            .select("symbol", "month", TARGET, *INDICATORS))


def modelling_frame_display(frame: DataFrame) -> DataFrame:
    """Rows of the modelling frame that have both GDP and durables."""
    return frame.na.drop(subset=["gdp", "durables"])


def event_overlay(frame: DataFrame, events: DataFrame) -> DataFrame:
    """Tag each frame row with every market event covering its month (both
    ends inclusive, open-ended events run on). Uncovered rows appear once with
    NULL event. The event table is small and fixed, so the range join runs as
    a broadcast nested-loop join without shuffling the frame."""
    ev = broadcast_if_small(events.select("event_id", "label", "start_date", "end_date"))
    cond = (F.col("start_date") <= F.col("month")) & (
        F.col("end_date").isNull() | (F.col("month") <= F.col("end_date")))
    return (frame.select("symbol", "month", TARGET).join(ev, cond, "left")
            .select("symbol", "month", TARGET, "event_id", "label"))
