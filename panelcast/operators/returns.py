"""Returns, risk and event studies on curated monthly prices."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import month_index
from panelcast.plans.session import broadcast_if_small

# Quantiles reported for the return distribution of each sector.
RETURN_QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def period_returns(prices: DataFrame) -> DataFrame:
    """Return over the previous curated month of the same symbol (adjacent
    or not), with the gap in months."""
    w = Window.partitionBy("symbol").orderBy("month")
    prev = F.lag("adjusted_close").over(w)
    prev_month = F.lag("month").over(w)
    ret = F.when(prev != 0, F.col("adjusted_close") / prev - 1)
    return prices.select(
        "symbol", "month", "adjusted_close", ret.alias("ret"),
        (month_index("month") - month_index(prev_month)).cast("int").alias("gap_months"))


def return_risk_summary(returns: DataFrame) -> DataFrame:
    """Annualised mean return, annualised population volatility and their
    ratio per symbol."""
    vol = F.stddev_pop("ret") * math.sqrt(12.0)
    stats = returns.groupBy("symbol").agg(
        F.count("ret").alias("n"), (F.avg("ret") * 12.0).alias("annual_return"),
        vol.alias("annual_volatility"))
    return stats.withColumn(
        "risk_adjusted",
        F.when(F.col("annual_volatility") != 0, F.col("annual_return") / F.col("annual_volatility")))


def _covering(df: DataFrame, events: DataFrame) -> DataFrame:
    ev = broadcast_if_small(events.select("event_id", "label", "start_date", "end_date"))
    cond = (F.col("start_date") <= F.col("month")) & (
        F.col("end_date").isNull() | (F.col("month") <= F.col("end_date")))
    return df.join(ev, cond)


def event_window_returns(returns: DataFrame, events: DataFrame) -> DataFrame:
    """Per (symbol, event): covered months, non-null returns, their mean and
    the compounded return. The compounded product is taken over the
    covered months of one symbol, a list bounded by the event's length."""
    covered = _covering(returns, events)
    grouped = covered.groupBy("symbol", "event_id", "label").agg(
        F.count(F.lit(1)).alias("months"), F.count("ret").alias("n"),
        F.avg("ret").alias("mean_return"),
        F.collect_list("ret").alias("__rets"))
    product = F.aggregate("__rets", F.lit(1.0), lambda acc, r: acc * (r + 1.0)) - 1.0
    return grouped.select("symbol", "event_id", "label", "months", "n", "mean_return",
                          F.when(F.col("n") > 0, product).alias("cumulative_return"))


def with_sector(df: DataFrame, entities: DataFrame) -> DataFrame:
    sectors = broadcast_if_small(entities.select("symbol", F.col("sector").alias("__sector")))
    return (df.join(sectors, "symbol", "left")
            .withColumn("sector", F.coalesce(F.col("__sector"), F.lit("unknown"))).drop("__sector"))


def event_impact_by_sector(window_returns: DataFrame, entities: DataFrame) -> DataFrame:
    """Per (sector, event): entities touched and their mean returns."""
    rows = with_sector(window_returns.filter(F.col("n") > 0), entities)
    return rows.groupBy("sector", "event_id", "label").agg(
        F.count_distinct("symbol").alias("n_symbols"),
        F.avg("mean_return").alias("avg_mean_return"),
        F.min("mean_return").alias("min_mean_return"),
        F.max("mean_return").alias("max_mean_return"))


def approx_return_quantiles(returns: DataFrame, entities: DataFrame,
                            quantiles: list[float] | None = None,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate return quantiles per sector from a mergeable sketch: each
    task summarises its rows and only the summaries are shuffled, so one large
    sector costs no more than a small one."""
    qs = quantiles or RETURN_QUANTILES
    rows = with_sector(returns.filter(F.col("ret").isNotNull()), entities)
    stats = rows.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ret", qs, accuracy).alias("__vals"))
    return stats.select(
        "sector", F.posexplode("__vals").alias("__i", "value"), "n"
    ).select("sector", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("__i") + 1).alias("q"),
             "n", "value")
