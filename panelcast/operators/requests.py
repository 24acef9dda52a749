"""User forecast requests: validation, future calendars and model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import trimmed
from panelcast.operators.calendar import future_periods
from panelcast.operators.panel import INDICATORS, TARGET
from panelcast.operators.profile import transform_wide
from panelcast.operators.ratios import TARGET_METRIC, ratio_comparison
from panelcast.plans.session import broadcast_if_small

PRICE = "price"
TARGETS = [PRICE, *TARGET_METRIC]
MIN_YEARS, MAX_YEARS = 1, 3
VALIDATED_COLUMNS = ["request_id", "symbol", "target", "status", "step_months", "horizon",
                     "models", "compare_symbols"]


def validate_requests(requests: DataFrame, entities: DataFrame) -> DataFrame:
    """Normalise requests and give each a status.

    The comparison list is exploded, checked against the entity list with a
    broadcast lookup, and gathered back per request in the same grouping
    that finishes the row, so the request table is shuffled once.
    """
    known = broadcast_if_small(entities.select(F.upper(trimmed("symbol")).alias("__sym"))
                               .distinct().withColumn("__known", F.lit(True)))
    req = requests.withColumn("symbol", F.upper(trimmed("symbol")))
    req = (req.join(known.withColumnRenamed("__sym", "symbol"), "symbol", "left")
           .withColumn("__sym_known", F.coalesce(F.col("__known"), F.lit(False))).drop("__known"))
    exploded = req.select("*", F.explode_outer("compare_symbols").alias("__cmp_raw"))
    exploded = exploded.withColumn("__sym", F.upper(trimmed("__cmp_raw")))
    exploded = exploded.join(known, "__sym", "left")
    keep = F.when(F.col("__known") & (F.col("__sym") != F.col("symbol")), F.col("__sym"))
    grouped = exploded.groupBy("request_id").agg(
        F.first("symbol").alias("symbol"), F.first("target").alias("target"),
        F.first("n_years").alias("n_years"), F.first("models").alias("models"),
        F.first("__sym_known").alias("__sym_known"),
        F.array_sort(F.collect_set(keep)).alias("compare_symbols"))
    target_ok = F.col("target").isin(TARGETS)
    years_ok = F.col("n_years").isNotNull() & F.col("n_years").between(MIN_YEARS, MAX_YEARS)
    status = (F.when(~F.col("__sym_known"), F.lit("unknown_symbol"))
              .when(~target_ok, F.lit("bad_target"))
              .when(~years_ok, F.lit("bad_horizon"))
              .otherwise(F.lit("ok")))
    step = F.when(F.col("target") == PRICE, F.lit(1)).when(target_ok, F.lit(3))
    per_year = F.when(F.col("target") == PRICE, F.lit(12)).otherwise(F.lit(4))
    return (grouped.withColumn("status", status)
            .withColumn("step_months", step.cast("int"))
            .withColumn("horizon", F.when(F.col("status") == "ok", per_year * F.col("n_years")).cast("int"))
            .withColumn("models", F.array_sort(F.array_distinct("models")))
            .select(*VALIDATED_COLUMNS))


def price_ends(frame: DataFrame) -> DataFrame:
    """Latest month with an adjusted close per symbol, as (symbol, last, target)."""
    return (frame.filter(F.col(TARGET).isNotNull()).groupBy("symbol")
            .agg(F.max("month").alias("last")).withColumn("target", F.lit(PRICE)))


def history_ends(frame: DataFrame, ratio_frame: DataFrame) -> DataFrame:
    """Last history period per (symbol, target): ``price_ends`` for prices, the
    latest ratio feature date for ratios."""
    metric_to_target = F.create_map(*[x for t, m in TARGET_METRIC.items() for x in (F.lit(m), F.lit(t))])
    ratio = (ratio_frame.groupBy("symbol", "metric").agg(F.max("date").alias("last"))
             .select("symbol", metric_to_target[F.col("metric")].alias("target"), "last"))
    return price_ends(frame).unionByName(ratio)


def forecast_calendar(validated: DataFrame, ends: DataFrame) -> DataFrame:
    """(request_id, step, date) for every future period of each valid request."""
    ok = validated.filter(F.col("status") == "ok")
    joined = ok.join(ends, ["symbol", "target"])
    periods = future_periods(F.col("last"), F.col("horizon"), F.col("step_months"))
    return (joined.select("request_id", F.explode(periods).alias("p"))
            .select("request_id", F.col("p.step").alias("step"), F.col("p.date").alias("date")))


def price_model_history(frame: DataFrame) -> DataFrame:
    """Per symbol and month: y (transformed adjusted close, NULL kept) and the
    eight transformed indicators with NULLs carried forward (0 before the
    first value). The window is one symbol's months."""
    wide = transform_wide(frame, ["symbol"], fill=None)
    w = Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    cols = [F.coalesce(F.last(c, ignorenulls=True).over(w), F.lit(0.0)).alias(c) for c in INDICATORS]
    return wide.select("symbol", F.col("month").alias("date"), F.col(TARGET).alias("y"), *cols)


def forecast_input_frame(validated: DataFrame, history: DataFrame, calendar: DataFrame) -> DataFrame:
    """History plus future rows for each valid price request; future
    regressors hold the last history row's values."""
    ok = validated.filter((F.col("status") == "ok") & (F.col("target") == PRICE)).select("request_id", "symbol")
    hist = (ok.join(history, "symbol")
            .select("request_id", "symbol", "date", F.lit(False).alias("is_future"), "y", *INDICATORS))
    last = (history.groupBy("symbol")
            .agg(F.max(F.struct("date", *INDICATORS)).alias("__l"))
            .select("symbol", *[F.col(f"__l.{c}").alias(c) for c in INDICATORS]))
    fut = (ok.join(calendar, "request_id").join(last, "symbol")
           .select("request_id", "symbol", "date", F.lit(True).alias("is_future"),
                   F.lit(None).cast("double").alias("y"), *INDICATORS))
    return hist.unionByName(fut)


def request_entities(validated: DataFrame) -> DataFrame:
    """(request_id, symbol, role, metric) for the chosen and compared
    entities of each valid ratio request."""
    metric = F.create_map(*[x for t, m in TARGET_METRIC.items() for x in (F.lit(t), F.lit(m))])
    ok = validated.filter((F.col("status") == "ok") & F.col("target").isin(list(TARGET_METRIC)))
    ok = ok.withColumn("metric", metric[F.col("target")])
    chosen = ok.select("request_id", "symbol", F.lit("chosen").alias("role"), "metric",
                       "horizon", "compare_symbols")
    compared = ok.select("request_id", F.explode("compare_symbols").alias("symbol"),
                         F.lit("compared").alias("role"), "metric", "horizon", "compare_symbols")
    return chosen.unionByName(compared)


def request_ratio_comparison(validated: DataFrame, ratios: DataFrame) -> DataFrame:
    """Chosen and compared entities' ratio series per request, with each
    entity's mean and label."""
    ents = request_entities(validated).filter(F.size("compare_symbols") > 0)
    stats = ratio_comparison(ratios).select("symbol", "metric", "mean", "label")
    return (ents.join(ratios, ["symbol", "metric"]).join(stats, ["symbol", "metric"])
            .select("request_id", "symbol", "role", "date", "value", "mean", "label"))


def cross_entity_ratio_forecast(validated: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Stack the additive ratio forecasts of each request's chosen and
    compared entities; future rows up to the request's horizon."""
    ents = request_entities(validated)
    w = Window.partitionBy("symbol", "metric", "is_future").orderBy("date")
    fc = forecasts.withColumn("__step", F.when(F.col("is_future"), F.row_number().over(w)))
    joined = ents.join(fc, ["symbol", "metric"])
    keep = (~F.col("is_future")) | (F.col("__step") <= F.col("horizon"))
    return joined.filter(keep).select("request_id", "symbol", "role", "date", "is_future", "yhat")
