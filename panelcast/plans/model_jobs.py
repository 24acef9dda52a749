"""Model jobs: feature importance, additive and seasonal ARIMA forecasts,
stored models and forecast scoring.

Series are keyed by entity (and metric for ratios); every fit runs in a
Python task per series key, fed by a Spark shuffle on that key. Inputs and
future calendars are built with Spark before the fit, and the fitted
results come back as tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.models import additive, forest, sarimax
from panelcast.operators import metrics, profile, requests
from panelcast.operators.calendar import future_periods
from panelcast.operators.panel import INDICATORS, TARGET
from panelcast.operators.profile import transform_wide
from panelcast.plans import jobs
from panelcast.plans.session import materialize, scratch_path, write_table
from panelcast.sources.tables import Tables

# Regressors of the seasonal ARIMA price model.
PRICE_SARIMAX_REGRESSORS = ["gdp", "unemployment", "cpi_value", "retail"]
# Number of most important indicators used by the additive price model.
PRICE_ADDITIVE_FEATURES = 6
PRICE_SEASON, RATIO_SEASON = 12, 4
# One-step history predictions of seasonal ARIMA are reported from these dates.
PRICE_SARIMAX_START = "2020-03-31"
RATIO_SARIMAX_START = "2021-03-31"
DEFAULT_YEARS = 1


# -- model inputs ---------------------------------------------------------------

def model_tables(spark: SparkSession, base_dir: str) -> Tables:
    """The landed tables, with their modelling frame written once: for jobs that
    run in several steps, which would each derive it again."""
    t = Tables(spark, base_dir)
    jobs.built_frame(t, written=True)
    return t


def price_history(t: Tables) -> DataFrame:
    """Per symbol and month: transformed y (non-null) and carried-forward
    transformed indicators."""
    return t.derived("price_history", lambda: requests.price_model_history(
        jobs.built_frame(t)).filter(F.col("y").isNotNull()))


def with_future(history: DataFrame, keys: list[str], regressors: list[str], horizon: int,
                step_months: int) -> DataFrame:
    """History rows plus ``horizon`` future rows per key, the period after the
    last history date first, regressors held at the last history row."""
    last = (history.groupBy(*keys)
            .agg(F.max(F.struct("date", *regressors)).alias("__l"))
            .select(*keys, F.col("__l.date").alias("__last"),
                    *[F.col(f"__l.{c}").alias(c) for c in regressors]))
    fut = (last.select(*keys, *regressors,
                       F.explode(future_periods(F.col("__last"), F.lit(horizon), step_months)).alias("__p"))
           .select(*keys, F.col("__p.date").alias("date"), F.lit(True).alias("is_future"),
                   F.lit(None).cast("double").alias("y"), *regressors))
    hist = history.select(*keys, "date", F.lit(False).alias("is_future"), "y", *regressors)
    return hist.unionByName(fut)


def ratio_history(t: Tables) -> DataFrame:
    """Per symbol, ratio and quarter: transformed y beside the quarter's
    indicator means, written once."""
    return t.derived("ratio_history", lambda: materialize(jobs.built_ratio_frame(t).select(
        "symbol", "metric", "date", F.col("target").alias("y"), *INDICATORS), "ratio_history"))


# -- feature importance -------------------------------------------------------------

def price_importance(t: Tables) -> DataFrame:
    return t.derived("price_importance", lambda: forest.feature_importance(
        transform_wide(jobs.built_frame(t), ["symbol"]), ["symbol"], TARGET, INDICATORS))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-forest importance and rank of the eight indicators per entity."""
    return price_importance(Tables(spark, base_dir))


def ratio_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-forest importance of the quarterly indicators per entity and ratio."""
    frame = jobs.built_ratio_frame(Tables(spark, base_dir))
    return forest.feature_importance(frame, ["symbol", "metric"], "target", INDICATORS)


def stored_forecast(forecasts: DataFrame, model: str) -> DataFrame:
    """Write forecasts and, beside them, their in-sample scores; returns the
    forecasts as written."""
    root = scratch_path(forecasts.sparkSession, f"{model}_forecast")
    written = write_table(forecasts, os.path.join(root, "forecasts"))
    target = F.col("metric") if "metric" in written.columns else F.lit("price")
    scores = metrics.forecast_accuracy(written.withColumn("target", target).withColumn("model", F.lit(model)))
    write_table(scores, os.path.join(root, "scores"))
    return written


# -- additive models ------------------------------------------------------------------

def important_indicators(t: Tables, most_important: bool = True, n_features: int = PRICE_ADDITIVE_FEATURES) -> DataFrame:
    """(symbol, selected): each symbol's most or least important indicators."""
    rank = F.col("rank")
    keep = rank <= n_features if most_important else rank > len(INDICATORS) - n_features
    return price_importance(t).filter(keep).groupBy("symbol").agg(F.collect_list("feature").alias("selected"))


def price_additive(t: Tables, n_years: int = DEFAULT_YEARS, most_important: bool = True,
                   n_features: int = PRICE_ADDITIVE_FEATURES) -> DataFrame:
    """Additive price forecasts on each symbol's ``n_features`` most (or,
    with ``most_important=False``, least) important indicators."""
    top = important_indicators(t, most_important, n_features)
    rows = with_future(price_history(t), ["symbol"], INDICATORS, 12 * n_years, 1).join(top, "symbol")
    return additive.additive_forecast(rows, ["symbol"], INDICATORS, selected="selected")


def ratio_additive(t: Tables, n_years: int = DEFAULT_YEARS) -> DataFrame:
    rows = with_future(ratio_history(t), ["symbol", "metric"], INDICATORS, 4 * n_years, 3)
    return additive.additive_forecast(rows, ["symbol", "metric"], INDICATORS)


def price_forecast_additive(spark: SparkSession, base_dir: str, n_years: int = DEFAULT_YEARS) -> DataFrame:
    """Additive forecast of each entity's transformed monthly price on its six
    most important indicators."""
    return stored_forecast(price_additive(Tables(spark, base_dir), n_years), "additive")


def ratio_forecast_additive(spark: SparkSession, base_dir: str, n_years: int = DEFAULT_YEARS) -> DataFrame:
    """Additive forecast of each entity's transformed quarterly P/E and ROE."""
    return stored_forecast(ratio_additive(Tables(spark, base_dir), n_years), "additive")


def additive_model_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit one additive model per price series (on its six most important
    indicators) and per ratio series (on all eight), and store them as a table."""
    return additive_models(model_tables(spark, base_dir))


def additive_models(t: Tables) -> DataFrame:
    """The model table, written once; its models are those of the additive forecasts."""
    series = ["symbol", "target"]

    def build() -> DataFrame:
        price = additive.additive_coefficients(
            price_history(t).join(important_indicators(t), "symbol").withColumn("target", F.lit("price")),
            series, INDICATORS, selected="selected")
        ratio = additive.additive_coefficients(ratio_history(t).withColumnRenamed("metric", "target"), series, INDICATORS)
        return materialize(price.unionByName(ratio), "additive_models")

    return t.derived("additive_models", build)


def scenario_forecast(spark: SparkSession, base_dir: str, n_years: int = 3) -> DataFrame:
    """What the stored additive models predict if every indicator keeps its
    last value, and if one of them were a standard deviation higher."""
    t = model_tables(spark, base_dir)
    series = ["symbol", "target"]
    price = with_future(price_history(t).withColumn("target", F.lit("price")), series, INDICATORS, 12 * n_years, 1)
    ratio = with_future(ratio_history(t).withColumnRenamed("metric", "target"), series, INDICATORS, 4 * n_years, 3)
    ahead = price.unionByName(ratio).filter("is_future").drop("is_future", "y")
    step = F.row_number().over(Window.partitionBy(*series, "scenario").orderBy("date"))
    return additive.scenarios(additive_models(t), ahead, series).select(
        *series, "scenario", "date", step.alias("step"), "yhat", "effect")


# -- seasonal ARIMA --------------------------------------------------------------------

def price_models(t: Tables, grid=None) -> DataFrame:
    """The model table: every order's fit, written once, so that forecasts
    read the best order's parameters instead of fitting again."""
    series = price_history(t).withColumn("target", F.lit("price"))
    return t.derived(f"price_models{grid}", lambda: materialize(sarimax.order_search(
        series, ["symbol", "target"], PRICE_SARIMAX_REGRESSORS, PRICE_SEASON, grid), "price_sarimax_models"))


def ratio_models(t: Tables, grid=None) -> DataFrame:
    series = ratio_history(t).withColumnRenamed("metric", "target")
    return t.derived(f"ratio_models{grid}", lambda: materialize(sarimax.order_search(
        series, ["symbol", "target"], INDICATORS, RATIO_SEASON, grid), "ratio_sarimax_models"))


SEARCH_COLUMNS = ["symbol", "target", "candidate_id", "p", "d", "q", "sp", "sd", "sq", "s",
                  "aic", "status", "best"]


def sarimax_order_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """AIC and status of all 64 seasonal ARIMA orders per price and ratio series."""
    t = model_tables(spark, base_dir)
    return price_models(t).unionByName(ratio_models(t)).select(*SEARCH_COLUMNS)


def price_sarimax(t: Tables, n_years: int = DEFAULT_YEARS, grid=None) -> DataFrame:
    rows = with_future(price_history(t), ["symbol"], PRICE_SARIMAX_REGRESSORS, 12 * n_years, 1)
    return sarimax.sarimax_forecast(rows, price_models(t, grid).drop("target"), ["symbol"], PRICE_SARIMAX_REGRESSORS,
                                    PRICE_SARIMAX_START)


def ratio_sarimax(t: Tables, n_years: int = DEFAULT_YEARS, grid=None) -> DataFrame:
    rows = with_future(ratio_history(t), ["symbol", "metric"], INDICATORS, 4 * n_years, 3)
    models = ratio_models(t, grid).withColumnRenamed("target", "metric")
    return sarimax.sarimax_forecast(rows, models, ["symbol", "metric"], INDICATORS, RATIO_SARIMAX_START)


def price_forecast_sarimax(spark: SparkSession, base_dir: str, n_years: int = DEFAULT_YEARS) -> DataFrame:
    """Seasonal ARIMA price forecast with the best order per entity."""
    return stored_forecast(price_sarimax(model_tables(spark, base_dir), n_years), "sarimax")


def ratio_forecast_sarimax(spark: SparkSession, base_dir: str, n_years: int = DEFAULT_YEARS) -> DataFrame:
    """Seasonal ARIMA P/E and ROE forecast with the best order per entity and metric."""
    return stored_forecast(ratio_sarimax(Tables(spark, base_dir), n_years), "sarimax")


# -- prediction table and scoring ---------------------------------------------------------

PREDICTION_COLUMNS = ["symbol", "target", "model", "date", "is_future", "y", "yhat", "yhat_lower", "yhat_upper"]


def price_predictions(t: Tables, n_years: int = DEFAULT_YEARS, grid=None) -> DataFrame:
    """Price forecasts of both models in the shape of ``prediction_table``."""
    additive_rows = price_additive(t, n_years).withColumn("model", F.lit("additive"))
    rows = additive_rows.unionByName(price_sarimax(t, n_years, grid).withColumn("model", F.lit("sarimax")))
    return rows.withColumn("target", F.lit("price")).select(*PREDICTION_COLUMNS)


def ratio_predictions(t: Tables, n_years: int = DEFAULT_YEARS, grid=None) -> DataFrame:
    """Ratio forecasts of both models in the shape of ``prediction_table``."""
    additive_rows = ratio_additive(t, n_years).withColumn("model", F.lit("additive"))
    rows = additive_rows.unionByName(ratio_sarimax(t, n_years, grid).withColumn("model", F.lit("sarimax")))
    return rows.withColumnRenamed("metric", "target").select(*PREDICTION_COLUMNS)


def prediction_table(t: Tables, n_years: int = DEFAULT_YEARS) -> DataFrame:
    """All forecasts in one shape: symbol, target, model, date, is_future, y,
    yhat, yhat_lower, yhat_upper."""
    return price_predictions(t, n_years).unionByName(ratio_predictions(t, n_years))


def price_transforms(t: Tables) -> DataFrame:
    """(symbol, target, transform) of the price series."""
    return (profile.skew_decisions(jobs.built_frame(t), columns=[TARGET])
            .select("symbol", F.lit("price").alias("target"), "transform"))


def ratio_transforms(t: Tables) -> DataFrame:
    """(symbol, target, transform) of the ratio series."""
    return jobs.built_ratio_transform(t).select("symbol", F.col("metric").alias("target"), "transform").distinct()


def target_transforms(t: Tables) -> DataFrame:
    return price_transforms(t).unionByName(ratio_transforms(t))


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-sample MSE, RMSE, MAE and R-squared per entity, target and model."""
    return metrics.forecast_accuracy(prediction_table(model_tables(spark, base_dir)))


def forecast_interval_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of history values inside each forecast band versus its level."""
    return metrics.interval_coverage(prediction_table(model_tables(spark, base_dir)))


def forecast_original_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts returned to the original price or ratio scale."""
    t = model_tables(spark, base_dir)
    return metrics.original_scale(prediction_table(t), target_transforms(t))


# -- requests ---------------------------------------------------------------------------------

def validated(t: Tables) -> DataFrame:
    return requests.validate_requests(t.forecast_requests, t.entities)


def cross_entity_ratio_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Additive ratio forecasts of each request's chosen and compared entities."""
    t = Tables(spark, base_dir)
    return requests.cross_entity_ratio_forecast(validated(t), ratio_additive(t, n_years=3))
