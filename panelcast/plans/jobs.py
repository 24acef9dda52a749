"""End-to-end jobs over a folder of landed tables.

Each job takes a ``SparkSession`` and the folder holding the landed tables
(``<folder>/<table>.parquet``) and returns a ``DataFrame``; nothing is collected
to the driver. Ingest, panel, frame and validation jobs write their tables below
the shared state folder and return what they wrote. Jobs compose the operators in ``panelcast.operators``
and derive every intermediate table from the landed rows, so the work grows
with the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import as_of, audits, correlation, ingest, panel, profile, ratios, requests, returns
from panelcast.plans.session import materialize, scratch_path, write_table
from panelcast.sources.tables import Tables


# -- curated tables -----------------------------------------------------------

def curated_prices(t: Tables) -> DataFrame:
    return t.derived("curated_prices", lambda: ingest.price_history(t.quote_rows))


def curated_indicators(t: Tables) -> DataFrame:
    return t.derived("curated_indicators",
                     lambda: ingest.indicator_history(t.indicator_obs, t.indicator_series))


def curated_ratios(t: Tables) -> DataFrame:
    return t.derived("curated_ratios", lambda: ingest.ratio_history(t.ratio_obs))


def built_panel(t: Tables) -> DataFrame:
    return t.derived("panel", lambda: panel.indicator_panel(curated_indicators(t)))


def built_frame(t: Tables, written: bool = False) -> DataFrame:
    """The modelling frame. ``written`` stores it if nothing has read it yet."""
    def build() -> DataFrame:
        frame = panel.modelling_frame(curated_prices(t), built_panel(t), t.entities)
        return materialize(frame, "modelling_frame") if written else frame

    return t.derived("frame", build)


def built_ratio_transform(t: Tables) -> DataFrame:
    return t.derived("ratio_transform", lambda: ratios.ratio_skew_transform(curated_ratios(t), t.entities))


def built_ratio_frame(t: Tables) -> DataFrame:
    return t.derived("ratio_frame", lambda: ratios.ratio_feature_frame(
        built_ratio_transform(t), ratios.quarterly_feature_means(built_frame(t))))


def built_returns(t: Tables) -> DataFrame:
    return t.derived("returns", lambda: returns.period_returns(curated_prices(t)))


# -- ingest ---------------------------------------------------------------------

def price_history_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the unusable landed rows and the curated monthly prices (one row per
    symbol and month, latest download first); returns the prices.
    """
    t = Tables(spark, base_dir)
    root = scratch_path(spark, "price_ingest")
    write_table(ingest.price_quarantine(t.quote_rows), os.path.join(root, "price_quarantine"))
    return write_table(curated_prices(t), os.path.join(root, "price_history"))


def price_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable landed price rows with the reason."""
    return ingest.price_quarantine(Tables(spark, base_dir).quote_rows)


def indicator_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the rejected strict downloads and the curated long indicator table;
    returns the latter.
    """
    t = Tables(spark, base_dir)
    return write_indicator_tables(t.indicator_obs, t.indicator_series)


def write_indicator_tables(indicator_obs: DataFrame, indicator_series: DataFrame) -> DataFrame:
    """Write the rejected strict downloads and the curated indicators of landed
    lines, wherever they were read from; returns the latter."""
    root = scratch_path(indicator_obs.sparkSession, "indicator_ingest")
    write_table(ingest.rejected_indicator_downloads(indicator_obs, indicator_series), os.path.join(root, "rejected_files"))
    return write_table(ingest.indicator_history(indicator_obs, indicator_series), os.path.join(root, "indicator_history"))


def indicator_rejected_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict indicator downloads rejected for an unparseable cell."""
    t = Tables(spark, base_dir)
    return ingest.rejected_indicator_downloads(t.indicator_obs, t.indicator_series)


def ratio_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated long ratio table from the first sheet of each workbook."""
    return materialize(curated_ratios(Tables(spark, base_dir)), "ratio_history")


def file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One audit row per landed download of any kind."""
    t = Tables(spark, base_dir)
    return ingest.file_manifest(t.quote_rows, t.indicator_obs, t.ratio_obs)


# -- panel and frame --------------------------------------------------------------

def indicator_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly regional indicator panel on the CPI calendar."""
    return materialize(built_panel(Tables(spark, base_dir)), "indicator_panel")


def quarterly_to_monthly_interpolation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every quarterly indicator series interpolated to months."""
    t = Tables(spark, base_dir)
    return panel.quarterly_to_monthly(curated_indicators(t), t.indicator_series)


def modelling_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-end adjusted close beside the entity's regional panel."""
    return materialize(built_frame(Tables(spark, base_dir)), "modelling_frame")


def modelling_frame_display(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modelling frame rows that have both GDP and durables."""
    return panel.modelling_frame_display(built_frame(Tables(spark, base_dir)))


def event_overlay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modelling frame rows tagged with the market events covering them."""
    t = Tables(spark, base_dir)
    return panel.event_overlay(built_frame(t), t.market_events)


# -- profile --------------------------------------------------------------------

def skew_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skewness and chosen transform per entity and measure column."""
    return profile.skew_decisions(built_frame(Tables(spark, base_dir)))


def skew_transformed_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transformed and zero-filled modelling frame in long form."""
    return profile.skew_transformed_long(built_frame(Tables(spark, base_dir)))


def value_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-bin histograms per entity and measure, before and after transform."""
    return profile.value_histograms(built_frame(Tables(spark, base_dir)))


def kernel_density_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian density curves per entity and measure, before and after transform."""
    return profile.kernel_density_curves(built_frame(Tables(spark, base_dir)))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations between transformed measures per entity."""
    return profile.correlation_matrix(built_frame(Tables(spark, base_dir)))


def transform_mix_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each measure needs each transform across entities."""
    return profile.transform_mix_summary(profile.skew_decisions(built_frame(Tables(spark, base_dir))))


# -- ratios -----------------------------------------------------------------------

def ratio_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports, date range, mean and label per entity and ratio metric."""
    return ratios.ratio_comparison(curated_ratios(Tables(spark, base_dir)))


def ratio_skew_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """P/E and ROE transformed by their skewness where the entity allows it."""
    return built_ratio_transform(Tables(spark, base_dir))


def quarterly_feature_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transformed indicators averaged per calendar quarter per entity."""
    return ratios.quarterly_feature_means(built_frame(Tables(spark, base_dir)))


def ratio_feature_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transformed ratio target beside its quarter's indicator means."""
    return built_ratio_frame(Tables(spark, base_dir))


def ratio_date_alignment_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratio reports dated off the calendar quarter end."""
    return ratios.ratio_date_alignment_audit(curated_ratios(Tables(spark, base_dir)))


# -- returns and events -------------------------------------------------------------

def period_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Period-over-period return of adjusted close per entity."""
    return built_returns(Tables(spark, base_dir))


def return_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annualised return, volatility and their ratio per entity."""
    return returns.return_risk_summary(built_returns(Tables(spark, base_dir)))


def event_window_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Covered months, mean and compounded return per entity and event."""
    t = Tables(spark, base_dir)
    return returns.event_window_returns(built_returns(t), t.market_events)


def event_impact_by_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities touched and their mean returns per sector and event."""
    t = Tables(spark, base_dir)
    return returns.event_impact_by_sector(
        returns.event_window_returns(built_returns(t), t.market_events), t.entities)


def peer_return_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return correlation of every pair of entities in one region."""
    t = Tables(spark, base_dir)
    return correlation.peer_return_correlation(built_returns(t), t.entities)


def regional_indicator_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of indicator pairs within each regional panel."""
    return correlation.regional_indicator_correlation(built_panel(Tables(spark, base_dir)))


def approx_return_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate monthly return quantiles per sector."""
    t = Tables(spark, base_dir)
    return returns.approx_return_quantiles(built_returns(t), t.entities)


# -- audits -------------------------------------------------------------------------

def price_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Downloads, unusable and contradictory landed price rows per entity."""
    return audits.price_validation_report(Tables(spark, base_dir).quote_rows)


def adjusted_close_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebasing of adjusted close between downloads per entity and month."""
    return audits.adjusted_close_revisions(Tables(spark, base_dir).quote_rows)


def indicator_revision_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator months revised between accepted downloads."""
    t = Tables(spark, base_dir)
    return audits.indicator_revision_audit(t.indicator_obs, t.indicator_series)


def indicator_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Span, NULL values and missing periods per indicator series."""
    t = Tables(spark, base_dir)
    return audits.indicator_coverage(curated_indicators(t), t.indicator_series)


def latest_indicator_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest non-null value per indicator series."""
    return audits.latest_indicator_values(curated_indicators(Tables(spark, base_dir)))


def entity_reference_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols seen anywhere, with the counterparts they lack."""
    t = Tables(spark, base_dir)
    return audits.entity_reference_check(t.quote_rows, t.ratio_obs, t.forecast_requests,
                                         t.entities, t.indicator_series)


def approx_distinct_symbols_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct symbols and exact landed rows per load day."""
    return audits.approx_distinct_symbols_by_day(Tables(spark, base_dir).quote_rows)


def approx_indicator_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-region median per indicator and month."""
    return audits.approx_indicator_medians(curated_indicators(Tables(spark, base_dir)))


# -- requests ---------------------------------------------------------------------------

def validated_requests(t: Tables) -> DataFrame:
    return requests.validate_requests(t.forecast_requests, t.entities)


def built_calendar(t: Tables) -> DataFrame:
    ends = requests.history_ends(built_frame(t), built_ratio_frame(t))
    return requests.forecast_calendar(validated_requests(t), ends)


def forecast_request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated and normalised forecast requests with status and horizon."""
    return materialize(validated_requests(Tables(spark, base_dir)), "validated_requests")


def forecast_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Future period ends each valid request must predict."""
    return built_calendar(Tables(spark, base_dir))


def forecast_input_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transformed history plus held-regressor future rows per price request."""
    t = Tables(spark, base_dir)
    history = requests.price_model_history(built_frame(t))
    calendar = requests.forecast_calendar(validated_requests(t), requests.price_ends(built_frame(t)))
    return requests.forecast_input_frame(validated_requests(t), history, calendar)


def request_ratio_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chosen and compared entities' ratio series per ratio request."""
    t = Tables(spark, base_dir)
    return requests.request_ratio_comparison(validated_requests(t), curated_ratios(t))


def request_time_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """The modelling frame each valid request would have seen when it was made,
    so that its forecast can be reproduced in spite of later downloads."""
    t = Tables(spark, base_dir)
    asked = validated_requests(t).filter("status = 'ok'").select("request_id", "symbol").join(
        t.forecast_requests.select("request_id", "requested_at"), "request_id")
    return as_of.frames_as_of(asked, ingest.good_price_rows(t.quote_rows),
                              ingest.accepted_indicator_rows(t.indicator_obs, t.indicator_series), t.entities)
