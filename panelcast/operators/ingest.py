"""Curating landed rows: prices, indicators and ratio workbooks.

Landed tables hold every line of every download, newest month first, with
repeated downloads and exact copies. Curation keeps one row per key: the row
from the latest download, then the later date, then the smaller line number.

The winner per key is found with ``max(struct(order..., payload...))``, an
ordinary aggregate. Spark computes it partially on the map side before the
shuffle, so a symbol that owns a large share of the landed rows is reduced to
one candidate per key and partition before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import (
    PRICE_DATE_PATTERN,
    WORKBOOK_DATE_PATTERN,
    is_decimal_text,
    is_missing,
    leading_date,
    month_end,
    nan_to_null,
    parse_date_text,
    parse_decimal_text,
    price_file_symbol,
    ratio_file_metric,
    ratio_file_symbol,
)
from panelcast.plans.session import broadcast_if_small, spread_by_key

PRICE_MEASURES = ["open", "high", "low", "close", "adjusted_close", "volume", "dividend_amount"]
PRICE_COLUMNS = ["symbol", "month", "date", *PRICE_MEASURES, "loaded_at"]
INDICATOR_COLUMNS = ["series_code", "region_code", "indicator", "month", "value", "loaded_at"]
RATIO_COLUMNS = ["symbol", "metric", "date", "value", "loaded_at"]


def latest_per_key(df: DataFrame, keys: list[str], order: list, payload: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` is a list of columns compared left to right (negate a column to
    prefer smaller values). Implemented as a partial aggregate, so duplicates
    and hot keys are combined before the shuffle.
    """
    order_cols = [c.alias(f"__o{i}") if not isinstance(c, str) else F.col(c).alias(f"__o{i}")
                  for i, c in enumerate(order)]
    best = F.max(F.struct(*order_cols, *[F.col(p) for p in payload])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{p}").alias(p) for p in payload])


# ---------------------------------------------------------------------------
# Prices
# ---------------------------------------------------------------------------

def parse_price_rows(quote_rows: DataFrame) -> DataFrame:
    """Landed price rows with ``symbol``, parsed ``parsed_date``, ``month`` and
    a ``reason`` that is NULL for usable rows."""
    parsed = parse_date_text("date", PRICE_DATE_PATTERN)
    return (quote_rows
            .withColumn("symbol", price_file_symbol("source_file"))
            .withColumn("parsed_date", parsed)
            .withColumn("month", month_end(parsed))
            .withColumn("reason",
                        F.when(parsed.isNull(), F.lit("bad_date"))
                        .when(is_missing("close"), F.lit("missing_close"))))


def good_price_rows(quote_rows: DataFrame) -> DataFrame:
    """Usable landed price rows, NaN measures turned into NULL."""
    rows = parse_price_rows(quote_rows).filter(F.col("reason").isNull())
    return rows.select("source_file", "loaded_at", "line_no", "symbol", "month",
                       F.col("parsed_date").alias("date"),
                       *[nan_to_null(m).alias(m) for m in PRICE_MEASURES])


def reduce_price_candidates(rows: DataFrame) -> DataFrame:
    """Reduce usable price rows (``good_price_rows`` shape, or curated rows) to
    one per (symbol, month): latest download, later date, smaller line."""
    if "line_no" not in rows.columns:
        rows = rows.withColumn("line_no", F.lit(0))
    return latest_per_key(
        spread_by_key(rows, ["symbol", "month"]), ["symbol", "month"],
        [F.col("loaded_at"), F.col("date"), -F.col("line_no")],
        ["date", *PRICE_MEASURES, "loaded_at", "line_no"],
    )


def price_history(quote_rows: DataFrame) -> DataFrame:
    """Curated monthly prices: one row per (symbol, month)."""
    return reduce_price_candidates(good_price_rows(quote_rows)).select(*PRICE_COLUMNS)


def price_quarantine(quote_rows: DataFrame) -> DataFrame:
    """Landed price rows that cannot be used, once per landed line, with the reason."""
    bad = parse_price_rows(quote_rows).filter(F.col("reason").isNotNull())
    return (bad.select("source_file", "loaded_at", "line_no", "symbol",
                       F.col("date").alias("date_text"), "reason")
            .dropDuplicates(["source_file", "loaded_at", "line_no"]))


# ---------------------------------------------------------------------------
# Indicators
# ---------------------------------------------------------------------------

def indicator_lines(indicator_obs: DataFrame, indicator_series: DataFrame) -> DataFrame:
    """Landed indicator lines matched to their catalog series, with parsed
    ``parsed_date``, ``parsed_value`` and a per-line ``bad`` flag. The saved row
    index of layout C files is dropped. Lines of no series are ignored."""
    catalog = broadcast_if_small(indicator_series.select(
        F.col("file_name").alias("source_file"), "series_code", "region_code",
        "indicator", "frequency", "parse_mode"))
    lines = indicator_obs.drop("row_index").join(catalog, "source_file")
    parsed_date = parse_date_text("date")
    return (lines
            .withColumn("parsed_date", parsed_date)
            .withColumn("parsed_value", parse_decimal_text("value"))
            .withColumn("bad", parsed_date.isNull() | ~is_decimal_text("value")))


def accepted_indicator_rows(indicator_obs: DataFrame, indicator_series: DataFrame) -> DataFrame:
    """Parsed indicator rows of accepted downloads.

    A strict download with any bad line is rejected whole; lenient downloads
    lose rows with a bad date and keep bad values as NULL. Only the names of
    rejected downloads are gathered; the lines themselves are not regrouped.
    """
    lines = indicator_lines(indicator_obs, indicator_series)
    rejected = (lines.filter((F.col("parse_mode") == "strict") & F.col("bad"))
                .select(F.col("source_file").alias("__file"), F.col("loaded_at").alias("__at")).distinct())
    accepted = lines.join(rejected, (F.col("source_file") == F.col("__file"))
                          & F.col("loaded_at").eqNullSafe(F.col("__at")), "left_anti")
    return (accepted.filter(F.col("parsed_date").isNotNull())
            .select("source_file", "loaded_at", "line_no", "series_code", "region_code",
                    "indicator", "frequency",
                    F.col("parsed_date").alias("date"),
                    month_end("parsed_date").alias("month"),
                    F.col("parsed_value").alias("value")))


def reduce_indicator_candidates(rows: DataFrame) -> DataFrame:
    """One row per (series_code, month): latest accepted download, later date,
    smaller line number."""
    if "line_no" not in rows.columns:
        rows = rows.withColumn("line_no", F.lit(0))
    if "date" not in rows.columns:
        rows = rows.withColumn("date", F.col("month"))
    return latest_per_key(
        rows, ["series_code", "month"],
        [F.col("loaded_at"), F.col("date"), -F.col("line_no")],
        ["region_code", "indicator", "value", "loaded_at", "date", "line_no"],
    )


def indicator_history(indicator_obs: DataFrame, indicator_series: DataFrame) -> DataFrame:
    """Curated long indicator table: one value per (series_code, month)."""
    rows = accepted_indicator_rows(indicator_obs, indicator_series)
    return reduce_indicator_candidates(rows).select(*INDICATOR_COLUMNS)


def rejected_indicator_downloads(indicator_obs: DataFrame, indicator_series: DataFrame) -> DataFrame:
    """Strict downloads holding at least one unparseable date or value."""
    lines = indicator_lines(indicator_obs, indicator_series).filter(F.col("parse_mode") == "strict")
    per_download = (lines.groupBy("source_file", "loaded_at")
                    .agg(F.first("series_code").alias("series_code"),
                         F.count_distinct("line_no").alias("lines"),
                         F.count_distinct(F.when(F.col("bad"), F.col("line_no"))).alias("bad_lines")))
    return per_download.filter(F.col("bad_lines") > 0).select(
        "source_file", "loaded_at", "series_code", "lines", "bad_lines")


# ---------------------------------------------------------------------------
# Ratio workbooks
# ---------------------------------------------------------------------------

def parsed_ratio_rows(ratio_obs: DataFrame) -> DataFrame:
    """First-sheet workbook rows with symbol, metric and a good date and value."""
    return (ratio_obs.filter(F.col("sheet_index") == 0)
            .withColumn("symbol", ratio_file_symbol("source_file"))
            .withColumn("metric", ratio_file_metric("source_file"))
            .withColumn("parsed_date", parse_date_text("date", WORKBOOK_DATE_PATTERN))
            .filter(F.col("metric").isNotNull() & F.col("parsed_date").isNotNull()
                    & F.col("value").isNotNull())
            .select("symbol", "metric", F.col("parsed_date").alias("date"), "value",
                    "loaded_at", "row_no"))


def reduce_ratio_candidates(rows: DataFrame) -> DataFrame:
    if "row_no" not in rows.columns:
        rows = rows.withColumn("row_no", F.lit(0))
    return latest_per_key(rows, ["symbol", "metric", "date"],
                          [F.col("loaded_at"), -F.col("row_no")],
                          ["value", "loaded_at", "row_no"])


def ratio_history(ratio_obs: DataFrame) -> DataFrame:
    """Curated long ratio table: one value per (symbol, metric, date)."""
    return reduce_ratio_candidates(parsed_ratio_rows(ratio_obs)).select(*RATIO_COLUMNS)


# ---------------------------------------------------------------------------
# Download manifest
# ---------------------------------------------------------------------------

def landed_lines(quote_rows: DataFrame, indicator_obs: DataFrame, ratio_obs: DataFrame) -> DataFrame:
    """All landed rows of the three kinds in one shape:
    (kind, source_file, loaded_at, line_key, date_text)."""
    price = quote_rows.select(F.lit("price").alias("kind"), "source_file", "loaded_at",
                              F.col("line_no").cast("string").alias("line_key"),
                              F.col("date").alias("date_text"))
    indicator = indicator_obs.select(F.lit("indicator").alias("kind"), "source_file", "loaded_at",
                                     F.col("line_no").cast("string").alias("line_key"),
                                     F.col("date").alias("date_text"))
    ratio = ratio_obs.select(F.lit("ratio").alias("kind"), "source_file", "loaded_at",
                             F.concat_ws(":", F.col("sheet_index").cast("string"),
                                         F.col("row_no").cast("string")).alias("line_key"),
                             F.col("date").alias("date_text"))
    return price.unionByName(indicator).unionByName(ratio)


def file_manifest(quote_rows: DataFrame, indicator_obs: DataFrame, ratio_obs: DataFrame) -> DataFrame:
    """One row per landed download: lines, landed rows, copies and date range.

    Rows are hash-partitioned once by download; both aggregation levels (per
    line, then per download) run on that partitioning without a second
    shuffle. A download is one file, so partitions stay bounded.
    """
    download = ["kind", "source_file", "loaded_at"]
    rows = spread_by_key(landed_lines(quote_rows, indicator_obs, ratio_obs), download)
    per_line = (rows.groupBy(*download, "line_key")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.min(leading_date("date_text")).alias("line_date")))
    return (per_line.groupBy(*download)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("copies").alias("landed_rows"),
                 F.max("copies").alias("copies"),
                 F.min("line_date").alias("first_date"),
                 F.max("line_date").alias("last_date")))
