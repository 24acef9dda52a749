"""Incremental and streaming curation of landed rows.

Batch merges (``merge_*_batch``) reduce a batch of landed rows to one row per
key and append them to Parquet tables; readers reduce what all batches left by
the same rule. The rules (latest row per key, distinct rows) give one result for
any order of batches and for batches appended twice, so the tables always equal
one full rebuild. The streaming jobs call the same merges from ``foreachBatch``
with a checkpointed file source: Spark replays an unfinished micro-batch, and
the replay changes nothing. ``compact`` writes reduced tables to a new folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators import ingest
from panelcast.operators.requests import VALIDATED_COLUMNS, validate_requests
from panelcast.plans.session import write_table

PRICE_ROWS = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("date", T.DateType()),
    *[T.StructField(m, T.DoubleType()) for m in ingest.PRICE_MEASURES],
    T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("line_no", T.IntegerType()),
])
QUARANTINE_ROWS = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("symbol", T.StringType()),
    T.StructField("date_text", T.StringType()), T.StructField("reason", T.StringType()),
])
INDICATOR_CANDIDATES = T.StructType([
    T.StructField("series_code", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("region_code", T.StringType()), T.StructField("indicator", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("date", T.DateType()),
    T.StructField("line_no", T.IntegerType()),
])
STRICT_LINES = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("series_code", T.StringType()),
    T.StructField("bad", T.BooleanType()),
])
RATIO_ROWS = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("value", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("row_no", T.IntegerType()),
])
REQUEST_ROWS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("target", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("step_months", T.IntegerType()), T.StructField("horizon", T.IntegerType()),
    T.StructField("models", T.ArrayType(T.StringType())),
    T.StructField("compare_symbols", T.ArrayType(T.StringType())),
])
LATEST_PRICE_ROWS = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("date", T.DateType()), T.StructField("close", T.DoubleType()),
    T.StructField("adjusted_close", T.DoubleType()), T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
])
# Most landed files that one micro-batch reads.
FILES_PER_BATCH = 1000
ACTIVITY_LINES = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("line_key", T.StringType()),
    T.StructField("copies", T.LongType()), T.StructField("batch", T.StringType()),
])


def _distinct(*keys):
    return lambda df: df.dropDuplicates(list(keys) or None)


def _latest_indicator_lines(rows: DataFrame) -> DataFrame:
    return ingest.latest_per_key(rows, ["series_code", "month", "source_file", "loaded_at"],
                                 [F.col("date"), -F.col("line_no")], ["region_code", "indicator", "value", "date", "line_no"])


def _latest_months(rows: DataFrame) -> DataFrame:
    """Each symbol's row of its greatest month. The order (month, download time,
    date, line) is the curated order with the month first, so a late download
    of an older file never displaces a newer row."""
    payload = ["date", "close", "adjusted_close", "loaded_at", "line_no"]
    latest = ingest.latest_per_key(rows.withColumn("month_", F.col("month")), ["symbol"],
                                   [F.col("month"), F.col("loaded_at"), F.col("date"), -F.col("line_no")], ["month_", *payload])
    return latest.withColumnRenamed("month_", "month")


# Every kept table: its columns, and the rule that reduces rows of any batches.
TABLES: dict[str, tuple[T.StructType, Callable[[DataFrame], DataFrame]]] = {
    "prices": (PRICE_ROWS, ingest.reduce_price_candidates),
    "price_quarantine": (QUARANTINE_ROWS, _distinct("source_file", "loaded_at", "line_no")),
    "indicator_candidates": (INDICATOR_CANDIDATES, _latest_indicator_lines),
    "indicator_strict_lines": (STRICT_LINES, _distinct()),
    "ratios": (RATIO_ROWS, ingest.reduce_ratio_candidates),
    "requests": (REQUEST_ROWS, _distinct("request_id")),
    "latest_prices": (LATEST_PRICE_ROWS, _latest_months),
}


def appended_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows appended to ``path`` so far; none before the first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_batch(root: str, name: str, rows: DataFrame) -> None:
    """Append a batch's rows, reduced by the rule of the table ``name``."""
    schema, reduce = TABLES[name]
    reduce(rows).select(*schema.fieldNames()).write.mode("append").parquet(os.path.join(root, name), compression="zstd")


def current_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows that the table ``name`` keeps of all batches."""
    schema, reduce = TABLES[name]
    return reduce(appended_rows(spark, os.path.join(root, name), schema)).select(*schema.fieldNames())


def compact(spark: SparkSession, root: str, target: str, names: list[str]) -> None:
    """Write the named tables, reduced, below the new folder ``target``. Merges
    and streams go on there (a stream with the checkpoint it had); run it
    between batches, once reading many batches takes long."""
    for name in names:
        write_table(current_rows(spark, root, name), os.path.join(target, name))


# -- prices ----------------------------------------------------------------------

def merge_price_batch(spark: SparkSession, root: str, quote_rows: DataFrame) -> None:
    """Merge landed price rows into the curated price table and quarantine.
    A newer download replaces an older one, never the reverse."""
    append_batch(root, "prices", ingest.good_price_rows(quote_rows))
    append_batch(root, "price_quarantine", ingest.price_quarantine(quote_rows))


def curated_price_table(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(spark, root, "prices").select(*ingest.PRICE_COLUMNS)


def price_quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(spark, root, "price_quarantine")


# -- indicators --------------------------------------------------------------------------

def merge_indicator_lines(spark: SparkSession, root: str, indicator_obs: DataFrame,
                          indicator_series: DataFrame) -> None:
    """Merge landed indicator lines.

    Lines of one download may arrive in different batches, so rows are kept as
    candidates of their download, and strict downloads' lines are noted beside
    them: the curated view leaves out a strict download as soon as one of its
    bad lines has arrived. Those notes go first, so that a stop between the two
    never shows rows of a download already known to be bad.
    """
    parsed = ingest.indicator_lines(indicator_obs, indicator_series)
    append_batch(root, "indicator_strict_lines", parsed.filter("parse_mode = 'strict'").select(*STRICT_LINES.fieldNames()))
    append_batch(root, "indicator_candidates", parsed.filter("parsed_date IS NOT NULL").select(
        "series_code", ingest.month_end("parsed_date").alias("month"), "source_file", "loaded_at", "region_code",
        "indicator", F.col("parsed_value").alias("value"), F.col("parsed_date").alias("date"), "line_no"))


def curated_indicator_table(spark: SparkSession, root: str) -> DataFrame:
    """Current curated indicators: candidates of accepted downloads, the
    latest download per (series_code, month), then later date, smaller line."""
    lines = appended_rows(spark, os.path.join(root, "indicator_strict_lines"), STRICT_LINES)
    rejected = lines.filter("bad").select(F.col("source_file").alias("file"), F.col("loaded_at").alias("at")).distinct()
    candidates = appended_rows(spark, os.path.join(root, "indicator_candidates"), INDICATOR_CANDIDATES)
    accepted = candidates.join(rejected, (F.col("source_file") == F.col("file")) & F.col("loaded_at").eqNullSafe(F.col("at")), "left_anti")
    return ingest.reduce_indicator_candidates(accepted).select(*ingest.INDICATOR_COLUMNS)


def rejected_indicator_table(spark: SparkSession, root: str) -> DataFrame:
    """Strict downloads with a bad line, and how many of their lines are bad."""
    lines = appended_rows(spark, os.path.join(root, "indicator_strict_lines"), STRICT_LINES)
    return (lines.groupBy("source_file", "loaded_at")
            .agg(F.first("series_code").alias("series_code"), F.count_distinct("line_no").alias("lines"),
                 F.count_distinct(F.when(F.col("bad"), F.col("line_no"))).alias("bad_lines"))
            .filter("bad_lines > 0"))


# -- ratios ------------------------------------------------------------------------------

def merge_ratio_batch(spark: SparkSession, root: str, ratio_obs: DataFrame) -> None:
    append_batch(root, "ratios", ingest.parsed_ratio_rows(ratio_obs))


def curated_ratio_table(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(spark, root, "ratios").select(*ingest.RATIO_COLUMNS)


# -- requests ----------------------------------------------------------------------------

def merge_request_batch(spark: SparkSession, root: str, requests: DataFrame, entities: DataFrame) -> None:
    append_batch(root, "requests", validate_requests(requests, entities))


def validated_request_table(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(spark, root, "requests").select(*VALIDATED_COLUMNS)


# -- latest price per symbol ---------------------------------------------------------------

def merge_latest_price_batch(spark: SparkSession, root: str, quote_rows: DataFrame) -> None:
    append_batch(root, "latest_prices", ingest.good_price_rows(quote_rows))


def latest_price_table(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(spark, root, "latest_prices").drop("line_no")


# -- download activity ----------------------------------------------------------------------

def merge_activity_batch(spark: SparkSession, root: str, lines: DataFrame, batch: str) -> None:
    """Write one batch's line counts as its own partition. Rewriting the
    same batch replaces its partition, so a replayed batch counts once."""
    counts = (lines.groupBy("kind", "source_file", "loaded_at", "line_key")
              .agg(F.count(F.lit(1)).alias("copies")).withColumn("batch", F.lit(batch)))
    (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(os.path.join(root, "activity_lines")))


def download_activity_table(spark: SparkSession, root: str) -> DataFrame:
    lines = spark.read.schema(ACTIVITY_LINES).parquet(os.path.join(root, "activity_lines"))
    per_line = lines.groupBy("kind", "source_file", "loaded_at", "line_key").agg(
        F.sum("copies").alias("copies"))
    return (per_line.groupBy(F.to_date("loaded_at").alias("day"), "kind")
            .agg(F.count_distinct("source_file", "loaded_at").alias("downloads"),
                 F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")))


def activity_lines(kind: str, rows: DataFrame) -> DataFrame:
    """Landed rows of one kind in the shape the activity counts use."""
    if kind == "ratio":
        key = F.concat_ws(":", F.col("sheet_index").cast("string"), F.col("row_no").cast("string"))
    else:
        key = F.col("line_no").cast("string")
    return rows.select(F.lit(kind).alias("kind"), "source_file", "loaded_at", key.alias("line_key"))


# -- stream runner --------------------------------------------------------------------------------

def stream_source(spark: SparkSession, base_dir: str, name: str, schema: T.StructType,
                  max_files: int = FILES_PER_BATCH) -> DataFrame:
    """A file stream over a landed table folder (or a single landed file). A
    backlog is read in batches of ``max_files`` files."""
    path = os.path.join(base_dir, f"{name}.parquet")
    if not os.path.isdir(path):
        # A single file: a one-file glob keeps the stream's base path a folder.
        path = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


def run_stream(source: DataFrame, handle, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    """Start ``handle(batch_df, batch_id)`` over ``source`` with a checkpoint.
    With ``available_now`` the query processes what has landed and stops."""
    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()
