"""The modelling frame as it stood at an earlier moment.

Downloads replace one another, so a table curated today says nothing about
what a forecast made last month could know. Here every curated row keeps the
time it was loaded, and a snapshot takes for each key the row that was valid
then. Snapshots are only built for moments that differ: all moments between
two downloads share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.ingest import latest_per_key
from panelcast.operators.panel import INDICATORS, TARGET, indicator_panel, modelling_frame


def last_load(loads: Column, at: Column) -> Column:
    """The latest of an array of load times that is not after ``at``."""
    return F.array_max(F.filter(loads, lambda t: t <= at))


def load_times(rows: DataFrame, key: str) -> DataFrame:
    """(key, loads): the distinct load times of each key."""
    return rows.groupBy(key).agg(F.collect_set("loaded_at").alias("loads"))


def valid_rows(versions: DataFrame, asked: DataFrame, group: str, keys: list[str]) -> DataFrame:
    """For each moment asked, the version of every key that was valid then.

    ``versions`` has ``group`` and ``keys`` columns, ``loaded_at`` and any
    others, one row per key and load; ``asked`` has ``group`` and ``at``. Moments
    and versions of a key are put in one order of time and each moment takes
    the last version before it, so no version is compared with every moment.
    Returns the columns of ``versions`` and ``at``.
    """
    columns = [c for c in versions.columns if c not in keys]
    known = versions.select(*keys, F.col("loaded_at").alias("at"), F.lit(False).alias("asked"), F.struct(*columns).alias("version"))
    wanted = (versions.select(*{group, *keys}).distinct().join(asked, group)
              .select(*keys, "at", F.lit(True).alias("asked"), F.lit(None).cast(known.schema["version"].dataType).alias("version")))
    before = Window.partitionBy(*keys).orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, 0)
    found = known.unionByName(wanted).withColumn("version", F.last("version", ignorenulls=True).over(before))
    return found.filter(F.col("asked") & F.col("version").isNotNull()).select(*keys, "version.*", "at")


def frames_as_of(requests: DataFrame, price_rows: DataFrame, indicator_rows: DataFrame, entities: DataFrame) -> DataFrame:
    """(request_id, symbol, month, adjusted_close, indicators) per request, as
    the modelling frame stood at its ``requested_at``.

    ``requests`` has request_id, symbol and requested_at; ``price_rows`` and
    ``indicator_rows`` are all usable landed rows, not only the latest. A
    request made before any usable download of its symbol or region has no rows.
    """
    prices = latest_per_key(price_rows, ["symbol", "month", "loaded_at"], [F.col("date"), -F.col("line_no")], ["date", TARGET])
    indicators = latest_per_key(indicator_rows, ["series_code", "month", "loaded_at"], [F.col("date"), -F.col("line_no")],
                                ["region_code", "indicator", "value"])
    known = (requests.join(entities.select("symbol", "region_code"), "symbol")
             .join(load_times(price_rows, "symbol"), "symbol").withColumn("price_at", last_load(F.col("loads"), F.col("requested_at"))).drop("loads")
             .join(load_times(indicator_rows, "region_code"), "region_code")
             .withColumn("panel_at", last_load(F.col("loads"), F.col("requested_at")))
             .filter("price_at IS NOT NULL AND panel_at IS NOT NULL").select("request_id", "symbol", "region_code", "price_at", "panel_at"))
    price_moments = known.select("symbol", F.col("price_at").alias("at")).distinct()
    panel_moments = known.select("region_code", F.col("panel_at").alias("at")).distinct()
    # A region at one moment is a region of its own to the panel.
    snapshot = F.struct("region_code", "at").alias("region_code")
    panels = indicator_panel(valid_rows(indicators, panel_moments, "region_code", ["series_code", "month"])
                             .select(F.struct("series_code", "at").alias("series_code"), snapshot, "indicator", "month", "value"))
    # So is a symbol at one moment, together with the moment of its panel.
    pairs = known.select("symbol", "region_code", "price_at", "panel_at").distinct()
    listed = pairs.select(F.struct("symbol", "price_at", "panel_at").alias("symbol"), F.struct("region_code", F.col("panel_at").alias("at")).alias("region_code"))
    then = (valid_rows(prices, price_moments, "symbol", ["symbol", "month"])
            .withColumnRenamed("at", "price_at").join(pairs, ["symbol", "price_at"])
            .select(F.struct("symbol", "price_at", "panel_at").alias("symbol"), "month", "date", TARGET))
    frames = modelling_frame(then, panels, listed).select("symbol.*", "month", TARGET, *INDICATORS)
    return known.join(frames, ["symbol", "price_at", "panel_at"]).select("request_id", "symbol", "month", TARGET, *INDICATORS)
