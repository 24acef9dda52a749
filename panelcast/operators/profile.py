"""Per-entity profiling of the modelling frame: skew decisions, transformed
values, histograms, density curves and correlations.

All statistics are grouped by entity. The frame is small per entity (one row
per month), so every aggregate here is a partial aggregate or a window over
one entity's months.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.transforms import apply_transform, choose_transform, population_skewness
from panelcast.operators.panel import MEASURES
from panelcast.plans.session import fit_per_key

HIST_BINS = 30
KDE_POINTS = 200


def numeric_columns(frame: DataFrame, exclude: list[str] | None = None) -> list[str]:
    """Names of the numeric columns of a frame (the measures a skew transform
    applies to); other columns pass through untouched."""
    skip = set(exclude or [])
    return [f.name for f in frame.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def unpivot(frame: DataFrame, keys: list[str], columns: list[str],
            name: str = "column_name", value: str = "value") -> DataFrame:
    return frame.unpivot(keys, columns, name, value)


def skew_decisions(frame: DataFrame, keys: list[str] | None = None,
                   columns: list[str] | None = None) -> DataFrame:
    """Per key and measure column: non-null count, population skewness and
    the chosen transform ('log', 'sqrt' or 'none')."""
    keys = keys or ["symbol"]
    columns = columns or numeric_columns(frame, keys)
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"n__{c}"), population_skewness(c).alias(f"s__{c}")]
    stats = frame.groupBy(*keys).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("n"),
                 F.col(f"s__{c}").alias("skewness")) for c in columns]))
    return (stats.select(*keys, rows.alias("r"))
            .select(*keys, "r.column_name", "r.n", "r.skewness")
            .withColumn("transform", choose_transform("skewness")))


def transform_wide(frame: DataFrame, keys: list[str] | None = None,
                   columns: list[str] | None = None, fill: float | None = 0.0) -> DataFrame:
    """Apply each key's skew transform to every measure column, in wide form.

    Skewness is a window aggregate over the key, so the frame is shuffled
    once by key and never joined back to its own statistics. Column names
    stay the same; ``t__<column>`` records the transform used. With
    ``fill=None`` values outside a transform's domain stay NULL.
    """
    keys = keys or ["symbol"]
    columns = columns or MEASURES
    w = Window.partitionBy(*keys)
    out = frame
    for c in columns:
        # Skewness is NULL for equal values, which choose no transform.
        out = out.withColumn(f"t__{c}", choose_transform(F.skewness(c).over(w)))
    for c in columns:
        v = apply_transform(F.col(c), F.col(f"t__{c}"))
        out = out.withColumn(c, v if fill is None else F.coalesce(v, F.lit(fill)))
    return out


def skew_transformed_long(frame: DataFrame, keys: list[str] | None = None,
                          columns: list[str] | None = None, order: str = "month") -> DataFrame:
    """Long form of the filled transformed frame: (keys, month, column_name,
    transform, value)."""
    keys = keys or ["symbol"]
    columns = columns or MEASURES
    wide = transform_wide(frame, keys, columns)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"t__{c}").alias("transform"),
                 F.col(c).alias("value")) for c in columns]))
    return (wide.select(*keys, order, rows.alias("r"))
            .select(*keys, order, "r.column_name", "r.transform", "r.value"))


def _phased_values(frame: DataFrame, columns: list[str]) -> DataFrame:
    """(symbol, column_name, phase, value): original non-null values and the
    filled transformed values."""
    original = (unpivot(frame.select("symbol", "month", *columns), ["symbol", "month"], columns)
                .filter(F.col("value").isNotNull())
                .select("symbol", "column_name", F.lit("original").alias("phase"), "value"))
    transformed = (skew_transformed_long(frame.select("symbol", "month", *columns), ["symbol"], columns)
                   .select("symbol", "column_name", F.lit("transformed").alias("phase"), "value"))
    return original.unionByName(transformed)


def value_histograms(frame: DataFrame, columns: list[str] | None = None,
                     bins: int = HIST_BINS) -> DataFrame:
    """Equal-width histograms per (symbol, column_name, phase) with all bins,
    empty ones included. Bin b holds lo + (b-1)w <= x < lo + b w; the last bin
    also holds the maximum. A constant group spans lo - 0.5 to hi + 0.5."""
    columns = columns or MEASURES
    group = ["symbol", "column_name", "phase"]
    vals = _phased_values(frame, columns)
    w = Window.partitionBy(*group)
    lo0, hi0 = F.min("value").over(w), F.max("value").over(w)
    vals = (vals.withColumn("__lo0", lo0).withColumn("__hi0", hi0)
            .withColumn("lo", F.when(F.col("__lo0") == F.col("__hi0"), F.col("__lo0") - 0.5)
                        .otherwise(F.col("__lo0")))
            .withColumn("hi", F.when(F.col("__lo0") == F.col("__hi0"), F.col("__hi0") + 0.5)
                        .otherwise(F.col("__hi0")))
            .withColumn("w", (F.col("hi") - F.col("lo")) / bins))
    # First guess from the division, then corrected against the exact edges
    # lo + (b - 1) * w, so values on an edge land where the definition says.
    guess = F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + 1
    vals = vals.withColumn("__b", guess)
    lower_edge = F.col("lo") + (F.col("__b") - 1) * F.col("w")
    upper_edge = F.col("lo") + F.col("__b") * F.col("w")
    fixed = (F.when(F.col("value") < lower_edge, F.col("__b") - 1)
             .when(F.col("value") >= upper_edge, F.col("__b") + 1)
             .otherwise(F.col("__b")))
    vals = vals.withColumn("bin", F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))
    # Per group at most ``bins`` (bin, count) pairs are gathered, then spread
    # over all bins; one lineage, no join back to the values.
    counts = vals.groupBy(*group, "bin").agg(F.count(F.lit(1)).alias("count"),
                                             F.first("lo").alias("lo"), F.first("w").alias("w"))
    per_group = counts.groupBy(*group).agg(
        F.first("lo").alias("lo"), F.first("w").alias("w"),
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("__c"))
    spread = per_group.select(*group, "lo", "w", "__c",
                              F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return spread.select(*group, "bin",
                         (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                         (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                         F.coalesce(F.element_at("__c", F.col("bin")), F.lit(0)).cast("long").alias("count"))


KDE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("phase", T.StringType()), T.StructField("point", T.IntegerType()),
    T.StructField("x", T.DoubleType()), T.StructField("density", T.DoubleType()),
    T.StructField("count_scale", T.DoubleType()),
])


def gaussian_kde_grid(values: np.ndarray, points: int = KDE_POINTS, bins: int = HIST_BINS):
    """Density on ``points`` grid points from min to max with Scott's
    bandwidth; None when fewer than two values or no spread."""
    v = np.asarray(values, dtype=np.float64)
    n = len(v)
    if n < 2 or not v.max() > v.min():
        return None
    s = v.std(ddof=1)
    h = s * n ** -0.2
    lo, hi = v.min(), v.max()
    x = lo + np.arange(points) * (hi - lo) / (points - 1)
    z = (x[:, None] - v[None, :]) / h
    z *= z
    z *= -0.5
    density = np.exp(z, out=z).sum(axis=1) / (n * h * math.sqrt(2.0 * math.pi))
    return x, density, density * n * (hi - lo) / bins


def kernel_density_curves(frame: DataFrame, columns: list[str] | None = None,
                          points: int = KDE_POINTS, bins: int = HIST_BINS) -> DataFrame:
    """Gaussian kernel density per (symbol, column_name, phase) on a grid of
    ``points`` from the least to the greatest value, bandwidth
    ``s * n^(-1/5)`` (Scott's rule), also scaled to histogram counts.

    An entity's months are shuffled once, as rows with all its original and
    transformed values, and a Python task evaluates each curve as one
    vectorised numpy kernel matrix.
    """
    columns = columns or MEASURES
    original = {c: f"original__{c}" for c in columns}
    wide = transform_wide(frame.select("symbol", "month", *columns, *[F.col(c).alias(o) for c, o in original.items()]), ["symbol"], columns)

    def curves(pdf: pd.DataFrame):
        found = []
        for c in columns:
            for phase, values in (("original", pdf[original[c]].dropna()), ("transformed", pdf[c])):
                curve = gaussian_kde_grid(values.to_numpy(np.float64), points, bins)
                if curve:
                    found.append((c, phase, curve))
        if not found:
            return None
        names, phases, values = zip(*found)
        x, density, scaled = (np.concatenate(v) for v in zip(*values))
        return pd.DataFrame({"symbol": pdf["symbol"].iloc[0], "column_name": np.repeat(np.array(names, dtype=object), points),
                             "phase": np.repeat(np.array(phases, dtype=object), points),
                             "point": np.tile(np.arange(points, dtype=np.int32), len(found)),
                             "x": x, "density": density, "count_scale": scaled})

    return fit_per_key(wide.select("symbol", *original.values(), *columns), ["symbol"], curves, KDE_SCHEMA)


CORRELATION_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("col_a", T.StringType()),
    T.StructField("col_b", T.StringType()), T.StructField("corr", T.DoubleType()),
])


def pearson_matrix(values: np.ndarray) -> np.ndarray:
    """Pearson correlation of every pair of columns; NaN where one is constant."""
    # Distances from the first row are exactly 0 in a constant column.
    v = values - values[0]
    v -= v.mean(axis=0)
    spread = np.sqrt((v * v).sum(axis=0))
    with np.errstate(divide="ignore", invalid="ignore"):
        v /= spread
    corr = np.clip(v.T @ v, -1.0, 1.0)
    defined = spread > 0
    np.fill_diagonal(corr, np.where(defined, 1.0, np.nan))
    return corr


def correlation_matrix(frame: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of transformed measure
    columns per symbol (diagonal included). NULL when either column is
    constant or there are fewer than two months.

    A Python task takes one symbol's months at a time as a matrix: an aggregate
    per pair of measures costs several times as much.
    """
    columns = columns or MEASURES
    wide = transform_wide(frame.select("symbol", "month", *columns), ["symbol"], columns)
    col_a, col_b = (np.array(names, dtype=object) for names in zip(*itertools.product(columns, columns)))

    def correlations(pdf: pd.DataFrame) -> pd.DataFrame:
        corr = pearson_matrix(pdf[columns].to_numpy(np.float64)).ravel()
        return pd.DataFrame({"symbol": pdf["symbol"].iloc[0], "col_a": col_a, "col_b": col_b,
                             "corr": pd.array(corr, dtype="Float64")})

    return fit_per_key(wide.select("symbol", *columns), ["symbol"], correlations, CORRELATION_SCHEMA)


def transform_mix_summary(decisions: DataFrame) -> DataFrame:
    """How often each measure column needs each transform across entities."""
    return (decisions.groupBy("column_name", "transform")
            .agg(F.count_distinct("symbol").alias("n_symbols"),
                 F.avg("skewness").alias("mean_skewness"),
                 F.min("skewness").alias("min_skewness"),
                 F.max("skewness").alias("max_skewness")))

