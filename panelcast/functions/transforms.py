"""Skew-adaptive transforms as column expressions.

A column whose population skewness is above 1 gets ``ln(1 + x)``; one whose
skewness lies in (0.5, 1] gets ``sqrt(x)``; everything else, negative or
undefined skewness included, is left unchanged. The choice is recorded as data
(``'log'``, ``'sqrt'``, ``'none'``) so that column names never change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.columns import col_of

LOG, SQRT, NONE = "log", "sqrt", "none"
LOG_THRESHOLD = 1.0
SQRT_THRESHOLD = 0.5


def population_skewness(c: Column | str) -> Column:
    """``m3 / m2^1.5`` of the non-null values; NULL when there are none or
    when they are all equal."""
    c = col_of(c)
    return F.when(F.var_pop(c) > 0, F.skewness(c))


def choose_transform(skewness: Column | str) -> Column:
    s = col_of(skewness)
    return (F.when(s > LOG_THRESHOLD, F.lit(LOG))
            .when(s > SQRT_THRESHOLD, F.lit(SQRT))
            .otherwise(F.lit(NONE)))


def apply_transform(x: Column | str, transform: Column | str) -> Column:
    """``log``: ln(1 + x) for x > 0; ``sqrt``: sqrt(x) for x >= 0; ``none``: x.
    Values outside a transform's domain become NULL."""
    x, t = col_of(x), col_of(transform)
    return (F.when(t == LOG, F.when(x > 0, F.log1p(x)))
            .when(t == SQRT, F.when(x >= 0, F.sqrt(x)))
            .otherwise(x))


def invert_transform(v: Column | str, transform: Column | str) -> Column:
    """Back to the original scale: exp(v) - 1 under log, max(v, 0)^2 under
    sqrt, v under none."""
    v, t = col_of(v), col_of(transform)
    return (F.when(t == LOG, F.expm1(v))
            .when(t == SQRT, F.pow(F.greatest(v, F.lit(0.0)), 2))
            .otherwise(v))
