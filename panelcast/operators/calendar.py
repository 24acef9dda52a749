"""Calendar operators: month spines, interpolation, quarterly means and
future periods.

Month arithmetic is done on integer month offsets wrapped in ``last_day``,
because ``add_months`` on a month end drifts (29 Feb + 1 month is 29 Mar).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import month_index, quarter_end, round_half_even, shift_month_end


def month_spine(bounds: DataFrame, keys: list[str], first: str, last: str,
                step: int = 1, out: str = "month") -> DataFrame:
    """Every ``step``-th month end from ``first`` to ``last`` per key row.

    ``bounds`` has one row per key, so the explode is bounded by the calendar
    span of one series, never by the data volume.
    """
    n = ((month_index(last) - month_index(first)) / step).cast("int")
    offsets = F.sequence(F.lit(0), F.greatest(n, F.lit(0)))
    return (bounds.filter(F.col(first).isNotNull() & F.col(last).isNotNull())
            .select(*keys, first, F.explode(offsets).alias("__i"))
            .select(*keys, shift_month_end(F.col(first), F.col("__i") * step).alias(out)))


def interpolate_monthly(series: DataFrame, keys: list[str], month: str = "month",
                        value: str = "value", decimals: int | None = 2) -> DataFrame:
    """Linear interpolation by month position over a per-key monthly spine.

    ``series`` holds one row per (keys, month) with a nullable value. The
    result has every month end from each key's first to last month with a
    row. A month between non-null values v0 and v1, g months apart and i
    months after v0, gets ``v0 + (v1 - v0) * i / g``; months after the last
    non-null value repeat it; months before the first stay NULL. Returns
    (keys, month, value, observed).

    The window is partitioned by the series key; its size is the series'
    calendar span, so one hot series cannot grow a partition beyond that.
    """
    bounds = series.groupBy(*keys).agg(F.min(month).alias("__first"), F.max(month).alias("__last"))
    spine = month_spine(bounds, keys, "__first", "__last", out=month)
    known = series.filter(F.col(value).isNotNull()).select(*keys, month, value)
    joined = spine.join(known, [*keys, month], "left")
    pos = month_index(month)
    w_prev = Window.partitionBy(*keys).orderBy(month).rowsBetween(Window.unboundedPreceding, 0)
    w_next = Window.partitionBy(*keys).orderBy(month).rowsBetween(0, Window.unboundedFollowing)
    known_pos = F.when(F.col(value).isNotNull(), pos)
    prev_v = F.last(value, ignorenulls=True).over(w_prev)
    prev_p = F.last(known_pos, ignorenulls=True).over(w_prev)
    next_v = F.first(value, ignorenulls=True).over(w_next)
    next_p = F.first(known_pos, ignorenulls=True).over(w_next)
    filled = (joined
              .withColumn("__pv", prev_v).withColumn("__pp", prev_p)
              .withColumn("__nv", next_v).withColumn("__np", next_p))
    interp = F.when(
        F.col(value).isNotNull(), F.col(value)
    ).when(
        F.col("__nv").isNotNull() & F.col("__pv").isNotNull(),
        F.col("__pv") + (F.col("__nv") - F.col("__pv")) * (pos - F.col("__pp"))
        / (F.col("__np") - F.col("__pp")),
    ).otherwise(F.col("__pv"))
    if decimals is not None:
        interp = round_half_even(interp, decimals)
    return filled.select(*keys, month, interp.alias(value),
                         F.col(value).isNotNull().alias("observed"))


def quarterly_means(frame: DataFrame, keys: list[str], columns: list[str],
                    month: str = "month", out: str = "quarter_end") -> DataFrame:
    """Calendar-quarter means per key, labelled at quarter end. Partial
    quarters keep their mean; quarters with no month between a key's first
    and last quarter appear with NULL values."""
    q = quarter_end(month)
    means = frame.groupBy(*keys, q.alias(out)).agg(*[F.avg(c).alias(c) for c in columns])
    bounds = means.groupBy(*keys).agg(F.min(out).alias("__first"), F.max(out).alias("__last"))
    spine = month_spine(bounds, keys, "__first", "__last", step=3, out=out)
    return spine.join(means, [*keys, out], "left").select(*keys, out, *columns)


def future_periods(last: Column, steps: Column, step_months: Column | int) -> Column:
    """Array of (step, date) for steps 1..n after ``last``: the month end
    ``step_months * i`` months after last's month. Empty when n < 1."""
    sm = step_months if isinstance(step_months, Column) else F.lit(step_months)
    seq = F.when(steps >= 1, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>"))
    return F.transform(seq, lambda i: F.struct(
        i.alias("step"),
        F.last_day(F.add_months(F.trunc(last, "month"), i * sm)).alias("date")))
