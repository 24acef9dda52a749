"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation and never crosses
into Python workers.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Landed file names: the symbol is the text before this suffix.
PRICE_FILE_SUFFIX = "_monthly_stock_data.csv"

# Ratio workbook names (text after the first '_', before '.xlsx', compared
# without case) and the metric each one feeds.
RATIO_WORKBOOK_METRICS = {"pe ratio": "pe", "roe": "roe", "cet1 ratio": "cet1"}

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# ISO date with the optional midnight suffixes price files carry.
PRICE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00| 00:00:00)?$"
# ISO date with the optional midnight suffix spreadsheet exports carry.
WORKBOOK_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed from both ends of landed text cells.
WHITESPACE = " \t\r\n\f"


def trimmed(c: Column | str) -> Column:
    """Strip leading and trailing whitespace (spaces, tabs, line breaks)."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def parse_date_text(c: Column | str, pattern: str = ISO_DATE_PATTERN) -> Column:
    """Parse trimmed text that matches ``pattern`` and starts with a real
    calendar date ``YYYY-MM-DD``; anything else gives NULL."""
    t = trimmed(c)
    return F.when(t.rlike(pattern), F.substring(t, 1, 10).try_cast("date"))


def leading_date(c: Column | str) -> Column:
    """The real calendar date a trimmed text starts with, else NULL."""
    t = trimmed(c)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        F.substring(t, 1, 10).try_cast("date"),
    )


def parse_decimal_text(c: Column | str) -> Column:
    """A number written as plain decimal text; '.', '', 'NaN', 'n.a.' give NULL."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def is_decimal_text(c: Column | str) -> Column:
    return F.coalesce(trimmed(c).rlike(DECIMAL_PATTERN), F.lit(False))


def nan_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str) -> Column:
    """NULL or NaN."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def file_name(c: Column | str) -> Column:
    """The part of a path after the last '/'."""
    c = col_of(c)
    # Looking for a '/' takes a fraction of the time of cutting at the last one.
    return F.when(c.contains("/"), F.substring_index(c, "/", -1)).otherwise(c)


def price_file_symbol(c: Column | str) -> Column:
    """Symbol of a landed price file: the file name before the fixed suffix,
    trimmed and upper-cased."""
    name = file_name(c)
    stem = F.substring_index(name, PRICE_FILE_SUFFIX, 1)
    return F.when(name.endswith(PRICE_FILE_SUFFIX), F.upper(trimmed(stem)))


def ratio_file_symbol(c: Column | str) -> Column:
    """Symbol of a ratio workbook: the file name before the first '_'."""
    name = file_name(c)
    return F.upper(trimmed(F.substring_index(name, "_", 1)))


def ratio_file_metric(c: Column | str) -> Column:
    """Metric of a ratio workbook ('pe', 'roe', 'cet1'), NULL for other names."""
    name = file_name(c)
    rest = F.regexp_extract(name, r"^[^_]*_(.*)\.xlsx$", 1)
    key = F.lower(rest)
    expr = None
    for workbook, metric in RATIO_WORKBOOK_METRICS.items():
        expr = (F.when(key == workbook, F.lit(metric)) if expr is None
                else expr.when(key == workbook, F.lit(metric)))
    return expr


def month_end(c: Column | str) -> Column:
    return F.last_day(col_of(c))


def quarter_end(c: Column | str) -> Column:
    """Last day of the calendar quarter holding the date."""
    return F.last_day(F.add_months(F.trunc(col_of(c), "quarter"), 2))


def is_quarter_end(c: Column | str) -> Column:
    c = col_of(c)
    return (c == F.last_day(c)) & (F.month(c) % 3 == 0)


def month_index(c: Column | str) -> Column:
    """Months since year 0, so that month arithmetic is integer arithmetic."""
    c = col_of(c)
    return F.year(c) * 12 + F.month(c) - 1


def shift_month_end(c: Column | str, months: Column | int) -> Column:
    """Month end ``months`` months after the month of ``c``. Wrapping in
    ``last_day`` keeps month ends on month ends (29 Feb + 1 month = 31 Mar)."""
    m = months if isinstance(months, Column) else F.lit(months)
    return F.last_day(F.add_months(F.trunc(col_of(c), "month"), m))


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round like numpy and pandas (half to even on the scaled value)."""
    scale = float(10 ** places)
    return F.rint(col_of(c) * scale) / scale


def _format_two_decimals(v: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(x) else f"{x:.2f}" for x in v], dtype=object)


def two_decimals(c: Column | str) -> Column:
    """Text with exactly two decimals, keeping a minus sign, rounded from the
    exact binary value (Java's formatter rounds the shortest decimal text
    half-up instead, which differs on values such as 2.675). Used on
    aggregated rows only, so the Arrow-batched Python call is cheap."""
    return F.pandas_udf(_format_two_decimals, "string")(col_of(c))
