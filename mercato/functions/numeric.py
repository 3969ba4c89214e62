"""Exact averages and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_ratio(num: Column, den: Column) -> Column:
    """num / den in decimal with at least 16 fractional digits (null when den is 0)."""
    n = num.cast("decimal(24,4)")
    d = den.cast("decimal(20,0)")
    return F.when(d != 0, n / d)


def rounded_mean(total: Column, count: Column, places: int) -> Column:
    """Mean from a sum and a count, rounded half away from zero, as double.

    Spark's ``avg`` over decimals keeps only six extra digits, which can move
    a value across a rounding boundary on large groups; dividing the exact sum
    keeps enough digits for the final rounding to be exact."""
    return F.round(exact_ratio(total, count), places).cast("double")


def mean_of(col: str | Column, places: int) -> Column:
    """Aggregate: exact mean of non-null values rounded half away from zero."""
    c = F.col(col) if isinstance(col, str) else col
    return rounded_mean(F.sum(c), F.count(c), places)


def plain_number(c: Column) -> Column:
    """Text of a number with at most two decimals, written like Python's
    ``str(float)`` (``1234.5``, ``12.0``), never in exponent form."""
    two = F.format_string("%.2f", c)
    stripped = F.regexp_replace(two, "0$", "")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c == F.floor(c), F.format_string("%.1f", c)) \
        .otherwise(stripped)
