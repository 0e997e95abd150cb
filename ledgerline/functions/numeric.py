"""Numeric helpers shared by marts, metrics and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Round a double to two decimals on its binary value (1.005 gives 1.0)."""
    return F.round(x * F.lit(100.0)) / F.lit(100.0)


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def dollars(cents: Column) -> Column:
    """Integer cents to currency units as double."""
    return cents.cast("double") / F.lit(100.0)


def month_start(ts: Column) -> Column:
    """First day of the month of a date or timestamp, as DATE."""
    return F.trunc(ts.cast("date"), "MM")


def months_between_starts(start: Column, end: Column) -> Column:
    """Calendar months from ``start`` to ``end`` counted on year and month only."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")
