"""Slowly changing dimension operators: closing versions and as-of coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def version_order(key: str, valid_from: str, tiebreak: Sequence[str] = ()) -> WindowSpec:
    """The versions of each ``key`` by ``valid_from`` then ``tiebreak``, NULLs last in every column."""
    return Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in (valid_from, *tiebreak)])


def close_versions(
    df: DataFrame,
    key: str,
    valid_from: str,
    tiebreak: Sequence[str] = (),
    valid_to: str = "valid_to",
) -> DataFrame:
    """Set ``valid_to`` to the next version's ``valid_from`` within ``key``.

    Versions are in ``version_order``; the last one stays open (``valid_to``
    NULL).  The window is per key, so its partitions are as small as one key's
    history.
    """
    return df.withColumn(valid_to, F.lead(valid_from).over(version_order(key, valid_from, tiebreak)))


def months_in_force(valid_from: Column, valid_to: Column, report_end: Column) -> Column:
    """Array of month starts ``m`` whose month end state is this version.

    A version ``[valid_from, valid_to)`` is in force just before month
    ``m + 1`` starts when ``valid_from < m + 1 month`` and ``valid_to`` is
    NULL or ``>= m + 1 month``: months from ``month(valid_from)`` to the month
    before ``month(valid_to)`` (``report_end`` when open).  Empty when the
    version opens and closes inside one month.
    """
    first = F.trunc(valid_from.cast("date"), "MM")
    last = F.when(valid_to.isNull(), report_end).otherwise(F.add_months(F.trunc(valid_to.cast("date"), "MM"), -1))
    last = F.least(last, report_end)
    return F.when(
        first.isNotNull() & (first <= last),
        F.sequence(first, last, F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))
