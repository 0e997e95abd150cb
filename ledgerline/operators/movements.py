"""Classifying period-over-period changes of a per-entity amount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Movement labels, in the order they are tested.
NEW, REACTIVATION, CHURN, EXPANSION, CONTRACTION, NONE = (
    "new",
    "reactivation",
    "churn",
    "expansion",
    "contraction",
    "none",
)
MOVEMENT_TYPES = (NEW, EXPANSION, CONTRACTION, CHURN, REACTIVATION, NONE)


def movement_type(start: Column, end: Column, paid_before: Column) -> Column:
    """Six-way classification of a change from ``start`` to ``end``."""
    return (
        F.when((start == 0) & (end > 0) & ~paid_before, F.lit(NEW))
        .when((start == 0) & (end > 0), F.lit(REACTIVATION))
        .when((start > 0) & (end == 0), F.lit(CHURN))
        .when(end > start, F.lit(EXPANSION))
        .when(end < start, F.lit(CONTRACTION))
        .otherwise(F.lit(NONE))
    )


def classified(
    df: DataFrame,
    key: str = "customer_id",
    period: str = "month",
    amount: str = "mrr_cents",
) -> DataFrame:
    """Add ``starting``, ``ending``, ``movement_type`` and ``cohort``, the first period with an amount.

    A key has one row per period. The window is per key over its periods only,
    so it stays small.
    """
    w = Window.partitionBy(key).orderBy(period)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    paid_before = F.coalesce(F.col("cohort") < F.col(period), F.lit(False))
    return (
        df.withColumn("ending", F.col(amount))
        .withColumn("starting", F.coalesce(F.lag(amount).over(w), F.lit(0)).cast("bigint"))
        .withColumn("cohort", F.min(F.when(F.col(amount) > 0, F.col(period))).over(whole))
        .withColumn("movement_type", movement_type(F.col("starting"), F.col("ending"), paid_before))
    )


def movement_amounts(start: Column, end: Column, kind: Column) -> dict[str, Column]:
    """The amount of each movement between ``start`` and ``end``, given its type; zero for all other types."""
    zero = F.lit(0).cast("bigint")
    return {
        "new": F.when(kind == NEW, end).otherwise(zero),
        "expansion": F.when(kind == EXPANSION, end - start).otherwise(zero),
        "contraction": F.when(kind == CONTRACTION, start - end).otherwise(zero),
        "churned": F.when(kind == CHURN, start).otherwise(zero),
        "reactivation": F.when(kind == REACTIVATION, end).otherwise(zero),
        "net_new": end - start,
        "retained": F.when(start > 0, end).otherwise(zero),
    }
