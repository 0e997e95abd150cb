"""What becomes of trials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import month_start, safe_div
from ledgerline.plans.history import PAYING_STATUSES


def trial_conversion(versions: DataFrame, dim_plan: DataFrame) -> DataFrame:
    """Subscriptions with a trial by the month it began and the plan they began with, and how they went on.

    A trial converted if the subscription ever paid, lapsed if it was canceled
    without that, and is running otherwise.
    """
    order = ("valid_from", "event_id", "event_type")
    place = F.struct(*[c for name in order for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])  # nulls last
    trials = (
        versions.filter("subscription_id IS NOT NULL")
        .groupBy("subscription_id")
        .agg(
            F.min("trial_started_at").alias("began"),
            F.min_by("price_id", place).alias("price_id"),
            F.coalesce(F.bool_or(F.col("status").isin(*PAYING_STATUSES)), F.lit(False)).alias("paid"),
            F.coalesce(F.bool_or(F.col("status") == "canceled"), F.lit(False)).alias("canceled"),
        )
        .filter("began IS NOT NULL")
        .join(F.broadcast(dim_plan.select("price_id", "plan_tier")), "price_id", "left")
    )
    counted = trials.groupBy(month_start(F.col("began")).alias("month"), "plan_tier").agg(
        F.count("*").alias("trials"),
        F.count_if("paid").alias("converted"),
        F.count_if(~F.col("paid") & F.col("canceled")).alias("lapsed"),
        F.count_if(~F.col("paid") & ~F.col("canceled")).alias("running"),
    )
    return counted.withColumn("conversion_rate", safe_div(F.col("converted"), F.col("converted") + F.col("lapsed")))
