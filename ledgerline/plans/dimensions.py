"""Dimensions: customers, plans and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numeric import month_start


def dim_plan(stg_prices: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Each price with its product, tier and monthly seat price."""
    products = stg_products.select(F.col("product_id").alias("_product_id"), "product_name", "plan_tier")
    joined = stg_prices.join(products, stg_prices["product_id"] == products["_product_id"], "left")
    seat = F.when(
        F.col("billing_interval") == "year", F.round(F.col("unit_amount_cents").cast("double") / F.lit(12.0))
    ).otherwise(F.col("unit_amount_cents"))
    return joined.select(
        "price_id",
        "product_id",
        "product_name",
        "plan_tier",
        "price_nickname",
        "billing_interval",
        "unit_amount_cents",
        seat.cast("bigint").alias("monthly_seat_cents"),
    )


def dim_customer(stg_customers: DataFrame, stg_subscriptions: DataFrame) -> DataFrame:
    """Customers with signup month and subscription counts."""
    subs = (
        stg_subscriptions.filter(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("_cid"))
        .agg(F.min("created_at").alias("first_subscription_at"), F.count(F.lit(1)).alias("_n"))
    )
    joined = stg_customers.join(subs, stg_customers["customer_id"] == subs["_cid"], "left")
    count = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select(
        "customer_id",
        "customer_name",
        "email",
        "country",
        "industry",
        "employee_band",
        F.col("created_at").alias("signed_up_at"),
        month_start(F.col("created_at")).alias("signup_month"),
        "first_subscription_at",
        count.alias("subscription_count"),
        (count > 1).alias("has_resubscribed"),
    )


def dim_date(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar attributes.

    Day of week counts from Sunday = 0; month and day names are in full.
    """
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"), F.expr("INTERVAL 1 DAY"))
        ).alias("date_day")
    )
    return calendar(days)


def dim_date_between(bounds: DataFrame) -> DataFrame:
    """Calendar over a one-row DataFrame of ``start`` and ``end`` dates."""
    days = bounds.select(F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 DAY"))).alias("date_day"))
    return calendar(days)


def calendar(days: DataFrame) -> DataFrame:
    d = F.col("date_day")
    dow = F.dayofweek(d) - 1
    return days.select(
        d,
        F.trunc(d, "MM").alias("month_start"),
        F.trunc(d, "quarter").alias("quarter_start"),
        F.year(d).alias("year_number"),
        F.quarter(d).alias("quarter_number"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (d == F.last_day(d)).alias("is_month_end"),
        dow.isin(0, 6).alias("is_weekend"),
    )


__all__ = ["calendar", "dim_customer", "dim_date", "dim_date_between", "dim_plan", "month_start"]
