"""Integrity and history questions about the billing feed.

Reference integrity (orphans, paid invoices without a charge), event feed
order and completeness, replay against current state, lifecycle path counts,
status distribution, billed against expected invoice amounts, and the
billing period calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIFECYCLE_PATHS = (
    "trial_lapse",
    "involuntary_churn",
    "voluntary_churn",
    "seats_up",
    "seats_down",
    "switch_to_annual",
    "upgrade",
    "downgrade",
    "reactivation",
)


def dq_orphans(stg_subscriptions: DataFrame, stg_customers: DataFrame, stg_prices: DataFrame) -> DataFrame:
    """Current subscriptions whose customer or price has no record."""
    customers = stg_customers.select(F.col("customer_id").alias("_c"))
    prices = stg_prices.select(F.col("price_id").alias("_p"))
    missing_customer = stg_subscriptions.join(
        customers, stg_subscriptions["customer_id"] == customers["_c"], "left_anti"
    ).select("subscription_id", F.lit("missing_customer").alias("problem"), F.col("customer_id").alias("ref_id"))
    missing_price = stg_subscriptions.join(prices, stg_subscriptions["price_id"] == prices["_p"], "left_anti").select(
        "subscription_id", F.lit("missing_price").alias("problem"), F.col("price_id").alias("ref_id")
    )
    return missing_customer.unionByName(missing_price)


def dq_event_order(events: DataFrame) -> DataFrame:
    """Events older than the event written just before them for the same subscription."""
    w = Window.partitionBy("subscription_id").orderBy("source_file", "line_no")
    prior = events.select(
        "subscription_id",
        "event_id",
        F.col("event_created_at").alias("created_at"),
        F.lag("event_id").over(w).alias("previous_event_id"),
        F.lag("event_created_at").over(w).alias("previous_created_at"),
    )
    return prior.filter(F.col("created_at") < F.col("previous_created_at"))


def dq_created_event(events: DataFrame) -> DataFrame:
    """Subscriptions with events but no created event."""
    return (
        events.filter(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_created_at").alias("first_event_at"),
            F.count_if(F.col("event_type") == "customer.subscription.created").alias("_created"),
        )
        .filter(F.col("_created") == 0)
        .select("subscription_id", "events", "first_event_at")
    )


def dq_last_snapshot(stg_subscriptions_with_payload: DataFrame, events: DataFrame) -> DataFrame:
    """Subscriptions whose latest event snapshot differs from the current record as JSON values."""
    last = (
        events.filter(F.col("subscription_id").isNotNull())
        .groupBy(F.col("subscription_id").alias("_sid"))
        .agg(
            F.max_by(
                F.struct("event_id", "subscription_snapshot", F.col("status").alias("status_in_event")),
                F.struct("event_created_at", "event_id"),
            ).alias("_last")
        )
    )
    j = stg_subscriptions_with_payload.join(last, F.col("subscription_id") == F.col("_sid"), "inner")
    differs = ~F.col("current_json").eqNullSafe(F.col("_last.subscription_snapshot"))
    return j.filter(differs).select(
        "subscription_id",
        F.col("_last.event_id").alias("last_event_id"),
        F.col("_last.status_in_event").alias("status_in_event"),
        F.col("status").alias("status_current"),
    )


def dq_paid_has_charge(stg_invoices: DataFrame, stg_charges: DataFrame) -> DataFrame:
    """Paid invoices that no succeeded charge points at."""
    paid_by = (
        stg_charges.filter((F.col("charge_status") == "succeeded") & F.col("invoice_id").isNotNull())
        .select(F.col("invoice_id").alias("_inv"))
        .distinct()
    )
    return (
        stg_invoices.filter(F.col("invoice_status") == "paid")
        .join(paid_by, F.col("invoice_id") == F.col("_inv"), "left_anti")
        .select("invoice_id", "customer_id", "amount_paid_cents", "created_at")
    )


def lifecycle_paths(stg_subscriptions: DataFrame, versions: DataFrame) -> DataFrame:
    """How often each lifecycle path occurs; every path appears, 0 when absent."""
    canceled = stg_subscriptions.filter(F.col("status") == "canceled")
    ending = (
        F.when(F.col("ended_at") == F.col("trial_ended_at"), F.lit("trial_lapse"))
        .when(F.col("cancellation_reason") == "payment_failed", F.lit("involuntary_churn"))
        .otherwise(F.lit("voluntary_churn"))
    )
    endings = canceled.select(ending.alias("path"))

    w = Window.partitionBy("subscription_id").orderBy(
        F.col("valid_from").asc_nulls_last(), F.col("event_id").asc_nulls_last()
    )
    pairs = versions.filter(F.col("event_id").isNotNull()).select(
        "quantity",
        "price_id",
        "billing_interval",
        "unit_amount_cents",
        F.lag("quantity").over(w).alias("_q"),
        F.lag("price_id").over(w).alias("_p"),
        F.lag("billing_interval").over(w).alias("_i"),
        F.lag("unit_amount_cents").over(w).alias("_u"),
    )
    seats = F.when(F.col("quantity") > F.col("_q"), F.lit("seats_up")).when(
        F.col("quantity") < F.col("_q"), F.lit("seats_down")
    )
    plan = F.when(
        F.col("price_id") != F.col("_p"),
        F.when(F.col("billing_interval") != F.col("_i"), F.lit("switch_to_annual"))
        .when(F.col("unit_amount_cents") > F.col("_u"), F.lit("upgrade"))
        .when(F.col("unit_amount_cents") < F.col("_u"), F.lit("downgrade")),
    )
    changes = pairs.select(F.explode(F.array_compact(F.array(seats, plan))).alias("path"))

    repeat = (
        stg_subscriptions.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .count()
        .filter(F.col("count") > 1)
        .select(F.lit("reactivation").alias("path"))
    )
    counted = endings.unionByName(changes).unionByName(repeat).groupBy("path").agg(F.count(F.lit(1)).alias("_n"))
    spark = stg_subscriptions.sparkSession
    paths = spark.createDataFrame([(p,) for p in LIFECYCLE_PATHS], "path string")
    return paths.join(counted, "path", "left").select("path", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("count"))


def status_counts(stg_subscriptions: DataFrame) -> DataFrame:
    return stg_subscriptions.groupBy("status").agg(F.count(F.lit(1)).alias("subscriptions"))


def invoice_expected(stg_invoices: DataFrame, versions: DataFrame) -> DataFrame:
    """Billed amount of each subscription invoice against the version in force at period start.

    The version lookup is an equi join on subscription with the validity
    range as residual condition; a subscription's versions do not overlap,
    so at most one matches.
    """
    inv = stg_invoices.filter(F.col("subscription_id").isNotNull())
    v = versions.select(
        F.col("subscription_id").alias("_sid"),
        "valid_from",
        "valid_to",
        "unit_amount_cents",
        "quantity",
        "discount_percent_off",
        "discount_started_at",
        "discount_ended_at",
    )
    ps = F.col("period_started_at")
    cond = (
        (inv["subscription_id"] == v["_sid"])
        & (v["valid_from"] <= ps)
        & (v["valid_to"].isNull() | (ps < v["valid_to"]))
    )
    j = inv.join(v, cond, "left")
    live = (F.col("discount_started_at") <= ps) & (F.col("discount_ended_at").isNull() | (ps < F.col("discount_ended_at")))
    pct = F.when(live, F.coalesce(F.col("discount_percent_off"), F.lit(0.0))).otherwise(F.lit(0.0))
    gross = F.col("unit_amount_cents").cast("double") * F.col("quantity").cast("double")
    expected = F.when(F.col("_sid").isNotNull(), F.bround(gross * (F.lit(1.0) - pct / F.lit(100.0)))).cast("bigint")
    return j.select(
        "invoice_id",
        "subscription_id",
        "billing_reason",
        "amount_due_cents",
        expected.alias("expected_cents"),
        (F.col("amount_due_cents") - expected).alias("difference_cents"),
    )


def billing_periods(stg_subscriptions: DataFrame) -> DataFrame:
    """Expected billing periods of each subscription from its anchor (start date).

    Period ``k`` starts ``k`` intervals (12 months for annual prices, else one
    month) after the anchor, keeping the time of day; a shifted period starts
    on ``min(anchor day, 28)`` so every month has the anniversary.  Periods
    run while they start before the subscription ended, or before the latest
    moment recorded in the subscription data for live subscriptions.
    """
    moments = F.greatest("created_at", "started_at", "canceled_at", "ended_at")
    horizon = F.broadcast(stg_subscriptions.agg(F.max(moments).alias("_horizon")))
    subs = stg_subscriptions.filter(F.col("started_at").isNotNull()).crossJoin(horizon)
    step = F.when(F.col("billing_interval") == "year", F.lit(12)).otherwise(F.lit(1))
    stop = F.coalesce(F.col("ended_at"), F.col("_horizon"))
    a = F.col("started_at")
    months_span = (F.year(stop) - F.year(a)) * 12 + F.month(stop) - F.month(a)
    subs = subs.withColumn("_step", step).withColumn(
        "_k", F.explode(F.sequence(F.lit(0), F.greatest(F.floor(months_span / step).cast("int"), F.lit(0)) + 1))
    )

    def shifted(k):
        idx = F.month(a) - 1 + k * F.col("_step")
        return F.when(k == 0, a).otherwise(
            F.make_timestamp_ntz(
                F.year(a) + F.floor(idx / 12).cast("int"),
                (idx % 12) + 1,
                F.least(F.dayofmonth(a), F.lit(28)),
                F.hour(a),
                F.minute(a),
                F.second(a),
            )
        )

    start = shifted(F.col("_k"))
    end = shifted(F.col("_k") + 1)
    return subs.select(
        "subscription_id",
        "customer_id",
        F.col("_k").alias("period_number"),
        start.alias("period_start"),
        end.alias("period_end"),
        "billing_interval",
        stop.alias("_stop"),
    ).filter((F.col("period_start") < F.col("_stop")) | (F.col("period_number") == 0)).drop("_stop")
