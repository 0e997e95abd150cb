"""Facts: monthly recurring revenue per customer, invoices and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import month_start
from ledgerline.operators.movements import CHURN, classified, movement_amounts

FACT_COLUMNS = (
    "customer_month_id",
    "customer_id",
    "month",
    "movement_type",
    "plan_tier",
    "billing_interval",
    "churn_type",
    "starting_mrr_cents",
    "ending_mrr_cents",
    "new_mrr_cents",
    "expansion_mrr_cents",
    "contraction_mrr_cents",
    "churned_mrr_cents",
    "reactivation_mrr_cents",
    "net_new_mrr_cents",
    "retained_mrr_cents",
    "is_active_start",
    "is_active_end",
    "has_past_due_subscription",
    "cohort_month",
)


def classified_months(customer_months: DataFrame) -> DataFrame:
    """Each customer-month with its movement and cohort: what the monthly fact can't derive from a single row.

    Plan tier and interval are the month's own while it pays, else the
    previous month's raw value (so only the churn month carries a tier).
    """
    w = Window.partitionBy("customer_id").orderBy("month")
    m = classified(
        customer_months.withColumn("_prior_tier", F.lag("plan_tier").over(w)).withColumn(
            "_prior_interval", F.lag("billing_interval").over(w)
        )
    )
    paying = F.col("ending") > 0
    churn_type = F.when(
        F.col("movement_type") == CHURN,
        F.when(F.col("cancellation_reason") == "payment_failed", F.lit("involuntary")).otherwise(F.lit("voluntary")),
    )
    return m.select(
        "customer_id",
        "month",
        "movement_type",
        F.when(paying, F.col("plan_tier")).otherwise(F.col("_prior_tier")).alias("plan_tier"),
        F.when(paying, F.col("billing_interval")).otherwise(F.col("_prior_interval")).alias("billing_interval"),
        churn_type.alias("churn_type"),
        F.col("starting").alias("starting_mrr_cents"),
        F.col("ending").alias("ending_mrr_cents"),
        "has_past_due_subscription",
        F.col("cohort").alias("cohort_month"),
    )


def with_amounts(months: DataFrame) -> DataFrame:
    """``classified_months`` with ids and movement amounts, which are taken from the row itself."""
    start, end = F.col("starting_mrr_cents"), F.col("ending_mrr_cents")
    amounts = movement_amounts(start, end, F.col("movement_type"))
    return months.select(
        F.md5(F.concat(F.col("customer_id"), F.date_format("month", "yyyy-MM-dd"))).alias("customer_month_id"),
        "*",
        *[amount.alias(f"{name}_mrr_cents") for name, amount in amounts.items()],
        (start > 0).alias("is_active_start"),
        (end > 0).alias("is_active_end"),
    ).select(*FACT_COLUMNS)


def customer_mrr_monthly(customer_months: DataFrame) -> DataFrame:
    """Each customer-month classified, with movement amounts and cohort."""
    return with_amounts(classified_months(customer_months))


def fct_invoices(stg_invoices: DataFrame) -> DataFrame:
    failed = (F.col("attempt_count") > 1) | (F.col("invoice_status") == "uncollectible")
    return stg_invoices.select(
        "invoice_id",
        "customer_id",
        "subscription_id",
        "invoice_status",
        "billing_reason",
        "amount_due_cents",
        "amount_paid_cents",
        "attempt_count",
        failed.alias("had_failed_payment"),
        "created_at",
        month_start(F.col("created_at")).alias("invoice_month"),
        "period_started_at",
        "period_ended_at",
    )


def fct_payments(stg_charges: DataFrame, stg_refunds: DataFrame) -> DataFrame:
    """Charges with their refunds summed per charge and the net amount collected."""
    refunds = (
        stg_refunds.filter(F.col("charge_id").isNotNull())
        .groupBy(F.col("charge_id").alias("_charge_id"))
        .agg(F.sum("amount_cents").alias("_refunded"), F.max("created_at").alias("last_refunded_at"))
    )
    joined = stg_charges.join(refunds, stg_charges["charge_id"] == refunds["_charge_id"], "left")
    refunded = F.coalesce(F.col("_refunded"), F.lit(0)).cast("bigint")
    net = F.when(F.col("charge_status") == "succeeded", F.col("amount_cents") - refunded).otherwise(F.lit(0)).cast(
        "bigint"
    )
    return joined.select(
        "charge_id",
        "customer_id",
        "invoice_id",
        "charge_status",
        "failure_code",
        "amount_cents",
        refunded.alias("refunded_cents"),
        net.alias("net_collected_cents"),
        "last_refunded_at",
        "created_at",
        month_start(F.col("created_at")).alias("payment_month"),
    )
