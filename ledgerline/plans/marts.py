"""Marts over the monthly revenue fact: bridge, cohorts, plan mix, churn, health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import dollars, months_between_starts, round2, safe_div


def mrr_bridge(fact: DataFrame) -> DataFrame:
    """Per month: starting MRR, each movement, ending MRR, counts and rates."""
    g = fact.groupBy("month").agg(
        F.sum("starting_mrr_cents").alias("s"),
        F.sum("new_mrr_cents").alias("n"),
        F.sum("expansion_mrr_cents").alias("x"),
        F.sum("reactivation_mrr_cents").alias("r"),
        F.sum("contraction_mrr_cents").alias("c"),
        F.sum("churned_mrr_cents").alias("ch"),
        F.sum("ending_mrr_cents").alias("e"),
        F.sum("retained_mrr_cents").alias("ret"),
        F.count_if("is_active_start").alias("customers_start"),
        F.count_if("is_active_end").alias("customers_end"),
        F.count_if(F.col("movement_type") == "new").alias("new_customers"),
        F.count_if(F.col("movement_type") == "reactivation").alias("reactivated_customers"),
        F.count_if(F.col("movement_type") == "churn").alias("churned_customers"),
    )
    s, e = dollars(F.col("s")), dollars(F.col("e"))
    return g.select(
        "month",
        round2(s).alias("starting_mrr"),
        round2(dollars(F.col("n"))).alias("new_mrr"),
        round2(dollars(F.col("x"))).alias("expansion_mrr"),
        round2(dollars(F.col("r"))).alias("reactivation_mrr"),
        round2(dollars(F.col("c"))).alias("contraction_mrr"),
        round2(dollars(F.col("ch"))).alias("churned_mrr"),
        round2(dollars(F.col("e") - F.col("s"))).alias("net_new_mrr"),
        round2(e).alias("ending_mrr"),
        round2(e * F.lit(12.0)).alias("arr"),
        "customers_start",
        "customers_end",
        "new_customers",
        "reactivated_customers",
        "churned_customers",
        round2(safe_div(e, F.col("customers_end"))).alias("arpa"),
        round2(F.lit(100.0) * safe_div(e - s, s)).alias("mrr_growth_pct"),
        round2(F.lit(100.0) * safe_div(F.col("churned_customers"), F.col("customers_start"))).alias("logo_churn_pct"),
        round2(F.lit(100.0) * safe_div(dollars(F.col("ch") + F.col("c")), s)).alias("gross_mrr_churn_pct"),
        round2(F.lit(100.0) * safe_div(dollars(F.col("ret")), s)).alias("net_revenue_retention_pct"),
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Logo and revenue retention of each cohort by months since its start."""
    rows = fact.filter(F.col("cohort_month").isNotNull() & (F.col("month") >= F.col("cohort_month"))).withColumn(
        "months_since_start", months_between_starts(F.col("cohort_month"), F.col("month"))
    )
    cells = rows.groupBy("cohort_month", "months_since_start").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("is_active_end").alias("retained_customers"),
        F.sum("ending_mrr_cents").alias("_mrr"),
    )
    # One row per cohort: bounded by the number of months in the history.
    sizes = cells.filter(F.col("months_since_start") == 0).select(
        F.col("cohort_month").alias("_cohort"),
        F.col("_rows").alias("cohort_customers"),
        F.col("_mrr").alias("_start_mrr"),
    )
    joined = cells.join(sizes, cells["cohort_month"] == sizes["_cohort"], "inner")
    return joined.select(
        "cohort_month",
        "months_since_start",
        "cohort_customers",
        "retained_customers",
        round2(F.lit(100.0) * safe_div(F.col("retained_customers"), F.col("cohort_customers"))).alias(
            "logo_retention_pct"
        ),
        round2(dollars(F.col("_start_mrr"))).alias("cohort_starting_mrr"),
        round2(dollars(F.col("_mrr"))).alias("cohort_mrr"),
        round2(F.lit(100.0) * safe_div(F.col("_mrr"), F.col("_start_mrr"))).alias("net_revenue_retention_pct"),
    )


def plan_summary(fact: DataFrame) -> DataFrame:
    """Paying customers, MRR, ARPA and share of MRR per month, tier and interval."""
    g = (
        fact.filter(F.col("is_active_end"))
        .groupBy("month", "plan_tier", "billing_interval")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("ending_mrr_cents").alias("_cents"))
    )
    month_total = F.sum("_cents").over(Window.partitionBy("month"))
    return g.select(
        "month",
        "plan_tier",
        "billing_interval",
        "customers",
        round2(dollars(F.col("_cents"))).alias("mrr"),
        round2(safe_div(dollars(F.col("_cents")), F.col("customers"))).alias("arpa"),
        round2(F.lit(100.0) * safe_div(F.col("_cents"), month_total)).alias("share_of_mrr_pct"),
    )


def churn_analysis(fact: DataFrame) -> DataFrame:
    """Churned customers and MRR per month, churn type, prior tier and interval."""
    return (
        fact.filter(F.col("movement_type") == "churn")
        .groupBy("month", "churn_type", "plan_tier", "billing_interval")
        .agg(F.count(F.lit(1)).alias("churned_customers"), F.sum("churned_mrr_cents").alias("_cents"))
        .select(
            "month",
            "churn_type",
            "plan_tier",
            "billing_interval",
            "churned_customers",
            round2(dollars(F.col("_cents"))).alias("churned_mrr"),
        )
    )


def customer_health(
    fact: DataFrame, dim_customer: DataFrame, fct_payments: DataFrame, fct_invoices: DataFrame
) -> DataFrame:
    """Health of every customer who ever paid, as of the latest month.

    Every input is reduced to one row per customer before the joins, so a
    customer with a very large share of invoices or charges costs one row.
    """
    report = fact.agg(F.max("month").alias("_r")).select(
        "_r", F.date_sub(F.add_months(F.col("_r"), 1), 90).alias("_risk_from")
    )
    report = F.broadcast(report)
    with_r = fact.crossJoin(report)
    per_customer = with_r.groupBy("customer_id").agg(
        F.count_if("is_active_end").alias("tenure_months"),
        F.bool_or(
            (F.col("movement_type") == "contraction") & (F.col("month") > F.add_months(F.col("_r"), -3))
        ).alias("_recent_contraction"),
        F.max_by(
            F.struct("cohort_month", "plan_tier", "billing_interval", "ending_mrr_cents", "has_past_due_subscription"),
            F.when(F.col("month") == F.col("_r"), F.col("month")),
        ).alias("_at_r"),
        F.max(F.when(F.col("month") == F.col("_r"), F.lit(True))).alias("_has_r"),
    )
    latest = per_customer.filter(F.col("_has_r") & F.col("_at_r.cohort_month").isNotNull())
    payments = (
        fct_payments.filter(F.col("customer_id").isNotNull())
        .crossJoin(report)
        .groupBy(F.col("customer_id").alias("_pcid"))
        .agg(
            F.count_if((F.col("charge_status") == "failed") & (F.col("created_at") >= F.col("_risk_from"))).alias(
                "_failed"
            ),
            F.sum("net_collected_cents").alias("_collected"),
        )
    )
    invoices = (
        fct_invoices.filter(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("_icid"))
        .agg(
            F.max_by("invoice_status", F.struct(F.col("created_at"), F.col("invoice_id"))).alias(
                "last_invoice_status"
            )
        )
    )
    customers = dim_customer.select(
        F.col("customer_id").alias("_dcid"), "customer_name", "country", "industry", "employee_band"
    )
    j = (
        latest.join(customers, latest["customer_id"] == customers["_dcid"], "inner")
        .join(payments, F.col("customer_id") == F.col("_pcid"), "left")
        .join(invoices, F.col("customer_id") == F.col("_icid"), "left")
    )
    failed = F.coalesce(F.col("_failed"), F.lit(0)).cast("bigint")
    current = F.col("_at_r.ending_mrr_cents")
    status = (
        F.when(current == 0, F.lit("churned"))
        .when(
            F.coalesce(F.col("_at_r.has_past_due_subscription"), F.lit(False))
            | (failed >= 2)
            | F.coalesce(F.col("_recent_contraction"), F.lit(False)),
            F.lit("at risk"),
        )
        .otherwise(F.lit("healthy"))
    )
    return j.select(
        "customer_id",
        "customer_name",
        "country",
        "industry",
        "employee_band",
        F.col("_at_r.cohort_month").alias("cohort_month"),
        F.col("_at_r.plan_tier").alias("plan_tier"),
        F.col("_at_r.billing_interval").alias("billing_interval"),
        round2(dollars(current)).alias("current_mrr"),
        F.col("tenure_months").cast("bigint").alias("tenure_months"),
        failed.alias("failed_payments_90d"),
        "last_invoice_status",
        round2(dollars(F.coalesce(F.col("_collected"), F.lit(0)))).alias("lifetime_collected"),
        status.alias("health_status"),
    )
