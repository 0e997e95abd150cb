"""Report queries over the marts, as a dashboard asks them.

Each report reads a mart that already has one row per month (or per month
and plan), so the inputs are small and bounded by the history's span; the
month-over-month windows without partition therefore run on tens of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import safe_div


def report_kpis(bridge: DataFrame) -> DataFrame:
    """Headline KPIs per month with change against the previous month, newest first."""
    w = Window.orderBy("month")

    def prev(c: str):
        return F.lag(c).over(w)

    return bridge.select(
        "month",
        "ending_mrr",
        "arr",
        "customers_end",
        "arpa",
        (F.col("logo_churn_pct") / F.lit(100.0)).alias("logo_churn"),
        (F.col("net_revenue_retention_pct") / F.lit(100.0)).alias("nrr"),
        (safe_div(F.col("ending_mrr"), prev("ending_mrr")) - F.lit(1.0)).alias("mrr_change"),
        (F.col("customers_end") - prev("customers_end")).cast("bigint").alias("customer_change"),
        (safe_div(F.col("arpa"), prev("arpa")) - F.lit(1.0)).alias("arpa_change"),
        ((F.col("logo_churn_pct") - prev("logo_churn_pct")) / F.lit(100.0)).alias("churn_change"),
        ((F.col("net_revenue_retention_pct") - prev("net_revenue_retention_pct")) / F.lit(100.0)).alias(
            "nrr_change"
        ),
    ).orderBy(F.col("month").desc())


def report_movements(bridge: DataFrame) -> DataFrame:
    """The bridge as five signed series: New, Expansion, Reactivation, Contraction, Churn."""
    signed = bridge.select(
        "month",
        F.col("new_mrr").alias("New"),
        F.col("expansion_mrr").alias("Expansion"),
        F.col("reactivation_mrr").alias("Reactivation"),
        (-F.col("contraction_mrr")).alias("Contraction"),
        (-F.col("churned_mrr")).alias("Churn"),
    )
    return signed.unpivot(
        "month", ["New", "Expansion", "Reactivation", "Contraction", "Churn"], "movement", "amount"
    )


def report_rates(bridge: DataFrame) -> DataFrame:
    return bridge.select(
        "month",
        (F.col("logo_churn_pct") / F.lit(100.0)).alias("logo_churn"),
        (F.col("gross_mrr_churn_pct") / F.lit(100.0)).alias("gross_revenue_churn"),
        (F.col("net_revenue_retention_pct") / F.lit(100.0)).alias("net_revenue_retention"),
    )


def report_cohort_heatmap(cohorts: DataFrame) -> DataFrame:
    """Latest 24 cohorts over their first 12 months, cohort labelled ``yyyy-MM``."""
    latest = F.broadcast(cohorts.agg(F.max("cohort_month").alias("_latest")))
    return (
        cohorts.crossJoin(latest)
        .filter(
            (F.col("cohort_month") >= F.add_months(F.col("_latest"), -23)) & (F.col("months_since_start") <= 12)
        )
        .select(
            F.date_format("cohort_month", "yyyy-MM").alias("cohort"),
            "months_since_start",
            "cohort_customers",
            (F.col("logo_retention_pct") / F.lit(100.0)).alias("logo_retention"),
            (F.col("net_revenue_retention_pct") / F.lit(100.0)).alias("net_revenue_retention"),
        )
    )


def report_retention_curve(cohorts: DataFrame) -> DataFrame:
    """Size-weighted retention by months since start, up to 24."""
    return (
        cohorts.filter(F.col("months_since_start") <= 24)
        .groupBy("months_since_start")
        .agg(
            safe_div(F.sum("retained_customers"), F.sum("cohort_customers")).alias("logo_retention"),
            safe_div(F.sum("cohort_mrr"), F.sum("cohort_starting_mrr")).alias("net_revenue_retention"),
        )
    )


def report_plans_by_tier(plans: DataFrame) -> DataFrame:
    return (
        plans.groupBy("month", "plan_tier")
        .agg(F.sum("mrr").alias("mrr"), F.sum("customers").cast("bigint").alias("customers"))
        .withColumn("arpa", safe_div(F.col("mrr"), F.col("customers")))
    )


def report_interval_mix(plans: DataFrame) -> DataFrame:
    annual = F.col("billing_interval") == "year"
    return plans.groupBy("month").agg(
        safe_div(F.sum(F.when(annual, F.col("mrr"))), F.sum("mrr")).alias("annual_share_of_revenue"),
        safe_div(F.sum(F.when(annual, F.col("customers"))), F.sum("customers")).alias("annual_share_of_customers"),
    )


def report_latest_plans(plans: DataFrame) -> DataFrame:
    latest = F.broadcast(plans.agg(F.max("month").alias("_latest")))
    return (
        plans.join(latest, F.col("month") == F.col("_latest"), "inner")
        .select(
            "plan_tier",
            "billing_interval",
            "customers",
            "mrr",
            "arpa",
            (F.col("share_of_mrr_pct") / F.lit(100.0)).alias("share_of_mrr"),
        )
        .orderBy(F.col("mrr").desc())
    )


def report_churn_by_type(churn: DataFrame) -> DataFrame:
    return churn.groupBy("month", "churn_type").agg(
        F.sum("churned_mrr").alias("churned_mrr"), F.sum("churned_customers").cast("bigint").alias("churned_customers")
    )


def report_churn_by_tier(churn: DataFrame) -> DataFrame:
    """Churn of the latest twelve months per prior tier and churn type."""
    latest = F.broadcast(churn.agg(F.max("month").alias("_latest")))
    return (
        churn.crossJoin(latest)
        .filter(F.col("month") > F.add_months(F.col("_latest"), -12))
        .groupBy("plan_tier", "churn_type")
        .agg(
            F.sum("churned_customers").cast("bigint").alias("churned_customers"),
            F.sum("churned_mrr").alias("churned_mrr"),
        )
    )


def report_at_risk(health: DataFrame) -> DataFrame:
    return (
        health.filter(F.col("health_status") == "at risk")
        .select(
            "customer_id",
            "customer_name",
            "plan_tier",
            "billing_interval",
            "current_mrr",
            "tenure_months",
            "failed_payments_90d",
            "last_invoice_status",
            "country",
        )
        .orderBy(F.col("current_mrr").desc())
    )


def report_at_risk_summary(at_risk: DataFrame) -> DataFrame:
    return at_risk.agg(F.count(F.lit(1)).cast("bigint").alias("customers"), F.sum("current_mrr").alias("mrr"))
