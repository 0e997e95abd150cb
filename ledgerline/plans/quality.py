"""Data-quality checks.  Each returns the violating rows; an empty result passes.

Generic checks (unique, not null, accepted values, relationships) are
declared as lists and run as one aggregate per table, so each table is read
once however many of its columns are checked.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.warehouse import Warehouse

# (table, column) pairs whose non-null values must be unique.
UNIQUE_CHECKS = (
    ("stg_customers", "customer_id"),
    ("stg_products", "product_id"),
    ("stg_prices", "price_id"),
    ("stg_subscriptions", "subscription_id"),
    ("stg_invoices", "invoice_id"),
    ("stg_charges", "charge_id"),
    ("stg_refunds", "refund_id"),
    ("stg_events", "event_id"),
    ("dim_customer", "customer_id"),
    ("dim_plan", "price_id"),
    ("dim_date", "date_day"),
    ("subscription_history", "subscription_version_id"),
    ("customer_mrr_monthly", "customer_month_id"),
    ("fct_invoices", "invoice_id"),
    ("fct_payments", "charge_id"),
    ("mrr_bridge", "month"),
    ("customer_health", "customer_id"),
)

# Columns that must never be NULL: every unique key plus these.
NOT_NULL_CHECKS = UNIQUE_CHECKS + (
    ("stg_subscriptions", "customer_id"),
    ("dim_plan", "plan_tier"),
    ("subscription_history", "subscription_id"),
    ("customer_mrr_monthly", "customer_id"),
    ("customer_mrr_monthly", "movement_type"),
    ("fct_payments", "net_collected_cents"),
    ("plan_summary", "plan_tier"),
    ("cohort_retention", "cohort_month"),
    ("cohort_retention", "logo_retention_pct"),
    ("churn_analysis", "churn_type"),
)

# Allowed values per (table, column); NULL always passes.
ACCEPTED_VALUES = (
    ("stg_prices", "billing_interval", ("month", "year")),
    ("stg_charges", "charge_status", ("succeeded", "failed", "pending")),
    (
        "subscription_history",
        "status",
        ("trialing", "active", "past_due", "canceled", "unpaid", "incomplete", "incomplete_expired", "paused"),
    ),
    ("customer_mrr_monthly", "movement_type", ("new", "expansion", "contraction", "churn", "reactivation", "none")),
    ("customer_mrr_monthly", "churn_type", ("voluntary", "involuntary")),
    ("fct_invoices", "invoice_status", ("draft", "open", "paid", "uncollectible", "void")),
    ("plan_summary", "plan_tier", ("starter", "growth", "scale")),
    ("churn_analysis", "churn_type", ("voluntary", "involuntary")),
    ("customer_health", "health_status", ("healthy", "at risk", "churned")),
)

# (child table, child column, parent table, parent column).
RELATIONSHIPS = (
    ("stg_subscriptions", "customer_id", "stg_customers", "customer_id"),
    ("subscription_history", "subscription_id", "stg_subscriptions", "subscription_id"),
    ("customer_mrr_monthly", "customer_id", "dim_customer", "customer_id"),
)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def dq_unique(w: Warehouse) -> DataFrame:
    """Every value that a key holds more than once.

    NULLs are left out by the count: a filter would be moved below the
    grouping, to the raw lines, and have each of them parsed twice.
    """
    w = w.reading_few_columns()
    parts = []
    for table, column in UNIQUE_CHECKS:
        df = w.rows_of(table)
        parts.append(
            df.groupBy(column)
            .agg(F.count(column).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(
                F.lit(table).alias("check_table"),
                F.lit(column).alias("check_column"),
                F.col(column).cast("string").alias("value"),
                "occurrences",
            )
        )
    return _union(parts)


def dq_not_null(w: Warehouse) -> DataFrame:
    by_table: dict[str, list[str]] = {}
    for table, column in NOT_NULL_CHECKS:
        by_table.setdefault(table, [])
        if column not in by_table[table]:
            by_table[table].append(column)
    parts = []
    for table, columns in by_table.items():
        counts = w.rows_of(table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        long = counts.unpivot([], columns, "check_column", "null_rows")
        parts.append(
            long.filter(F.col("null_rows") > 0).select(
                F.lit(table).alias("check_table"), "check_column", F.col("null_rows").cast("bigint")
            )
        )
    return _union(parts)


def dq_accepted_values(w: Warehouse) -> DataFrame:
    parts = []
    for table, column, allowed in ACCEPTED_VALUES:
        df = getattr(w, table)
        parts.append(
            df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(table).alias("check_table"),
                F.lit(column).alias("check_column"),
                F.col(column).cast("string").alias("value"),
                "rows",
            )
        )
    return _union(parts)


def dq_relationships(w: Warehouse) -> DataFrame:
    parts = []
    for child, ccol, parent, pcol in RELATIONSHIPS:
        c = getattr(w, child).filter(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("_v")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        p = getattr(w, parent).select(F.col(pcol).alias("_p")).filter(F.col("_p").isNotNull()).distinct()
        parts.append(
            c.join(p, c["_v"] == p["_p"], "left_anti").select(
                F.lit(child).alias("check_table"),
                F.lit(ccol).alias("check_column"),
                F.col("_v").cast("string").alias("value"),
                "rows",
            )
        )
    return _union(parts)


def dq_one_current_version(history: DataFrame) -> DataFrame:
    return (
        history.groupBy("subscription_id")
        .agg(F.count_if("is_current").alias("current_versions"))
        .filter(F.col("current_versions") != 1)
    )


def dq_single_item(history: DataFrame) -> DataFrame:
    return history.filter(F.col("item_count") != 1).select("subscription_version_id", "subscription_id", "item_count")


def dq_no_gaps(fact: DataFrame) -> DataFrame:
    w = Window.partitionBy("customer_id").orderBy("month")
    prior = fact.select(
        "customer_id",
        "month",
        "starting_mrr_cents",
        F.lag("ending_mrr_cents").over(w).alias("prior_ending"),
        F.lag("month").over(w).alias("prior_month"),
    )
    return prior.filter(
        F.col("prior_month").isNotNull()
        & (
            (F.col("starting_mrr_cents") != F.col("prior_ending"))
            | (F.col("prior_month") != F.add_months(F.col("month"), -1))
        )
    )


def dq_positive_movements(fact: DataFrame) -> DataFrame:
    cols = ["new_mrr_cents", "expansion_mrr_cents", "contraction_mrr_cents", "churned_mrr_cents", "reactivation_mrr_cents"]
    return fact.filter(reduce(lambda a, b: a | b, [F.col(c) < 0 for c in cols])).select("customer_id", "month", *cols)


def dq_bridge_reconciles(fact: DataFrame) -> DataFrame:
    movements = (
        F.col("new_mrr_cents")
        + F.col("expansion_mrr_cents")
        + F.col("reactivation_mrr_cents")
        - F.col("contraction_mrr_cents")
        - F.col("churned_mrr_cents")
    )
    return (
        fact.groupBy("month")
        .agg(
            F.sum("starting_mrr_cents").cast("bigint").alias("starting"),
            F.sum(movements).cast("bigint").alias("movements"),
            F.sum("ending_mrr_cents").cast("bigint").alias("ending"),
        )
        .filter(F.col("starting") + F.col("movements") != F.col("ending"))
    )


def dq_cohort_month_zero(cohorts: DataFrame) -> DataFrame:
    return cohorts.filter(
        (F.col("months_since_start") == 0)
        & ((F.col("logo_retention_pct") != 100.0) | (F.col("net_revenue_retention_pct") != 100.0))
    )


def dq_current_version(history: DataFrame, stg_subscriptions: DataFrame) -> DataFrame:
    cur = history.filter(F.col("is_current")).select("subscription_id", "status", "price_id", "quantity")
    sub = stg_subscriptions.select(
        F.col("subscription_id").alias("_sid"),
        F.col("status").alias("_status"),
        F.col("price_id").alias("_price_id"),
        F.col("quantity").alias("_quantity"),
    )
    j = cur.join(sub, cur["subscription_id"] == sub["_sid"], "inner")
    differs = (
        (F.col("status") != F.col("_status"))
        | (F.col("price_id") != F.col("_price_id"))
        | (F.col("quantity") != F.col("_quantity"))
    )
    return j.filter(F.coalesce(differs, F.lit(False))).select("subscription_id")


def dq_metric_agreement(bridge: DataFrame, metrics_monthly: DataFrame) -> DataFrame:
    """Latest-month MRR, paying customers and gross churn: mart against metric layer."""
    latest = bridge.agg(F.max("month").alias("_m"))
    b = bridge.join(F.broadcast(latest), F.col("month") == F.col("_m"), "inner").select(
        "month",
        F.col("ending_mrr").alias("b_mrr"),
        F.col("customers_end").cast("double").alias("b_cust"),
        (F.col("gross_mrr_churn_pct") / F.lit(100.0)).alias("b_churn"),
    )
    m = metrics_monthly.select(
        F.col("month").alias("_month"),
        F.col("total_mrr").alias("m_mrr"),
        F.col("paying_customers").cast("double").alias("m_cust"),
        F.col("gross_mrr_churn_rate").alias("m_churn"),
    )
    j = b.join(m, b["month"] == m["_month"], "left")
    pairs = j.select(
        F.explode(
            F.array(
                F.struct(F.lit("total_mrr").alias("metric"), F.col("b_mrr").alias("mart_value"), F.col("m_mrr").alias("metric_value")),
                F.struct(F.lit("paying_customers").alias("metric"), F.col("b_cust").alias("mart_value"), F.col("m_cust").alias("metric_value")),
                F.struct(F.lit("gross_mrr_churn_rate").alias("metric"), F.col("b_churn").alias("mart_value"), F.col("m_churn").alias("metric_value")),
            )
        ).alias("p")
    ).select("p.*")
    one_null = F.col("mart_value").isNull() != F.col("metric_value").isNull()
    far = F.abs(F.col("mart_value") - F.col("metric_value")) > 0.01
    return pairs.filter(one_null | F.coalesce(far, F.lit(False)))
