"""Named jobs: each takes a Spark session and the folder of raw tables.

Jobs over the same folder in one session share one ``Warehouse``, so layers
used by many jobs (history and the monthly fact) are computed once and kept.
Call ``release`` when the raw tables were loaded again, or to free the space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import forecast, integrity, metrics, payments, quality, reconciliation, restatement, staging, trials, validation
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.folders import new_folder
from ledgerline.sources.raw import read_raw_tables


_WAREHOUSES: dict[tuple[str, str], Warehouse] = {}


def warehouse(spark: SparkSession, path: str) -> Warehouse:
    """The session's warehouse over ``<path>/raw_<object>.parquet``."""
    key = (spark.sparkContext.applicationId, path.rstrip("/"))
    if key not in _WAREHOUSES:
        _WAREHOUSES[key] = Warehouse.from_parquet(spark, path, persist=True)
    return _WAREHOUSES[key]


def release(spark: SparkSession, path: str) -> None:
    """Forget what is kept of ``path``; the next job reads its raw tables anew."""
    found = _WAREHOUSES.pop((spark.sparkContext.applicationId, path.rstrip("/")), None)
    if found:
        found.release()


def _layer(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job that returns one layer of the warehouse."""

    def job(spark: SparkSession, path: str) -> DataFrame:
        return getattr(warehouse(spark, path), name)

    return job


latest_raw_objects = _layer("latest_raw_objects")
stg_customers = _layer("stg_customers")
stg_products = _layer("stg_products")
stg_prices = _layer("stg_prices")
stg_subscriptions = _layer("stg_subscriptions")
stg_events = _layer("stg_events")
stg_invoices = _layer("stg_invoices")
stg_charges = _layer("stg_charges")
stg_refunds = _layer("stg_refunds")
subscriptions_without_events = _layer("subscriptions_without_events")
subscription_versions = _layer("subscription_versions")
subscription_history = _layer("subscription_history")
customer_month_spine = _layer("customer_month_spine")
state_at_month_end = _layer("state_at_month_end")
customer_months = _layer("customer_months")
dim_customer = _layer("dim_customer")
dim_plan = _layer("dim_plan")
dim_date = _layer("dim_date")
customer_mrr_monthly = _layer("customer_mrr_monthly")
fct_invoices = _layer("fct_invoices")
fct_payments = _layer("fct_payments")
mrr_bridge = _layer("mrr_bridge")
cohort_retention = _layer("cohort_retention")
plan_summary = _layer("plan_summary")
churn_analysis = _layer("churn_analysis")
customer_health = _layer("customer_health")
metrics_monthly = _layer("metrics_monthly")


def metrics_last_n(spark: SparkSession, path: str, n: int = 12) -> DataFrame:
    return warehouse(spark, path).metrics_last_n(n)


metrics_by_plan = _layer("metrics_by_plan")
metrics_by_movement = _layer("metrics_by_movement")


def metric_query(
    spark: SparkSession,
    path: str,
    metrics=("total_mrr", "paying_customers", "gross_mrr_churn_rate"),
    dimensions=("month", "plan_tier"),
    last_n: int | None = 12,
) -> DataFrame:
    """Any metrics by any dimensions at monthly grain; defaults show a tier breakdown."""
    return warehouse(spark, path).metric_query(metrics, dimensions, last_n)


approx_customer_counts = _layer("approx_customer_counts")
report_kpis = _layer("report_kpis")
report_movements = _layer("report_movements")
report_rates = _layer("report_rates")
report_cohort_heatmap = _layer("report_cohort_heatmap")
report_retention_curve = _layer("report_retention_curve")
report_plans_by_tier = _layer("report_plans_by_tier")
report_interval_mix = _layer("report_interval_mix")
report_latest_plans = _layer("report_latest_plans")
report_churn_by_type = _layer("report_churn_by_type")
report_churn_by_tier = _layer("report_churn_by_tier")
report_at_risk = _layer("report_at_risk")
report_at_risk_summary = _layer("report_at_risk_summary")


# data quality
def dq_unique(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_unique(warehouse(spark, path))


def dq_not_null(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_not_null(warehouse(spark, path))


def dq_accepted_values(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_accepted_values(warehouse(spark, path))


def dq_relationships(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_relationships(warehouse(spark, path))


def dq_one_current_version(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_one_current_version(warehouse(spark, path).subscription_history)


def dq_single_item(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_single_item(warehouse(spark, path).subscription_history)


def dq_no_gaps(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_no_gaps(warehouse(spark, path).customer_mrr_monthly)


def dq_positive_movements(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_positive_movements(warehouse(spark, path).customer_mrr_monthly)


def dq_bridge_reconciles(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_bridge_reconciles(warehouse(spark, path).customer_mrr_monthly)


def dq_cohort_month_zero(spark: SparkSession, path: str) -> DataFrame:
    return quality.dq_cohort_month_zero(warehouse(spark, path).cohort_retention)


def dq_current_version(spark: SparkSession, path: str) -> DataFrame:
    w = warehouse(spark, path)
    return quality.dq_current_version(w.subscription_history, w.stg_subscriptions)


def dq_metric_agreement(spark: SparkSession, path: str) -> DataFrame:
    w = warehouse(spark, path)
    return quality.dq_metric_agreement(w.mrr_bridge, w.metrics_monthly)


# integrity and history
def dq_orphans(spark: SparkSession, path: str) -> DataFrame:
    w = warehouse(spark, path)
    return integrity.dq_orphans(w.stg_subscriptions, w.stg_customers, w.stg_prices)


def dq_event_order(spark: SparkSession, path: str) -> DataFrame:
    return integrity.dq_event_order(warehouse(spark, path).subscription_events)


def dq_created_event(spark: SparkSession, path: str) -> DataFrame:
    return integrity.dq_created_event(warehouse(spark, path).subscription_events)


def dq_last_snapshot(spark: SparkSession, path: str) -> DataFrame:
    w = warehouse(spark, path)
    return integrity.dq_last_snapshot(staging.stg_subscriptions_with_payload(w.raw["subscriptions"]), staging.subscription_events(w.raw["events"], text=True))


def dq_paid_has_charge(spark: SparkSession, path: str) -> DataFrame:
    w = warehouse(spark, path)
    return integrity.dq_paid_has_charge(w.stg_invoices, w.stg_charges)


def lifecycle_paths(spark: SparkSession, path: str) -> DataFrame:
    w = warehouse(spark, path)
    return integrity.lifecycle_paths(w.stg_subscriptions, w.subscription_versions)


def status_counts(spark: SparkSession, path: str) -> DataFrame:
    return integrity.status_counts(warehouse(spark, path).stg_subscriptions)


def invoice_expected(spark: SparkSession, path: str) -> DataFrame:
    w = warehouse(spark, path)
    return integrity.invoice_expected(w.stg_invoices, w.subscription_versions)


def billing_periods(spark: SparkSession, path: str) -> DataFrame:
    return integrity.billing_periods(warehouse(spark, path).stg_subscriptions)


def validate_raw(spark: SparkSession, path: str) -> DataFrame:
    """Every broken rule; the failing lines stay in a new ``quarantine-*`` table of the shared folder."""
    return validation.validate_raw(read_raw_tables(spark, path), new_folder(spark, "quarantine"))


def metrics_by_quarter(spark: SparkSession, path: str) -> DataFrame:
    return metrics.metrics_by_quarter(warehouse(spark, path).customer_mrr_monthly)


def subscription_fields(spark: SparkSession, path: str) -> DataFrame:
    raw = read_raw_tables(spark, path)
    return staging.subscription_snapshots(raw["subscriptions"], raw["events"])


def payment_recovery(spark: SparkSession, path: str) -> DataFrame:
    return payments.payment_recovery(warehouse(spark, path).stg_charges)


def deferred_revenue(spark: SparkSession, path: str) -> DataFrame:
    return payments.deferred_revenue(warehouse(spark, path).stg_invoices)


def mrr_restatement(spark: SparkSession, path: str, cutoff: str = restatement.CUTOFF) -> DataFrame:
    """Reported customer months that changed since ``cutoff``."""
    w = warehouse(spark, path)
    return restatement.mrr_restatement(spark, w.raw, w.customer_mrr_monthly, cutoff)


def churn_forecast(spark: SparkSession, path: str) -> DataFrame:
    w = warehouse(spark, path)
    return forecast.churn_forecast(w.customer_mrr_monthly, w.subscription_history, w.report_end)


def receivables_aging(spark: SparkSession, path: str) -> DataFrame:
    w = warehouse(spark, path)
    return payments.receivables_aging(w.stg_invoices, w.stg_charges)


def trial_conversion(spark: SparkSession, path: str) -> DataFrame:
    w = warehouse(spark, path)
    return trials.trial_conversion(w.subscription_versions, w.dim_plan)


def cash_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    w = warehouse(spark, path)
    return reconciliation.cash_reconciliation(w.stg_invoices, w.stg_charges, w.stg_refunds)


def unbilled_service(spark: SparkSession, path: str) -> DataFrame:
    w = warehouse(spark, path)
    return reconciliation.unbilled_service(w.subscription_versions, w.stg_invoices)


def mrr_drivers(spark: SparkSession, path: str) -> DataFrame:
    return reconciliation.mrr_drivers(warehouse(spark, path).subscription_history)
