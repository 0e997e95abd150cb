"""The warehouse: every layer built lazily from the eight raw tables.

``Warehouse`` wires the layer functions together and memoises each layer's
DataFrame, so all consumers of a layer share one logical plan.  With
``persist`` the layers read by many consumers (the staging tables, which
hold the parsed JSON, subscription history and the monthly revenue fact) are
kept, so a session that asks many questions parses every raw line and
builds the history once.  Ids and amounts that follow from a single row are
left out of what is kept and added when read.  ``release`` gives that space back.
"""

from __future__ import annotations

import copy
import datetime as dt
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import dimensions, facts, history, marts, metrics, reports, staging
from ledgerline.sources.raw import RAW_OBJECTS, read_raw_tables


class Warehouse:
    """All layers over one set of raw tables (``{object: DataFrame}``)."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], persist: bool = False):
        missing = [o for o in RAW_OBJECTS if o not in raw]
        if missing:
            raise ValueError(f"raw tables missing for objects: {', '.join(missing)}")
        self.spark = spark
        self.raw = raw
        self._persist = persist
        self._kept: list[DataFrame] = []

    @classmethod
    def from_parquet(cls, spark: SparkSession, path: str, persist: bool = False) -> Warehouse:
        """Warehouse over ``<path>/raw_<object>.parquet``."""
        return cls(spark, read_raw_tables(spark, path), persist=persist)

    def _keep(self, df: DataFrame) -> DataFrame:
        if self._persist:
            self._kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def release(self) -> None:
        """Drop the kept layers; the warehouse must not be used afterwards."""
        while self._kept:
            self._kept.pop().unpersist()

    def reading_few_columns(self) -> Warehouse:
        """The same layers for work that reads few of their columns.

        Layers that are built already, the history and the monthly fact are
        shared. What else is needed is not kept, so that only the columns in
        use are read from the raw lines and moved.
        """
        self.subscription_history, self.customer_mrr_monthly  # built here, so that they are kept
        view = copy.copy(self)
        view._persist = False
        return view

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return self._keep(staging.stg_customers(self.raw["customers"]))

    @cached_property
    def stg_products(self) -> DataFrame:
        return self._keep(staging.stg_products(self.raw["products"]))

    @cached_property
    def stg_prices(self) -> DataFrame:
        return self._keep(staging.stg_prices(self.raw["prices"]))

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return self._keep(staging.stg_subscriptions(self.raw["subscriptions"]))

    @cached_property
    def subscription_events(self) -> DataFrame:
        return self._keep(staging.subscription_events(self.raw["events"]))

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stg_events(self.raw["events"])

    @cached_property
    def stg_invoices(self) -> DataFrame:
        return self._keep(staging.stg_invoices(self.raw["invoices"]))

    @cached_property
    def stg_charges(self) -> DataFrame:
        return self._keep(staging.stg_charges(self.raw["charges"]))

    @cached_property
    def stg_refunds(self) -> DataFrame:
        return self._keep(staging.stg_refunds(self.raw["refunds"]))

    def rows_of(self, name: str) -> DataFrame:
        """The rows of a layer for checks of keys and counts; of events without the JSON that their staging table adds."""
        return self.subscription_events if name == "stg_events" else getattr(self, name)

    @cached_property
    def latest_raw_objects(self) -> DataFrame:
        return staging.latest_raw_objects(self.raw)

    # history
    @cached_property
    def subscriptions_without_events(self) -> DataFrame:
        return history.subscriptions_without_events(self.stg_subscriptions, self.subscription_events)

    @cached_property
    def subscription_versions(self) -> DataFrame:
        return history.subscription_versions(self.stg_subscriptions, self.subscription_events)

    @cached_property
    def subscription_history(self) -> DataFrame:
        return history.with_version_id(self._keep(history.with_plan(self.subscription_versions, self.dim_plan)))

    @cached_property
    def report_end(self) -> DataFrame:
        """One row ``report_end``: the month of the latest version start.

        Computed once (a single global aggregate, collected as one date) and
        handed on as a one-row table, so the layers below read the history
        once for their own work instead of again for the end month.
        """
        value = history.report_end(self.subscription_history).first()["report_end"]
        return self.spark.range(1).select(F.lit(value).cast("date").alias("report_end"))

    @cached_property
    def customer_month_spine(self) -> DataFrame:
        return history.customer_month_spine(self.subscription_history, end=self.report_end)

    @cached_property
    def state_at_month_end(self) -> DataFrame:
        return history.state_at_month_end(self.subscription_history, self.customer_month_spine, end=self.report_end)

    @cached_property
    def customer_months(self) -> DataFrame:
        return history.customer_months(self.subscription_history, self.customer_month_spine, end=self.report_end)

    # dimensions
    @cached_property
    def dim_plan(self) -> DataFrame:
        return dimensions.dim_plan(self.stg_prices, self.stg_products)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.stg_customers, self.stg_subscriptions)

    @cached_property
    def dim_date(self) -> DataFrame:
        """Calendar covering whole years from the first version to the report end."""
        bounds = self.subscription_history.agg(
            F.make_date(F.year(F.min("valid_from")), F.lit(1), F.lit(1)).alias("start"),
            F.make_date(F.year(F.max("valid_from")), F.lit(12), F.lit(31)).alias("end"),
        )
        return dimensions.dim_date_between(bounds)

    # facts
    @cached_property
    def customer_mrr_monthly(self) -> DataFrame:
        return facts.with_amounts(self._keep(facts.classified_months(self.customer_months)))

    @cached_property
    def fct_invoices(self) -> DataFrame:
        return facts.fct_invoices(self.stg_invoices)

    @cached_property
    def fct_payments(self) -> DataFrame:
        return facts.fct_payments(self.stg_charges, self.stg_refunds)

    # marts
    @cached_property
    def mrr_bridge(self) -> DataFrame:
        return marts.mrr_bridge(self.customer_mrr_monthly)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return marts.cohort_retention(self.customer_mrr_monthly)

    @cached_property
    def plan_summary(self) -> DataFrame:
        return marts.plan_summary(self.customer_mrr_monthly)

    @cached_property
    def churn_analysis(self) -> DataFrame:
        return marts.churn_analysis(self.customer_mrr_monthly)

    @cached_property
    def customer_health(self) -> DataFrame:
        return marts.customer_health(self.customer_mrr_monthly, self.dim_customer, self.fct_payments, self.fct_invoices)

    # metrics
    @cached_property
    def metrics_monthly(self) -> DataFrame:
        return metrics.metrics_monthly(self.customer_mrr_monthly)

    def metrics_last_n(self, n: int = 12) -> DataFrame:
        return metrics.metrics_last_n(self.customer_mrr_monthly, n)

    @cached_property
    def metrics_by_plan(self) -> DataFrame:
        return metrics.metrics_by_plan(self.customer_mrr_monthly)

    @cached_property
    def metrics_by_movement(self) -> DataFrame:
        return metrics.metrics_by_movement(self.customer_mrr_monthly)

    def metric_query(self, names, dimensions=("month",), last_n: int | None = None) -> DataFrame:
        return metrics.metric_query(self.customer_mrr_monthly, names, dimensions, last_n)

    @cached_property
    def approx_customer_counts(self) -> DataFrame:
        return metrics.approx_customer_counts(self.customer_mrr_monthly)

    # reports
    @cached_property
    def report_kpis(self) -> DataFrame:
        return reports.report_kpis(self.mrr_bridge)

    @cached_property
    def report_movements(self) -> DataFrame:
        return reports.report_movements(self.mrr_bridge)

    @cached_property
    def report_rates(self) -> DataFrame:
        return reports.report_rates(self.mrr_bridge)

    @cached_property
    def report_cohort_heatmap(self) -> DataFrame:
        return reports.report_cohort_heatmap(self.cohort_retention)

    @cached_property
    def report_retention_curve(self) -> DataFrame:
        return reports.report_retention_curve(self.cohort_retention)

    @cached_property
    def report_plans_by_tier(self) -> DataFrame:
        return reports.report_plans_by_tier(self.plan_summary)

    @cached_property
    def report_interval_mix(self) -> DataFrame:
        return reports.report_interval_mix(self.plan_summary)

    @cached_property
    def report_latest_plans(self) -> DataFrame:
        return reports.report_latest_plans(self.plan_summary)

    @cached_property
    def report_churn_by_type(self) -> DataFrame:
        return reports.report_churn_by_type(self.churn_analysis)

    @cached_property
    def report_churn_by_tier(self) -> DataFrame:
        return reports.report_churn_by_tier(self.churn_analysis)

    @cached_property
    def report_at_risk(self) -> DataFrame:
        return reports.report_at_risk(self.customer_health)

    @cached_property
    def report_at_risk_summary(self) -> DataFrame:
        return reports.report_at_risk_summary(self.report_at_risk)
