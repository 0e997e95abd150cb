"""The whole run: raw tables to staging, history, facts and marts.

Staging and intermediate layers stay temporary views; dimensions, facts and
marts are written as parquet under stable layer folders
(``<out>/dimensions/...``, ``<out>/facts/...``, ``<out>/marts/...``) and
later layers read the written tables, which cuts lineage so a lost executor
never replays the whole pipeline.  The five marts are also exported as CSV,
and the data-quality checks run on the built tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import integrity, quality
from ledgerline.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING = (
    "stg_customers",
    "stg_products",
    "stg_prices",
    "stg_subscriptions",
    "stg_events",
    "stg_invoices",
    "stg_charges",
    "stg_refunds",
)
# Written layers in dependency order.
LAYERS = (
    ("dimensions", "dim_plan"),
    ("dimensions", "subscription_history"),
    ("dimensions", "dim_customer"),
    ("dimensions", "dim_date"),
    ("facts", "customer_mrr_monthly"),
    ("facts", "fct_invoices"),
    ("facts", "fct_payments"),
    ("marts", "mrr_bridge"),
    ("marts", "cohort_retention"),
    ("marts", "plan_summary"),
    ("marts", "churn_analysis"),
    ("marts", "customer_health"),
)
MARTS = tuple(name for layer, name in LAYERS if layer == "marts")
# Layers of one step don't read each other, so they are written side by side.
STEPS = (
    ("dim_plan",),
    ("subscription_history", "dim_customer", "fct_invoices", "fct_payments"),
    ("dim_date", "customer_mrr_monthly"),
    MARTS,
)


def side_by_side(spark: SparkSession, work: Callable[[str], int], names: Sequence[str]) -> dict[str, int]:
    """``work`` of every name, with its Spark jobs submitted together.

    One after the other, each job ends with a few long tasks while most cores
    wait; together, the tasks of the next job fill them.
    """
    with ThreadPoolExecutor(len(names)) as pool:
        # Each thread gets its own copy of the caller's job properties.
        running = {name: pool.submit(inheritable_thread_target(spark)(work), name) for name in names}
    return {name: job.result() for name, job in running.items()}


def keep_staging(w: Warehouse) -> list[DataFrame]:
    """Cache the staging tables for the run so each raw line is parsed once.

    Staging stays temporary: the cache lives only until the build ends, and a
    lost executor's blocks are recomputed from the raw tables.  Staged events
    are a projection of the cached subscription events, so they share it.
    """
    cached = []
    for name in ("subscription_events",) + tuple(n for n in STAGING if n != "stg_events"):
        df = getattr(w, name)
        if df.is_cached:  # kept by the warehouse for the whole session
            continue
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        setattr(w, name, df)
        cached.append(df)
    return cached


def run_checks(w: Warehouse) -> DataFrame:
    """One row per data-quality check: check, failing_rows (0 passes)."""
    checks = {
        "dq_unique": quality.dq_unique(w),
        "dq_not_null": quality.dq_not_null(w),
        "dq_accepted_values": quality.dq_accepted_values(w),
        "dq_relationships": quality.dq_relationships(w),
        "dq_one_current_version": quality.dq_one_current_version(w.subscription_history),
        "dq_single_item": quality.dq_single_item(w.subscription_history),
        "dq_no_gaps": quality.dq_no_gaps(w.customer_mrr_monthly),
        "dq_positive_movements": quality.dq_positive_movements(w.customer_mrr_monthly),
        "dq_bridge_reconciles": quality.dq_bridge_reconciles(w.customer_mrr_monthly),
        "dq_cohort_month_zero": quality.dq_cohort_month_zero(w.cohort_retention),
        "dq_current_version": quality.dq_current_version(w.subscription_history, w.stg_subscriptions),
        "dq_metric_agreement": quality.dq_metric_agreement(w.mrr_bridge, w.metrics_monthly),
        "dq_orphans": integrity.dq_orphans(w.stg_subscriptions, w.stg_customers, w.stg_prices),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("failing_rows")).select(F.lit(n).alias("check"), "failing_rows") for n, df in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_warehouse(w: Warehouse, out_dir: str, checks: bool = True) -> DataFrame:
    """Build every layer under ``out_dir`` (replacing earlier builds); rows per built table."""
    spark = w.spark
    out = out_dir.rstrip("/")
    layer_of = {name: layer for layer, name in LAYERS}

    def write(name: str) -> int:
        path = f"{out}/{layer_of[name]}/{name}"
        getattr(w, name).write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        setattr(w, name, written)
        if name in MARTS:
            written.write.mode("overwrite").option("header", True).csv(f"{out}/exports/{name}")
        return written.count()

    cached = keep_staging(w)
    for name in STAGING:
        getattr(w, name).createOrReplaceTempView(name)
    counts = side_by_side(spark, lambda name: w.rows_of(name).count(), STAGING)
    for step in STEPS:
        counts |= side_by_side(spark, write, step)
    if checks:
        results = run_checks(w)
        results.write.mode("overwrite").parquet(f"{out}/checks/results")
        failed = spark.read.parquet(f"{out}/checks/results").filter(F.col("failing_rows") > 0).collect()
        for row in failed:
            log.warning("data-quality check %s fails on %d rows", row["check"], row["failing_rows"])
    for df in cached:
        df.unpersist()
    order = [n for n in STAGING] + [n for _, n in LAYERS]
    result = spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")
    return result.orderBy(F.array_position(F.array(*[F.lit(n) for n in order]), F.col("table_name")))
