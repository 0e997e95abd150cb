"""Semantic metric layer over the monthly revenue fact.

Measures are aggregates of fact columns; metrics are simple (one measure),
filtered (a measure restricted by a condition), derived (an expression of
other metrics) or ratios.  A metric's condition lives inside its aggregate
(``count(DISTINCT CASE WHEN ...)``), never in a WHERE clause, so asking for
several metrics together never changes any one of them.  A whole query is
one ``groupBy(dimensions).agg(...)`` over the fact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import safe_div

# Dimensions a metric query may group by; ``month`` is the time dimension.
DIMENSIONS = ("month", "plan_tier", "billing_interval", "movement_type", "churn_type")


@dataclass(frozen=True)
class Metric:
    """One metric: ``kind`` is simple, count_distinct, derived or ratio."""

    name: str
    kind: str
    column: str | None = None
    condition: str | None = None
    inputs: tuple[str, ...] = field(default_factory=tuple)
    expr: str | None = None


def _cond(name: str) -> Column:
    conditions = {
        "paying": F.col("ending_mrr_cents") > 0,
        "starting": F.col("starting_mrr_cents") > 0,
        "churned": F.col("movement_type") == "churn",
    }
    return conditions[name]


# The eighteen metrics.
METRICS: dict[str, Metric] = {
    m.name: m
    for m in (
        Metric("total_mrr", "simple", "ending_mrr_cents"),
        Metric("arr", "derived", inputs=("total_mrr",), expr="times12"),
        Metric("starting_mrr_total", "simple", "starting_mrr_cents"),
        Metric("new_mrr_total", "simple", "new_mrr_cents"),
        Metric("expansion_mrr_total", "simple", "expansion_mrr_cents"),
        Metric("contraction_mrr_total", "simple", "contraction_mrr_cents"),
        Metric("churned_mrr_total", "simple", "churned_mrr_cents"),
        Metric("reactivation_mrr_total", "simple", "reactivation_mrr_cents"),
        Metric("net_new_mrr_total", "simple", "net_new_mrr_cents"),
        Metric("retained_mrr_total", "simple", "retained_mrr_cents"),
        Metric("paying_customers", "count_distinct", "customer_id", condition="paying"),
        Metric("starting_customers", "count_distinct", "customer_id", condition="starting"),
        Metric("churned_customers", "count_distinct", "customer_id", condition="churned"),
        Metric("arpa", "ratio", inputs=("total_mrr", "paying_customers")),
        Metric("logo_churn_rate", "ratio", inputs=("churned_customers", "starting_customers")),
        Metric("lost_mrr_total", "derived", inputs=("churned_mrr_total", "contraction_mrr_total"), expr="sum"),
        Metric("gross_mrr_churn_rate", "ratio", inputs=("lost_mrr_total", "starting_mrr_total")),
        Metric("net_revenue_retention", "ratio", inputs=("retained_mrr_total", "starting_mrr_total")),
        Metric("customer_count", "count_distinct", "customer_id"),
    )
}

ALL_METRICS = tuple(n for n in METRICS if n != "customer_count")
HEADLINE_METRICS = (
    "total_mrr",
    "net_new_mrr_total",
    "paying_customers",
    "arpa",
    "logo_churn_rate",
    "net_revenue_retention",
)


def _needed(names: Sequence[str]) -> list[str]:
    """``names`` plus every metric they depend on, dependencies first."""
    out: list[str] = []

    def visit(n: str) -> None:
        if n in out:
            return
        if n not in METRICS:
            raise ValueError(f"unknown metric {n!r}; known: {sorted(METRICS)}")
        for i in METRICS[n].inputs:
            visit(i)
        out.append(n)

    for n in names:
        visit(n)
    return out


def _with_derived(out: DataFrame, names: Sequence[str]) -> DataFrame:
    """``out`` with the derived metrics and ratios among ``names``, dependencies first."""
    for n in names:
        m = METRICS[n]
        if m.kind == "derived":
            if m.expr == "times12":
                out = out.withColumn(n, F.col(m.inputs[0]) * F.lit(12.0))
            else:
                out = out.withColumn(n, sum((F.col(i) for i in m.inputs[1:]), F.col(m.inputs[0])))
        elif m.kind == "ratio":
            out = out.withColumn(n, safe_div(F.col(m.inputs[0]), F.col(m.inputs[1])))
    return out


def metric_query(
    fact: DataFrame,
    metrics: Sequence[str] = ALL_METRICS,
    dimensions: Sequence[str] = ("month",),
    last_n: int | None = None,
) -> DataFrame:
    """Metrics by dimensions at monthly grain, optionally over the latest ``last_n`` months.

    Sums are cents / 100 as double, not rounded; ratios are fractions and
    NULL on a zero denominator.
    """
    for d in dimensions:
        if d not in DIMENSIONS:
            raise ValueError(f"unknown dimension {d!r}; known: {DIMENSIONS}")
    needed = _needed(metrics)
    rows = fact
    if last_n is not None:
        # The latest months form a small set (bounded by the history's span).
        months = fact.select("month").distinct()
        recent = months.withColumn("_rank", F.dense_rank().over(Window.orderBy(F.col("month").desc())))
        recent = recent.filter(F.col("_rank") <= last_n).select(F.col("month").alias("_m"))
        rows = fact.join(F.broadcast(recent), fact["month"] == F.col("_m"), "left_semi")
    # The fact holds one row per (customer_id, month): with month among the
    # dimensions a customer occurs at most once per group, so a filtered
    # count of non-null ids is the exact distinct count without an Expand.
    per_month = "month" in dimensions
    aggs = []
    for n in needed:
        m = METRICS[n]
        if m.kind == "simple":
            aggs.append((F.sum(m.column).cast("double") / F.lit(100.0)).alias(n))
        elif m.kind == "count_distinct":
            value = F.col(m.column) if m.condition is None else F.when(_cond(m.condition), F.col(m.column))
            agg = F.count(value) if per_month else F.count_distinct(value)
            aggs.append(agg.cast("bigint").alias(n))
    out = rows.groupBy(*dimensions).agg(*aggs)
    out = _with_derived(out, needed)
    return out.select(*dimensions, *metrics)


def metrics_monthly(fact: DataFrame) -> DataFrame:
    return metric_query(fact, ALL_METRICS, ("month",))


def metrics_by_quarter(fact: DataFrame) -> DataFrame:
    """The eighteen metrics per calendar quarter.

    Stocks are taken at the quarter's first or last month present, flows are
    summed. Each customer's quarter is put together first, which tells whose
    revenue of the first month is still there in the last.
    """
    rows = fact.withColumn("quarter", F.trunc("month", "quarter"))
    ends = rows.groupBy("quarter").agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    flows = ("new", "expansion", "contraction", "churned", "reactivation", "net_new")
    customers = (
        rows.join(ends, "quarter")
        .groupBy("quarter", "customer_id")
        .agg(
            F.sum(F.when(F.col("month") == F.col("_first"), F.col("starting_mrr_cents"))).alias("starting"),
            F.sum(F.when(F.col("month") == F.col("_last"), F.col("ending_mrr_cents"))).alias("ending"),
            F.max(_cond("churned")).alias("churned_once"),
            *[F.sum(f"{name}_mrr_cents").alias(name) for name in flows],
        )
    )

    def total(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("double") / F.lit(100.0)

    out = customers.groupBy("quarter").agg(
        total(F.col("ending")).alias("total_mrr"),
        total(F.col("starting")).alias("starting_mrr_total"),
        *[total(F.col(name)).alias(f"{name}_mrr_total") for name in flows],
        total(F.when(F.col("starting") > 0, F.col("ending"))).alias("retained_mrr_total"),
        F.count_if(F.col("ending") > 0).alias("paying_customers"),
        F.count_if(F.col("starting") > 0).alias("starting_customers"),
        F.count_if("churned_once").alias("churned_customers"),
    )
    return _with_derived(out, ALL_METRICS).select("quarter", *ALL_METRICS)


def metrics_last_n(fact: DataFrame, n: int = 12) -> DataFrame:
    """Headline metrics for the latest ``n`` months, oldest first."""
    return metric_query(fact, HEADLINE_METRICS, ("month",), last_n=n).orderBy("month")


def metrics_by_plan(fact: DataFrame) -> DataFrame:
    return metric_query(
        fact,
        (
            "total_mrr",
            "arr",
            "starting_mrr_total",
            "net_new_mrr_total",
            "churned_mrr_total",
            "paying_customers",
            "starting_customers",
            "churned_customers",
            "arpa",
            "logo_churn_rate",
            "gross_mrr_churn_rate",
            "net_revenue_retention",
        ),
        ("month", "plan_tier", "billing_interval"),
    )


def metrics_by_movement(fact: DataFrame) -> DataFrame:
    return metric_query(
        fact,
        (
            "total_mrr",
            "starting_mrr_total",
            "new_mrr_total",
            "expansion_mrr_total",
            "contraction_mrr_total",
            "churned_mrr_total",
            "reactivation_mrr_total",
            "net_new_mrr_total",
            "customer_count",
        ),
        ("month", "movement_type", "churn_type"),
    )


def approx_customer_counts(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of paying, starting and churned customers per month.

    ``rsd`` is the target relative standard deviation; at 0.01 the estimates
    stay well inside 5% for nearly every month, and an empty set estimates 0.
    """
    return fact.groupBy("month").agg(
        F.approx_count_distinct(F.when(_cond("paying"), F.col("customer_id")), rsd).cast("bigint").alias(
            "paying_customers"
        ),
        F.approx_count_distinct(F.when(_cond("starting"), F.col("customer_id")), rsd).cast("bigint").alias(
            "starting_customers"
        ),
        F.approx_count_distinct(F.when(_cond("churned"), F.col("customer_id")), rsd).cast("bigint").alias(
            "churned_customers"
        ),
    )
