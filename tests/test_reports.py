"""The reports over small made-up marts, with every expected value worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import reports

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


def _near(df, *keys: str) -> list:
    """The rows in their order, or by ``keys``; numbers count as equal if rounding alone parts them."""
    rows = (df.orderBy(*keys) if keys else df).collect()
    return [tuple(pytest.approx(v) if isinstance(v, float) else v for v in r) for r in rows]


def test_reports_of_the_bridge(spark):
    names = "ending_mrr arr arpa new_mrr expansion_mrr reactivation_mrr contraction_mrr churned_mrr logo_churn_pct gross_mrr_churn_pct net_revenue_retention_pct"
    bridge = spark.createDataFrame(
        [(JAN, 2, 200.0, 2400.0, 100.0, 200.0, 0.0, 0.0, 0.0, 0.0, None, None, None), (FEB, 1, 150.0, 1800.0, 150.0, 0.0, 20.0, 10.0, 30.0, 50.0, 50.0, 40.0, 70.0)],
        "month date, customers_end bigint, " + ", ".join(f"{n} double" for n in names.split()),
    )
    assert _near(reports.report_kpis(bridge)) == [
        (FEB, 150.0, 1800.0, 1, 150.0, 0.5, 0.7, -0.25, -1, 0.5, None, None),
        (JAN, 200.0, 2400.0, 2, 100.0, None, None, None, None, None, None, None),
    ]
    assert _near(reports.report_movements(bridge).filter("month = '2024-02-01'"), "movement") == [
        (FEB, "Churn", -50.0),
        (FEB, "Contraction", -30.0),
        (FEB, "Expansion", 20.0),
        (FEB, "New", 0.0),
        (FEB, "Reactivation", 10.0),
    ]
    assert _near(reports.report_rates(bridge), "month") == [(JAN, None, None, None), (FEB, 0.5, 0.4, 0.7)]


def test_reports_of_cohorts(spark):
    # A cohort of 3 customers and one of 1; the first two rows are too old or too late for the heatmap.
    rows = [
        (dt.date(2022, 2, 1), 0, 1, 1, 100.0, 50.0, 50.0, 100.0),
        (JAN, 13, 3, 0, 0.0, 100.0, 0.0, 0.0),
        (JAN, 1, 3, 2, 66.67, 100.0, 120.0, 120.0),
        (FEB, 1, 1, 0, 0.0, 60.0, 0.0, 0.0),
    ]
    schema = (
        "cohort_month date, months_since_start int, cohort_customers bigint, retained_customers bigint, logo_retention_pct double, "
        "cohort_starting_mrr double, cohort_mrr double, net_revenue_retention_pct double"
    )
    cohorts = spark.createDataFrame(rows, schema)
    assert _near(reports.report_cohort_heatmap(cohorts), "cohort") == [("2024-01", 1, 3, 0.6667, 1.2), ("2024-02", 1, 1, 0.0, 0.0)]
    assert _near(reports.report_retention_curve(cohorts), "months_since_start") == [(0, 1.0, 1.0), (1, 0.5, 0.75), (13, 0.0, 0.0)]


def test_reports_of_plans(spark):
    rows = [
        (JAN, "growth", "month", 9, 9.0, 1.0, 100.0),
        (FEB, "growth", "month", 2, 60.0, 30.0, 30.0),
        (FEB, "growth", "year", 1, 40.0, 40.0, 20.0),
        (FEB, "scale", "year", 1, 100.0, 100.0, 50.0),
    ]
    plans = spark.createDataFrame(rows, "month date, plan_tier string, billing_interval string, customers bigint, mrr double, arpa double, share_of_mrr_pct double")
    assert _near(reports.report_plans_by_tier(plans), "month", "plan_tier") == [
        (JAN, "growth", 9.0, 9, 1.0),
        (FEB, "growth", 100.0, 3, 100 / 3),
        (FEB, "scale", 100.0, 1, 100.0),
    ]
    assert _near(reports.report_interval_mix(plans).filter("month = '2024-02-01'")) == [(FEB, 0.7, 0.5)]
    assert _near(reports.report_latest_plans(plans)) == [
        ("scale", "year", 1, 100.0, 100.0, 0.5),
        ("growth", "month", 2, 60.0, 30.0, 0.3),
        ("growth", "year", 1, 40.0, 40.0, 0.2),
    ]


def test_reports_of_churn(spark):
    rows = [
        (dt.date(2023, 3, 1), "voluntary", "growth", "month", 5, 500.0),  # a year before the latest month
        (FEB, "voluntary", "growth", "month", 1, 10.0),
        (FEB, "voluntary", "growth", "year", 2, 20.0),
        (MAR, "involuntary", "growth", "month", 1, 5.0),
        (MAR, "voluntary", "growth", "month", 1, 7.0),
    ]
    churn = spark.createDataFrame(rows, "month date, churn_type string, plan_tier string, billing_interval string, churned_customers bigint, churned_mrr double")
    assert _near(reports.report_churn_by_type(churn).filter("month > '2024-01-01'"), "month", "churn_type") == [
        (FEB, "voluntary", 30.0, 3),
        (MAR, "involuntary", 5.0, 1),
        (MAR, "voluntary", 7.0, 1),
    ]
    assert _near(reports.report_churn_by_tier(churn), "churn_type") == [("growth", "involuntary", 1, 5.0), ("growth", "voluntary", 4, 37.0)]


def test_customers_at_risk(spark):
    rows = [("a", "A", "growth", "month", 10.0, 3, 0, "paid", "DE", "at risk"), ("b", "B", "scale", "year", 90.0, 8, 2, "open", "FR", "at risk")]
    rows.append(("c", "C", "scale", "year", 500.0, 8, 0, "paid", "FR", "healthy"))
    health = spark.createDataFrame(
        rows,
        "customer_id string, customer_name string, plan_tier string, billing_interval string, current_mrr double, tenure_months int, "
        "failed_payments_90d bigint, last_invoice_status string, country string, health_status string",
    )
    at_risk = reports.report_at_risk(health)
    assert [tuple(r) for r in at_risk.collect()] == [rows[1][:-1], rows[0][:-1]]
    assert _near(reports.report_at_risk_summary(at_risk)) == [(2, 100.0)]
