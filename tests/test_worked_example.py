"""The warehouse over a few made-up records, with every expected value worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerline import Warehouse
from ledgerline.plans import facts, marts, metrics, quality
from ledgerline.sources.raw import RAW_OBJECTS

D = dt.date


def _at(*moment: int) -> dt.datetime:
    return dt.datetime(*moment)


def _seconds(*moment: int) -> int:
    return int(dt.datetime(*moment, tzinfo=dt.timezone.utc).timestamp())


def _rows(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


@pytest.fixture(scope="module")
def fact(spark):
    """Two customers that come, change and go, and one who never pays."""
    months = [D(2024, m, 1) for m in range(1, 7)]
    a = [(0, None), (100, None), (150, None), (120, None), (0, "cancellation_requested"), (80, None)]
    b = [(200, None)] * 5 + [(0, "payment_failed")]
    rows = []
    for customer, states, tier, interval in (("a", a, "growth", "month"), ("b", b, "starter", "year"), ("c", [(0, None)] * 6, None, None)):
        for month, (mrr, reason) in zip(months, states, strict=True):
            rows.append((customer, month, mrr * 100, tier if mrr else None, interval if mrr else None, False, reason))
    schema = (
        "customer_id string, month date, mrr_cents bigint, plan_tier string, billing_interval string, "
        "has_past_due_subscription boolean, cancellation_reason string"
    )
    return facts.customer_mrr_monthly(spark.createDataFrame(rows, schema)).cache()


def test_movements_of_each_customer_month(fact):
    columns = ("month", "movement_type", "starting_mrr_cents", "ending_mrr_cents", "net_new_mrr_cents", "retained_mrr_cents", "plan_tier", "churn_type")
    assert _rows(fact.filter("customer_id = 'a'"), *columns) == [
        (D(2024, 1, 1), "none", 0, 0, 0, 0, None, None),
        (D(2024, 2, 1), "new", 0, 10_000, 10_000, 0, "growth", None),
        (D(2024, 3, 1), "expansion", 10_000, 15_000, 5_000, 15_000, "growth", None),
        (D(2024, 4, 1), "contraction", 15_000, 12_000, -3_000, 12_000, "growth", None),
        (D(2024, 5, 1), "churn", 12_000, 0, -12_000, 0, "growth", "voluntary"),
        (D(2024, 6, 1), "reactivation", 0, 8_000, 8_000, 0, "growth", None),
    ]
    amounts = [f"{kind}_mrr_cents" for kind in ("new", "expansion", "contraction", "churned", "reactivation")]
    assert _rows(fact.groupBy("customer_id", "cohort_month").sum(*amounts)) == [
        ("a", D(2024, 2, 1), 10_000, 5_000, 3_000, 12_000, 8_000),
        ("b", D(2024, 1, 1), 20_000, 0, 0, 20_000, 0),
        ("c", None, 0, 0, 0, 0, 0),
    ]
    assert _rows(fact.filter("movement_type = 'churn'"), "customer_id", "churn_type") == [("a", "voluntary"), ("b", "involuntary")]


def test_bridge_of_each_month(fact):
    # month, starting, new, expansion, reactivation, contraction, churned, net, ending, yearly;
    # customers at start and end, new, reactivated, churned; average, growth, logo churn, gross churn, retention
    assert _rows(marts.mrr_bridge(fact)) == [
        (D(2024, 1, 1), 0, 200, 0, 0, 0, 0, 200, 200, 2_400, 0, 1, 1, 0, 0, 200, None, None, None, None),
        (D(2024, 2, 1), 200, 100, 0, 0, 0, 0, 100, 300, 3_600, 1, 2, 1, 0, 0, 150, 50, 0, 0, 100),
        (D(2024, 3, 1), 300, 0, 50, 0, 0, 0, 50, 350, 4_200, 2, 2, 0, 0, 0, 175, 16.67, 0, 0, 116.67),
        (D(2024, 4, 1), 350, 0, 0, 0, 30, 0, -30, 320, 3_840, 2, 2, 0, 0, 0, 160, -8.57, 0, 8.57, 91.43),
        (D(2024, 5, 1), 320, 0, 0, 0, 0, 120, -120, 200, 2_400, 2, 1, 0, 0, 1, 200, -37.5, 50, 37.5, 62.5),
        (D(2024, 6, 1), 200, 0, 0, 80, 0, 200, -120, 80, 960, 1, 1, 0, 1, 1, 80, -60, 100, 100, 0),
    ]


def test_metrics_of_each_month(fact):
    names = (
        "total_mrr arr starting_mrr_total new_mrr_total expansion_mrr_total contraction_mrr_total churned_mrr_total reactivation_mrr_total "
        "net_new_mrr_total retained_mrr_total paying_customers starting_customers churned_customers arpa logo_churn_rate lost_mrr_total "
        "gross_mrr_churn_rate net_revenue_retention"
    ).split()
    found = _rows(metrics.metrics_monthly(fact), "month", *names)
    assert found[0] == (D(2024, 1, 1), 200, 2_400, 0, 200, 0, 0, 0, 0, 200, 0, 1, 0, 0, 200, None, 0, None, None)
    assert found[3] == (D(2024, 4, 1), 320, 3_840, 350, 0, 0, 30, 0, 0, -30, 320, 2, 2, 0, 160, 0, 30, pytest.approx(30 / 350), pytest.approx(320 / 350))
    assert found[5] == (D(2024, 6, 1), 80, 960, 200, 0, 0, 0, 200, 80, -120, 0, 1, 1, 1, 80, 1, 200, 1, 0)
    assert [r.month for r in metrics.metrics_last_n(fact, 2).collect()] == [D(2024, 5, 1), D(2024, 6, 1)]


def test_checks_find_a_damaged_month(fact):
    march = (F.col("customer_id") == "a") & (F.col("month") == D(2024, 3, 1))
    checks = (quality.dq_no_gaps, quality.dq_positive_movements, quality.dq_bridge_reconciles)
    assert [check(fact).count() for check in checks] == [0, 0, 0]
    assert quality.dq_no_gaps(fact.filter(~march)).count() == 1  # April follows on February
    assert quality.dq_positive_movements(fact.withColumn("expansion_mrr_cents", F.when(march, -1).otherwise(F.col("expansion_mrr_cents")))).count() == 1
    assert quality.dq_bridge_reconciles(fact.withColumn("new_mrr_cents", F.when(march, 900).otherwise(F.col("new_mrr_cents")))).count() == 1


def test_cohorts_plans_and_churn(fact):
    cohorts = _rows(marts.cohort_retention(fact))
    assert [r for r in cohorts if r[0] == D(2024, 2, 1)] == [
        (D(2024, 2, 1), age, 1, kept, 100 * kept, 100, mrr, mrr) for age, (kept, mrr) in enumerate([(1, 100), (1, 150), (1, 120), (0, 0), (1, 80)])
    ]
    assert [r[3:5] for r in cohorts if r[0] == D(2024, 1, 1)] == [(1, 100)] * 5 + [(0, 0)]
    assert [r for r in _rows(marts.plan_summary(fact)) if r[0].month in (2, 6)] == [
        (D(2024, 2, 1), "growth", "month", 1, 100, 100, 33.33),
        (D(2024, 2, 1), "starter", "year", 1, 200, 200, 66.67),
        (D(2024, 6, 1), "growth", "month", 1, 80, 80, 100),
    ]
    assert _rows(marts.churn_analysis(fact)) == [
        (D(2024, 5, 1), "voluntary", "growth", "month", 1, 120),
        (D(2024, 6, 1), "involuntary", "starter", "year", 1, 200),
    ]


def test_health_at_the_latest_month(spark, fact):
    customers = spark.createDataFrame([(c, c.upper(), "DE", "it", "1-9") for c in "abc"], "customer_id string, customer_name string, country string, industry string, employee_band string")
    paid = [("a", "failed", _at(2024, 4, 1), 0), ("a", "failed", _at(2024, 4, 2), 0), ("a", "succeeded", _at(2024, 5, 1), 8_050), (None, "succeeded", _at(2024, 5, 1), 1)]
    payments = spark.createDataFrame(paid, "customer_id string, charge_status string, created_at timestamp_ntz, net_collected_cents bigint")
    billed = [("a", "in_1", "open", _at(2024, 5, 1)), ("a", "in_2", "paid", _at(2024, 5, 1)), ("a", "in_3", "void", _at(2024, 4, 1))]
    invoices = spark.createDataFrame(billed, "customer_id string, invoice_id string, invoice_status string, created_at timestamp_ntz")
    health = marts.customer_health(fact, customers, payments, invoices)
    assert _rows(health) == [
        # Its revenue shrank in April, within the last three months; only one payment failed in the last 90 days.
        ("a", "A", "DE", "it", "1-9", D(2024, 2, 1), "growth", "month", 80, 4, 1, "paid", 80.5, "at risk"),
        ("b", "B", "DE", "it", "1-9", D(2024, 1, 1), "starter", "year", 0, 5, 0, None, 0, "churned"),
    ]
    calm = fact.filter("movement_type != 'contraction'")
    assert [r.health_status for r in marts.customer_health(calm, customers, payments, invoices).filter("customer_id = 'a'").collect()] == ["healthy"]


def _subscription(name: str, seats: int = 2, status: str = "active", price: str = "price_m", **more) -> dict:
    amount, interval = {"price_m": (1_000, "month"), "price_y": (12_006, "year")}[price]
    given = {"id": price, "product": "prod_1", "unit_amount": amount, "recurring": {"interval": interval}}
    start = _seconds(2024, 1, 10)
    items = {"data": [{"id": "si_1", "price": given, "quantity": seats}]}
    return {"id": name, "customer": "cus_1", "status": status, "created": start, "start_date": start, "items": items} | more


@pytest.fixture(scope="module")
def warehouse(spark):
    changed = _subscription("sub_1", 3, discounts=[{"coupon": {"percent_off": 50}, "start": _seconds(2024, 2, 1), "end": _seconds(2024, 3, 15)}])
    ended = {"ended_at": _seconds(2024, 4, 20), "canceled_at": _seconds(2024, 4, 1), "cancellation_details": {"reason": "payment_failed"}}
    records = {
        "customers": [{"id": "cus_1", "name": "Old"}, {"id": "cus_1", "name": "New", "email": "a@example.com", "address": {"country": "FR"}, "created": _seconds(2024, 1, 1)}],
        "products": [{"id": "prod_1", "name": "Growth", "metadata": {}, "created": 0}],
        "prices": [{"id": p, "product": "prod_1", "unit_amount": a, "currency": "eur", "created": 0} for p, a in (("price_m", 1_000), ("price_y", 12_006))],
        "subscriptions": [_subscription("sub_1", 3), _subscription("sub_2", 1, "canceled", "price_y", **ended)],
        "events": [
            {"id": "evt_1", "type": "customer.subscription.created", "created": _seconds(2024, 1, 10), "data": {"object": _subscription("sub_1")}},
            {"id": "evt_2", "type": "customer.subscription.updated", "created": _seconds(2024, 2, 29, 23), "data": {"object": changed}},
            {"id": "evt_3", "type": "customer.subscription.updated", "created": _seconds(2024, 5, 2), "data": {"object": _subscription("sub_1", 3, "past_due")}},
            {"id": "evt_4", "type": "invoice.paid", "created": _seconds(2024, 9, 1), "data": {"object": {"id": "in_1"}}},
        ],
        "invoices": [{"id": "in_1", "customer": "cus_1", "subscription": "sub_1", "status": "paid", "amount_due": 9, "amount_paid": 8, "attempt_count": 2, "created": _seconds(2024, 2, 3)}],
        "charges": [{"id": "ch_1", "metadata": {"invoice": "in_1"}, "status": "succeeded", "amount": 900, "currency": "eur", "created": _seconds(2024, 2, 3)}],
        "refunds": [{"id": f"re_{i}", "charge": "ch_1", "amount": 100 * i, "created": _seconds(2024, 3, i)} for i in (1, 2)],
    }
    schema = "payload string, source_file string, line_no int, loaded_at timestamp_ntz"
    raw = {o: spark.createDataFrame([(json.dumps(r), f"raw/{o}/{i}", 1, _at(2024, 9, 1)) for i, r in enumerate(records[o])], schema) for o in RAW_OBJECTS}
    return Warehouse(spark, raw, persist=True)


def test_typed_records(warehouse):
    assert _rows(warehouse.stg_customers) == [("cus_1", "New", "a@example.com", "FR", None, None, _at(2024, 1, 1))]
    assert _rows(warehouse.dim_plan.select("price_id", "plan_tier")) == [("price_m", "growth"), ("price_y", "growth")]
    assert _rows(warehouse.stg_events.select("event_id", "created_at")) == [
        ("evt_1", _at(2024, 1, 10)),
        ("evt_2", _at(2024, 2, 29, 23)),
        ("evt_3", _at(2024, 5, 2)),
    ]
    assert _rows(warehouse.fct_invoices.select("invoice_id", "had_failed_payment", "invoice_month")) == [("in_1", True, D(2024, 2, 1))]
    payment = ("charge_id", "invoice_id", "refunded_cents", "net_collected_cents", "last_refunded_at", "payment_month")
    assert _rows(warehouse.fct_payments, *payment) == [("ch_1", "in_1", 300, 600, _at(2024, 3, 2), D(2024, 2, 1))]


def test_versions_and_months(warehouse):
    columns = ("subscription_id", "event_type", "valid_from", "valid_to", "is_current", "status", "quantity")
    assert _rows(warehouse.subscription_history, *columns) == [
        ("sub_1", "customer.subscription.created", _at(2024, 1, 10), _at(2024, 2, 29, 23), False, "active", 2),
        ("sub_1", "customer.subscription.updated", _at(2024, 2, 29, 23), _at(2024, 5, 2), False, "active", 3),
        ("sub_1", "customer.subscription.updated", _at(2024, 5, 2), None, True, "past_due", 3),
        ("sub_2", "snapshot.end", _at(2024, 4, 20), None, True, "canceled", 1),
        ("sub_2", "snapshot.start", _at(2024, 1, 10), _at(2024, 4, 20), False, "active", 1),
    ]
    # The yearly plan gives 1000.5 cents a month until April. In February the discount halves the other one's 3000;
    # it ends in the middle of March.
    columns = ("month", "mrr_cents", "billing_interval", "has_past_due_subscription", "cancellation_reason")
    assert _rows(warehouse.customer_months, *columns) == [
        (D(2024, 1, 1), 3_001, "month", False, None),
        (D(2024, 2, 1), 2_501, "month", False, None),
        (D(2024, 3, 1), 4_001, "month", False, None),
        (D(2024, 4, 1), 3_000, "month", False, "payment_failed"),
        (D(2024, 5, 1), 3_000, "month", True, None),
    ]
