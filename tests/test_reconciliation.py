"""Disagreeing money, unbilled service and the drivers of revenue, on made-up records and against the monthly fact."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline import jobs
from ledgerline.plans.reconciliation import cash_reconciliation, unbilled_service
from tests.conftest import data_dir


def _day(n: int | None) -> dt.datetime | None:
    return None if n is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_money_recorded_and_moved(spark):
    invoices = [("in_1", "a", 100), ("in_2", "a", 100), ("in_3", "b", None), ("in_4", "b", 5)]
    charges = [
        ("ch_1", "a", "in_1", "succeeded", 60),
        ("ch_2", "a", "in_1", "succeeded", 40),
        ("ch_3", "a", "in_2", "failed", 100),
        ("ch_4", "b", "in_3", "succeeded", 7),
        ("ch_5", "b", None, "succeeded", 8),
        ("ch_6", None, "in_9", "succeeded", None),
        ("ch_7", "b", "in_4", "succeeded", 5),
    ]
    refunds = [("re_1", "ch_1", 60), ("re_2", "ch_2", 30), ("re_3", "ch_2", 11), ("re_4", "ch_3", 1), ("re_5", None, 2), ("re_6", "ch_x", 3)]
    found = cash_reconciliation(
        spark.createDataFrame(invoices, "invoice_id string, customer_id string, amount_paid_cents bigint"),
        spark.createDataFrame(charges, "charge_id string, customer_id string, invoice_id string, charge_status string, amount_cents bigint"),
        spark.createDataFrame(refunds, "refund_id string, charge_id string, amount_cents bigint"),
    )
    assert {tuple(r) for r in found.collect()} == {
        ("not_collected", "in_2", "a", 100, 0),
        ("not_recorded", "in_3", "b", 0, 7),
        ("unknown_invoice", "ch_5", "b", 0, 8),
        ("unknown_invoice", "ch_6", None, 0, 0),
        ("over_refunded", "ch_2", "a", 40, 41),
        ("over_refunded", "ch_3", "a", 0, 1),
        ("unknown_charge", "re_5", None, 0, 2),
        ("unknown_charge", "re_6", None, 0, 3),
    }


@pytest.mark.parametrize("split", [False, True])
def test_service_without_an_invoice(spark, split):
    versions = [  # subscription, status, seats, interval, from, to
        ("s1", "trialing", 1, "month", 0, 10),
        ("s1", "active", 1, "month", 10, 50),
        ("s1", "past_due", 2, "year", 50, None),
        ("s2", "active", 1, "month", 0, 30),
        ("s3", "active", None, "month", 95, None),
        (None, "active", 1, "month", 0, None),
    ]
    periods = [("s1", "paid", 10, 40), ("s1", "open", 60, 80), ("s1", "void", 40, 60), ("s2", "paid", 0, 30), ("s3", "paid", 99, None)]
    if split:
        periods = [p for s, status, a, b in periods for p in ([(s, status, a, a + 5), (s, status, a + 5, b)] if b else [(s, status, a, b)])]
    rows = [(s, "c", status, 1200, seats, interval, _day(a), _day(b)) for s, status, seats, interval, a, b in versions]
    schema = (
        "subscription_id string, customer_id string, status string, unit_amount_cents bigint, quantity bigint, billing_interval string, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz"
    )
    billed = [(s, status, _day(a), _day(b), _day(100)) for s, status, a, b in periods]
    times = "period_started_at timestamp_ntz, period_ended_at timestamp_ntz, created_at timestamp_ntz"
    found = unbilled_service(spark.createDataFrame(rows, schema), spark.createDataFrame(billed, f"subscription_id string, invoice_status string, {times}"))
    assert {tuple(r) for r in found.collect()} == {
        ("s1", "c", _day(40), _day(60), 1200.0),
        ("s1", "c", _day(80), _day(100), 200.0),
        ("s3", "c", _day(95), _day(100), None),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drivers_add_up_to_the_change_of_revenue(spark, folder):
    changes: dict[dt.date, float] = {}
    for row in jobs.mrr_drivers(spark, data_dir(folder)).collect():
        assert row.driver in ("started", "ended", "seats", "plan", "discount") and row.subscriptions > 0
        changes[row.month] = changes.get(row.month, 0) + row.gained_cents - row.lost_cents
    fact = jobs.customer_mrr_monthly(spark, data_dir(folder)).groupBy("month").agg({"net_new_mrr_cents": "sum", "*": "count"})
    months = {r.month: (r["sum(net_new_mrr_cents)"], r["count(1)"]) for r in fact.collect()}
    assert changes and set(changes) <= set(months)
    assert all(abs(changes.get(month, 0) - net) <= customers for month, (net, customers) in months.items())
