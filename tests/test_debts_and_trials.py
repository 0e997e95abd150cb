"""Open debts and the outcome of trials, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from ledgerline import jobs
from ledgerline.plans.payments import receivables_aging
from ledgerline.plans.trials import trial_conversion
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def _day(n: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_debts_of_made_up_invoices(spark):
    invoices = [  # customer, invoice, status, due, paid, day
        ("a", "in_1", "open", 100, 30, 100),
        ("a", "in_2", "open", 100, None, 70),
        ("a", "in_3", "open", 100, 20, 69.9),  # charges paid 90
        ("a", "in_4", "open", 50, 0, 80),  # charges paid all
        ("a", "in_5", "paid", 50, 0, 100),
        (None, "in_6", "open", 5, 0, 10),
        (None, "in_7", "open", 5, 0, 9),
        ("b", "in_8", "open", 7, None, None),
        ("b", "in_9", "open", None, None, 1),
    ]
    rows = [(*i[:5], None if i[5] is None else _day(i[5])) for i in invoices]
    schema = "customer_id string, invoice_id string, invoice_status string, amount_due_cents bigint, amount_paid_cents bigint, created_at timestamp_ntz"
    paid = [("in_3", "succeeded", 60), ("in_3", "succeeded", 30), ("in_3", "failed", 500), ("in_4", "succeeded", 50), ("in_1", "succeeded", None), (None, "succeeded", 9)]
    charges = spark.createDataFrame(paid, "invoice_id string, charge_status string, amount_cents bigint")
    assert {tuple(r) for r in receivables_aging(spark.createDataFrame(rows, schema), charges).collect()} == {
        ("a", "0-30", 2, 170, _day(70)),
        ("a", "31-60", 1, 10, _day(69.9)),
        (None, "61-90", 1, 5, _day(10)),
        (None, "90+", 1, 5, _day(9)),
        ("b", None, 1, 7, None),
    }


@pytest.mark.parametrize("folder", FOLDERS)
def test_debts_of_the_raw_invoices(spark, folder):
    charged = Counter()
    for c in jobs.stg_charges(spark, data_dir(folder)).collect():
        charged[c.invoice_id] += (c.amount_cents or 0) * (c.charge_status == "succeeded" and c.invoice_id is not None)
    owed = Counter()
    for i in jobs.stg_invoices(spark, data_dir(folder)).collect():
        if i.invoice_status == "open":
            owed[i.customer_id] += max(0, (i.amount_due_cents or 0) - max(i.amount_paid_cents or 0, charged[i.invoice_id]))
    found = Counter()
    for r in jobs.receivables_aging(spark, data_dir(folder)).collect():
        found[r.customer_id] += r.owed_cents
    assert found == +owed


def test_outcomes_of_made_up_trials(spark):
    versions = [  # subscription, event, start, trial start, status, price
        ("s1", "e2", 5, 1, "active", "p2"),
        ("s1", "e1", 1, None, "trialing", "p1"),
        ("s1", None, None, 40, "canceled", "p2"),
        ("s2", "e3", 1, 2, "trialing", "p1"),
        ("s2", "e4", 9, 2, "canceled", "p1"),
        ("s3", "e5", 1, 2, "trialing", "p1"),
        ("s4", "e6", 1, 35, None, "gone"),
        ("s5", "e7", 1, None, "active", "p1"),
        (None, "e8", 1, 1, "active", "p1"),
    ]
    rows = [(s, e, "updated", a and _day(a), t and _day(t), status, p) for s, e, a, t, status, p in versions]
    schema = "subscription_id string, event_id string, event_type string, valid_from timestamp_ntz, trial_started_at timestamp_ntz, status string, price_id string"
    plans = spark.createDataFrame([("p1", "starter"), ("p2", "growth")], "price_id string, plan_tier string")
    assert {tuple(r) for r in trial_conversion(spark.createDataFrame(rows, schema), plans).collect()} == {
        (dt.date(2024, 1, 1), "starter", 3, 1, 1, 1, 0.5),
        (dt.date(2024, 2, 1), None, 1, 0, 0, 1, None),
    }


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_trial_has_one_outcome(spark, folder):
    states = defaultdict(set)
    trials = set()
    for v in jobs.subscription_versions(spark, data_dir(folder)).collect():
        states[v.subscription_id].add(v.status)
        if v.trial_started_at and v.subscription_id:
            trials.add(v.subscription_id)
    converted = sum(bool(states[t] & {"active", "past_due"}) for t in trials)
    found = jobs.trial_conversion(spark, data_dir(folder)).collect()
    assert sum(r.trials for r in found) == len(trials) == sum(r.converted + r.lapsed + r.running for r in found)
    assert sum(r.converted for r in found) == converted
