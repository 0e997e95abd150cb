"""Recovered payments, deferred revenue, restated months and churn forecasts, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from ledgerline import Warehouse, jobs
from ledgerline.plans.payments import deferred_revenue, payment_recovery
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def _day(n: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def _next(month: dt.date) -> dt.date:
    return dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)


def test_failed_payments_that_were_made_up_for(spark):
    charges = [  # made up: invoice, charge, status, code, cents, day
        ("in_1", "ch_2", "failed", "declined", 500, 3),
        ("in_1", "ch_1", "failed", "expired", 700, 3),  # the same second: the smaller id is the first failure
        ("in_1", "ch_3", "succeeded", None, 500, 1),  # before the failure
        ("in_1", "ch_4", "succeeded", None, 500, 5.5),
        ("in_1", "ch_5", "succeeded", None, 500, 9),
        ("in_2", "ch_6", "failed", "expired", None, 20),
        ("in_2", "ch_7", "succeeded", None, 1, 20),  # not later
        ("in_3", "ch_8", "failed", None, 40, 31),
        ("in_3", "ch_9", "succeeded", None, 1, 61),
        ("in_4", "ch_a", "succeeded", None, 1, 1),
        (None, "ch_b", "failed", "expired", 1, 1),
        ("in_5", "ch_c", "failed", "expired", 1, None),
    ]
    rows = [(*c[:5], None if c[5] is None else _day(c[5])) for c in charges]
    schema = "invoice_id string, charge_id string, charge_status string, failure_code string, amount_cents bigint, created_at timestamp_ntz"
    found = {tuple(r) for r in payment_recovery(spark.createDataFrame(rows, schema)).collect()}
    assert found == {(dt.date(2024, 1, 1), "expired", 2, 700, 1, 700, 2.5), (dt.date(2024, 2, 1), None, 1, 40, 1, 40, 30.0)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_recoveries_of_the_raw_charges(spark, folder):
    invoices = defaultdict(list)
    for c in jobs.stg_charges(spark, data_dir(folder)).collect():
        if c.invoice_id is not None and c.created_at is not None:
            invoices[c.invoice_id].append(c)
    want = defaultdict(list)
    for charges in invoices.values():
        failed = min((c for c in charges if c.charge_status == "failed"), key=lambda c: (c.created_at, c.charge_id), default=None)
        if failed:
            later = [c.created_at for c in charges if c.charge_status == "succeeded" and c.created_at > failed.created_at]
            wait = (min(later) - failed.created_at).total_seconds() / 86_400 if later else None
            want[failed.created_at.date().replace(day=1), failed.failure_code].append((failed.amount_cents or 0, wait))
    found = {(r.month, r.failure_code): r for r in jobs.payment_recovery(spark, data_dir(folder)).collect()}
    assert set(found) == set(want)
    for key, invoices in want.items():
        waits = [w for _, w in invoices if w is not None]
        sums = len(invoices), sum(c for c, _ in invoices), len(waits), sum(c for c, w in invoices if w is not None)
        assert tuple(found[key])[2:6] == sums
        assert found[key].mean_days_to_recovery == (pytest.approx(sum(waits) / len(waits)) if waits else None)


def _deferred(invoices: list[tuple]) -> list[tuple]:
    """Month by month from (paid, start, end)."""
    if not invoices:
        return []
    days = [d for _, a, b in invoices for d in (a, b)]
    month, last, rows, balance = min(days).date().replace(day=1), max(days).date().replace(day=1), [], 0
    while month <= last:
        paid = earned = 0
        for cents, start, end in invoices:
            paid += cents * (start.date().replace(day=1) == month)
            parts = []
            for moment in (month, _next(month)):
                served, whole = (dt.datetime.combine(moment, dt.time()) - start).total_seconds(), (end - start).total_seconds()
                parts.append(0 if served <= 0 else cents if served >= whole else int(cents * int(served) // int(whole)))
            earned += parts[1] - parts[0]
        balance += paid - earned
        rows.append((month, paid, earned, balance))
        month = _next(month)
    return rows


@pytest.mark.parametrize("folder", [None, *FOLDERS])
def test_money_is_earned_over_the_months_of_service(spark, folder):
    if folder:
        invoices = jobs.stg_invoices(spark, data_dir(folder))
    else:  # made up: a year, a day, no length, an end before the start, no money, a gap in between
        rows = [(100_001, 10.4, 376), (7, 40, 41), (50, 31, 31), (60, 100, 60), (None, 3, 900), (10**15, 0, 333)]
        rows = [(c, _day(a), _day(b)) for c, a, b in rows] + [(5, None, _day(1)), (5, _day(1), None)]
        invoices = spark.createDataFrame(rows, "amount_paid_cents bigint, period_started_at timestamp_ntz, period_ended_at timestamp_ntz")
    given = invoices.filter("period_started_at IS NOT NULL AND period_ended_at IS NOT NULL")
    given = [(r.amount_paid_cents or 0, r.period_started_at, r.period_ended_at) for r in given.collect()]
    found = sorted(tuple(r) for r in deferred_revenue(invoices).collect())
    assert found == _deferred(given)
    assert found[-1][3] == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_restated_months_differ_from_what_was_known(spark, folder):
    cutoff = "2024-06-15 00:00:00"
    raw = jobs.warehouse(spark, data_dir(folder)).raw
    known = Warehouse(spark, {o: df.filter(f"loaded_at < TIMESTAMP_NTZ'{cutoff}'") for o, df in raw.items()}).customer_mrr_monthly
    then, now = ({(r.customer_id, r.month): (r.ending_mrr_cents, r.movement_type) for r in f.collect()} for f in (known, jobs.customer_mrr_monthly(spark, data_dir(folder))))
    months = {m for _, m in then if _next(m) <= dt.date(2024, 6, 15)}
    want = set()
    for customer, month in set(then) | set(now):
        a, b = (side.get((customer, month), (0, "none")) for side in (then, now))
        if month in months and a != b:
            want.add((customer, month, a[0], b[0], b[0] - a[0], a[1], b[1]))
    assert want or folder == "odd"
    assert {tuple(r) for r in jobs.mrr_restatement(spark, data_dir(folder), cutoff).collect()} == want
    assert jobs.mrr_restatement(spark, data_dir(folder), "3000-01-01 00:00:00").collect() == []
