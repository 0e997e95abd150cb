"""Each validation rule with records that keep and break it. All records are made up for the test."""

from __future__ import annotations

import json

import pytest

from ledgerline.plans.validation import failing_lines

PRICE = {"id": "price_1", "object": "price", "created": 1, "unit_amount": 500, "recurring": {"interval": "month"}}
INVOICE = {
    "id": "in_1", "object": "invoice", "created": 1, "status": "paid", "amount_due": 5, "amount_paid": 5,
    "attempt_count": 1, "period_start": 1, "period_end": 2,
}
CHARGE = {"id": "ch_1", "object": "charge", "created": 1, "status": "failed", "amount": 0}
SUBSCRIPTION = {
    "id": "sub_1", "object": "subscription", "created": 1, "status": "active", "unknown": [1],
    "items": {"data": [{"id": "si_1", "quantity": 1, "price": PRICE}]},
}
COUPON = {"percent_off": 100, "duration": "repeating", "duration_in_months": 3}


def discounted(shape, **changes):
    """The subscription with a discount in one of its three shapes."""
    discount = {"id": changes.pop("id", "di_1")}
    coupon = {k: v for k, v in (COUPON | changes).items() if v is not None}
    if shape == "source":
        return SUBSCRIPTION | {"discounts": ["di_0", discount | {"source": {"coupon": coupon}}]}
    discount["coupon"] = coupon
    return SUBSCRIPTION | ({"discount": discount} if shape == "single" else {"discounts": [discount]})


CASES = [
    ("prices", PRICE, []),
    ("prices", PRICE | {"id": "prod_1"}, ["id_prefix"]),
    ("prices", PRICE | {"object": "plan"}, ["object_literal"]),
    ("prices", PRICE | {"unit_amount": "500"}, ["required_integer"]),
    ("prices", PRICE | {"unit_amount": -1}, ["negative_amount"]),
    ("prices", PRICE | {"recurring": {"interval": "week"}}, ["enum"]),
    ("invoices", INVOICE, []),
    ("invoices", INVOICE | {"period_end": None}, ["required_integer"]),
    ("invoices", INVOICE | {"status": "late", "attempt_count": -1}, ["enum", "negative_amount"]),
    ("charges", CHARGE, []),
    ("charges", CHARGE | {"status": "refused"}, ["enum"]),
    ("charges", [CHARGE], ["unparseable"]),
    ("subscriptions", SUBSCRIPTION, []),
    ("subscriptions", SUBSCRIPTION | {"discount": None, "discounts": []}, []),
    ("subscriptions", SUBSCRIPTION | {"items": {"data": [{"id": "si_1", "quantity": 0}]}}, ["item_quantity"]),
    ("subscriptions", SUBSCRIPTION | {"items": {"data": [{"id": "it_1", "quantity": 1}]}}, ["id_prefix"]),
    ("subscriptions", SUBSCRIPTION | {"cancellation_details": {"reason": "bored"}}, ["enum"]),
    ("subscriptions", SUBSCRIPTION | {"status": "canceled", "canceled_at": 5, "ended_at": 6}, []),
    ("subscriptions", SUBSCRIPTION | {"status": "canceled", "canceled_at": 5}, ["canceled_without_end"]),
    ("subscriptions", SUBSCRIPTION | {"status": "trialing", "trial_end": 5}, []),
    ("subscriptions", SUBSCRIPTION | {"status": "trialing"}, ["trialing_without_trial_end"]),
]
for shape in ("list", "source", "single"):
    CASES += [
        ("subscriptions", discounted(shape), []),
        ("subscriptions", discounted(shape, id="dc_1"), ["id_prefix"]),
        ("subscriptions", discounted(shape, percent_off=0), ["percent_off"]),
        ("subscriptions", discounted(shape, percent_off=100.5), ["percent_off"]),
        ("subscriptions", discounted(shape, duration="weekly", duration_in_months=None), ["enum"]),
        ("subscriptions", discounted(shape, duration_in_months=None), ["repeating_months"]),
        ("subscriptions", discounted(shape, duration="once"), ["repeating_months"]),
    ]


@pytest.mark.parametrize("obj", ["prices", "invoices", "charges", "subscriptions"])
def test_lines_fail_exactly_the_rules_they_break(spark, obj):
    cases = [("\t " + json.dumps(record), rules) for name, record, rules in CASES if name == obj]
    raw = spark.createDataFrame([(p, "raw/x/1_inc_s000.jsonl", n) for n, (p, _) in enumerate(cases)], "payload string, source_file string, line_no int")
    found = {r.line_no: sorted(r.rules) for r in failing_lines(raw.union(raw), obj).collect()}
    assert found == {n: rules for n, (_, rules) in enumerate(cases) if rules}
