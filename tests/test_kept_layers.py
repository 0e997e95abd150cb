"""What the monthly fact moves and keeps, on made-up months and versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline import Warehouse
from ledgerline.plans import history, quality
from ledgerline.plans.staging import SUBSCRIPTION_COLUMNS
from ledgerline.sources.raw import RAW_OBJECTS

VERSIONS = (
    "customer_id string, subscription_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, status string, plan_tier string, "
    "billing_interval string, cancellation_reason string, unit_amount_cents bigint, quantity int, discount_percent_off double, "
    "discount_started_at timestamp_ntz, discount_ended_at timestamp_ntz"
)


def _version(customer, start, end, cents):
    return (customer, f"sub_{customer}_{start:%m%d}", start, end, "active", "growth", "month", None, cents, 2, None, None, None)


def test_months_without_a_version_are_filled_without_a_join_of_months(spark):
    day = lambda month, d=5: dt.datetime(2024, month, d)
    rows = [_version("a", day(1), day(2), 100), _version("a", day(4), None, 300), _version(None, day(3), None, 50), _version("b", day(2), day(2, 9), 70)]
    versions = spark.createDataFrame(rows, VERSIONS)
    end = spark.range(1).select(F.lit("2024-04-01").cast("date").alias("report_end"))
    months = history.customer_months(versions, history.customer_month_spine(versions, end=end), end=end)
    found = {(r.customer_id, r.month.month): (r.mrr_cents, r.plan_tier) for r in months.collect()}
    none = (0, None)
    assert found == {
        ("a", 1): (200, "growth"), ("a", 2): none, ("a", 3): none, ("a", 4): (600, "growth"),
        (None, 3): (100, "growth"), (None, 4): (100, "growth"), ("b", 2): none, ("b", 3): none, ("b", 4): none,
    }
    assert "LeftOuter" not in months._jdf.queryExecution().optimizedPlan().toString()


def _sorts(df) -> int:
    return df.select("*")._jdf.queryExecution().executedPlan().toString().count("Sort [")


def test_versions_and_their_months_are_sorted_once(spark):
    # Made-up records and events: s2 has events, so its record gives no version.
    fields = ", ".join(f"{c} {'timestamp_ntz' if c.endswith('_at') else 'string'}" for c in SUBSCRIPTION_COLUMNS)
    at = lambda month: dt.datetime(2024, month, 5)
    row = lambda schema, **known: tuple(known.get(c.split()[0]) for c in schema.split(", "))
    records = spark.createDataFrame([row(fields, subscription_id=s, status="active", started_at=at(1)) for s in ("s1", "s2")], fields)
    schema = f"event_id string, event_type string, event_created_at timestamp_ntz, {fields}"
    events = spark.createDataFrame([row(schema, event_id=f"e{m}", event_created_at=at(m), subscription_id="s2") for m in (4, 2)], schema)
    versions = history.subscription_versions(records, events)
    found = {(r.subscription_id, r.event_id, r.valid_from, r.valid_to) for r in versions.collect()}
    assert found == {("s1", None, at(1), None), ("s2", "e2", at(2), at(4)), ("s2", "e4", at(4), None)}
    assert _sorts(versions) == 1

    dated = spark.createDataFrame([_version("a", at(1), None, 100)], VERSIONS)
    end = spark.createDataFrame([(dt.date(2024, 2, 1),)], "report_end date")
    months = history.customer_months(dated, history.customer_month_spine(dated, end=end), end=end)
    assert _sorts(months) == 1


def test_ids_that_follow_from_a_row_are_not_kept(spark):
    raw = spark.createDataFrame([], "payload string, source_file string, line_no int, loaded_at timestamp_ntz")
    w = Warehouse(spark, {o: raw for o in RAW_OBJECTS}, persist=True)
    try:
        assert {"customer_month_id", "net_new_mrr_cents"} < set(w.customer_mrr_monthly.columns)
        kept = {c for df in w._kept for c in df.columns}
        assert "cohort_month" in kept and not kept & {"customer_month_id", "net_new_mrr_cents", "subscription_version_id"}
    finally:
        w.release()


def test_unique_keys_are_checked_without_keeping_the_other_fields(spark):
    # Made-up subscriptions: s1 ended as it started, which gives two versions the same id; s2 and s3 have no start, so no id.
    lines = {
        "subscriptions": [
            '{"id": "s1", "customer": "c1", "status": "canceled", "start_date": 1700000000, "ended_at": 1700000000}',
            '{"id": "s2", "customer": "c1", "status": "active"}',
            '{"id": "s3", "customer": "c1", "status": "active"}',
        ],
        "invoices": ['{"id": "i1", "customer": "c1", "amount_due": 5}'] * 2,
    }
    schema = "payload string, source_file string, line_no int, loaded_at timestamp_ntz"
    raw = {o: spark.createDataFrame([(text, "f", n, None) for n, text in enumerate(lines.get(o, []))], schema) for o in RAW_OBJECTS}
    w = Warehouse(spark, raw, persist=True)
    try:
        found = [(r.check_table, r.check_column, r.occurrences) for r in quality.dq_unique(w).collect()]
        assert found == [("subscription_history", "subscription_version_id", 2)]
        kept = {c for df in w._kept for c in df.columns}
        assert "cohort_month" in kept and not kept & {"amount_due_cents", "failure_code", "refund_reason", "email"}
    finally:
        w.release()
