"""Discounts to the exact percent, quarterly metrics and raw rows, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans.history import MRR_DENOMINATOR, subscription_mrr_scaled
from ledgerline.sources.pull_files import raw_row_counts
from tests.conftest import data_dir


def test_discount_percents_keep_all_their_decimals(spark):
    row = (100_000, 1, "month", "active", 33.333, dt.datetime(2024, 1, 1), None)
    schema = (
        "unit_amount_cents long, quantity int, billing_interval string, status string, "
        "discount_percent_off double, discount_started_at timestamp_ntz, discount_ended_at timestamp_ntz"
    )
    one = spark.createDataFrame([row], schema)
    scaled = one.select(subscription_mrr_scaled(F.lit(dt.date(2024, 3, 1)).cast("timestamp_ntz"))).first()[0]
    assert int(scaled) / MRR_DENOMINATOR == 66_667


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarters_follow_from_the_monthly_fact(spark, folder):
    fact = jobs.customer_mrr_monthly(spark, data_dir(folder)).collect()
    quarters = defaultdict(list)
    for r in fact:
        quarters[dt.date(r.month.year, (r.month.month - 1) // 3 * 3 + 1, 1)].append(r)
    found = {r.quarter: r for r in jobs.metrics_by_quarter(spark, data_dir(folder)).collect()}
    assert set(found) == set(quarters)
    for quarter, rows in quarters.items():
        first, last = min(r.month for r in rows), max(r.month for r in rows)
        started = {r.customer_id for r in rows if r.month == first and r.starting_mrr_cents > 0}
        got = found[quarter]
        assert got.total_mrr == pytest.approx(sum(r.ending_mrr_cents for r in rows if r.month == last) / 100)
        assert got.retained_mrr_total == pytest.approx(
            sum(r.ending_mrr_cents for r in rows if r.month == last and r.customer_id in started) / 100
        )
        assert got.starting_customers == len(started)
        assert got.churned_customers == len({r.customer_id for r in rows if r.movement_type == "churn"})
        assert got.starting_mrr_total + got.net_new_mrr_total == pytest.approx(got.total_mrr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_raw_rows_and_subscription_snapshots(spark, folder):
    counts = {r.object: r.rows_loaded for r in raw_row_counts(spark, data_dir(folder)).collect()}
    lines = {o: [r.payload for r in spark.read.parquet(f"{data_dir(folder)}/raw_{o}.parquet").collect()] for o in counts}
    assert len(counts) == 8
    assert counts == {o: sum(bool(p.strip(" \t\r\n")) for p in ps) for o, ps in lines.items()}

    expected = []
    for source in ("subscriptions", "events"):
        for payload in lines[source]:
            try:
                found = json.loads(payload)
            except ValueError:
                continue
            if source == "events" and isinstance(found, dict):
                found = found["data"]["object"] if (found.get("type") or "").startswith("customer.subscription.") else None
            if isinstance(found, dict):
                expected.append((source, found.get("id") or "", found.get("status") or ""))
    rows = jobs.subscription_fields(spark, data_dir(folder)).collect()
    assert sorted((r.object, r.subscription_id or "", r.status or "") for r in rows) == sorted(expected)
