"""Queries without reference SQL, checked against plain Python over the same rows.

The newest-copy step is recomputed line by line with ``json``; the generic
data-quality checks are recomputed with pandas over the tables they check;
the metric query must agree with the all-metrics query; the approximate
counts must stay close to the exact ones; the calendar is rebuilt day by day.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from ledgerline import jobs
from ledgerline.plans import quality, validation
from ledgerline.sources.raw import RAW_OBJECTS, read_raw_tables
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


def _json_object(line):
    if line is None or not line.strip():
        return None
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _id_text(value):
    if value is None:
        return None
    return value if isinstance(value, str) else json.dumps(value)


def test_latest_raw_objects_equals_line_by_line_newest_copy(spark, folder):
    want = {}
    for obj in RAW_OBJECTS:
        raw = pd.read_parquet(f"{folder}/raw_{obj}.parquet")
        copies = Counter()
        best = {}
        payloads = defaultdict(set)
        for payload, source_file, loaded_at in zip(raw["payload"], raw["source_file"], raw["loaded_at"]):
            doc = _json_object(payload)
            if doc is None:
                continue
            key = _id_text(doc.get("id"))
            if key is None:
                continue
            copies[key] += 1
            if key not in best or source_file > best[key][0]:
                best[key] = (source_file, loaded_at)
                payloads[key] = set()
            if source_file == best[key][0]:
                payloads[key].add(payload)
        for key, (source_file, loaded_at) in best.items():
            want[(obj, key)] = (source_file, pd.Timestamp(loaded_at), copies[key], payloads[key])

    got = jobs.latest_raw_objects(spark, folder).toPandas()
    assert len(got) == len(want)
    for row in got.itertuples(index=False):
        source_file, loaded_at, n, payloads = want[(row.object, row.id)]
        assert row.source_file == source_file
        assert pd.Timestamp(row.loaded_at) == loaded_at
        assert row.copies == n
        assert row.payload in payloads


def _table(spark, folder, name):
    return getattr(jobs.warehouse(spark, folder), name).toPandas()


def test_dq_unique_lists_every_duplicated_key(spark, folder):
    want = set()
    for table, column in quality.UNIQUE_CHECKS:
        values = _table(spark, folder, table)[column].dropna()
        for value, n in Counter(values).items():
            if n > 1:
                want.add((table, column, n))
    got = jobs.dq_unique(spark, folder).toPandas()
    assert {(r.check_table, r.check_column, r.occurrences) for r in got.itertuples()} == want


def test_dq_not_null_counts_nulls_per_failing_check(spark, folder):
    want = set()
    for table, column in dict.fromkeys(quality.NOT_NULL_CHECKS):
        nulls = int(_table(spark, folder, table)[column].isna().sum())
        if nulls:
            want.add((table, column, nulls))
    got = jobs.dq_not_null(spark, folder).toPandas()
    assert {(r.check_table, r.check_column, r.null_rows) for r in got.itertuples()} == want


def test_dq_accepted_values_lists_each_value_outside_its_list(spark, folder):
    want = set()
    for table, column, allowed in quality.ACCEPTED_VALUES:
        values = _table(spark, folder, table)[column].dropna()
        for value, n in Counter(v for v in values if v not in allowed).items():
            want.add((table, column, str(value), n))
    got = jobs.dq_accepted_values(spark, folder).toPandas()
    assert {(r.check_table, r.check_column, r.value, r.rows) for r in got.itertuples()} == want


def test_dq_relationships_lists_each_value_without_parent(spark, folder):
    want = set()
    for child, ccol, parent, pcol in quality.RELATIONSHIPS:
        parents = set(_table(spark, folder, parent)[pcol].dropna())
        values = _table(spark, folder, child)[ccol].dropna()
        for value, n in Counter(v for v in values if v not in parents).items():
            want.add((child, ccol, str(value), n))
    got = jobs.dq_relationships(spark, folder).toPandas()
    assert {(r.check_table, r.check_column, r.value, r.rows) for r in got.itertuples()} == want


ALL_METRICS = (
    "total_mrr",
    "arr",
    "starting_mrr_total",
    "new_mrr_total",
    "expansion_mrr_total",
    "contraction_mrr_total",
    "churned_mrr_total",
    "reactivation_mrr_total",
    "net_new_mrr_total",
    "retained_mrr_total",
    "paying_customers",
    "starting_customers",
    "churned_customers",
    "arpa",
    "logo_churn_rate",
    "lost_mrr_total",
    "gross_mrr_churn_rate",
    "net_revenue_retention",
)


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)))


def test_metric_query_by_month_equals_all_metrics_query(spark, folder):
    got = jobs.metric_query(spark, folder, metrics=ALL_METRICS, dimensions=("month",), last_n=None).toPandas()
    want = jobs.metrics_monthly(spark, folder).toPandas()
    got = got.set_index("month").sort_index()
    want = want.set_index("month").sort_index()
    assert list(got.index) == list(want.index)
    for m in ALL_METRICS:
        for a, b in zip(got[m], want[m]):
            assert _close(a, b), m


def test_metric_query_tier_breakdown_adds_up_and_keeps_the_last_months(spark, folder):
    by_tier = jobs.metric_query(spark, folder, metrics=("total_mrr",), dimensions=("month", "plan_tier"), last_n=3)
    by_tier = by_tier.toPandas()
    monthly = jobs.metrics_monthly(spark, folder).toPandas().sort_values("month")
    last = list(monthly["month"])[-3:]
    assert sorted(set(by_tier["month"])) == sorted(last)
    sums = by_tier.groupby("month")["total_mrr"].sum()
    for month, total in zip(monthly["month"], monthly["total_mrr"]):
        if month in last:
            assert _close(sums[month], total)


def test_approx_customer_counts_stay_close_to_exact_counts(spark, folder):
    got = jobs.approx_customer_counts(spark, folder).toPandas().set_index("month")
    exact = jobs.metrics_monthly(spark, folder).toPandas().set_index("month")
    assert sorted(got.index) == sorted(exact.index)
    for col in ("paying_customers", "starting_customers", "churned_customers"):
        for month in exact.index:
            e, a = int(exact.loc[month, col]), int(got.loc[month, col])
            assert abs(a - e) <= max(1, 0.05 * e), (col, month, a, e)


def test_dim_date_is_every_day_of_the_covered_years(spark, folder):
    history = _table(spark, folder, "subscription_history")
    first, last = history["valid_from"].min().year, history["valid_from"].max().year
    got = jobs.dim_date(spark, folder).toPandas().sort_values("date_day")
    day = dt.date(first, 1, 1)
    rows = []
    while day <= dt.date(last, 12, 31):
        rows.append(day)
        day += dt.timedelta(days=1)
    assert list(got["date_day"]) == rows
    for r in got.itertuples():
        d = r.date_day
        assert r.month_start == d.replace(day=1)
        assert r.quarter_number == (d.month - 1) // 3 + 1
        assert r.quarter_start == dt.date(d.year, 3 * (r.quarter_number - 1) + 1, 1)
        assert r.day_of_week == (d.isoweekday() % 7)
        assert r.day_name == d.strftime("%A") and r.month_name == d.strftime("%B")
        assert r.is_month_end == ((d + dt.timedelta(days=1)).day == 1)
        assert r.is_weekend == (d.isoweekday() in (6, 7))


def _order_key(created_at, event_id):
    missing = created_at is None or pd.isna(created_at)
    return (0 if missing else 1, pd.Timestamp(0) if missing else pd.Timestamp(created_at), event_id or "")


def test_dq_last_snapshot_compares_latest_event_with_current_record(spark, folder):
    events = jobs.stg_events(spark, folder).toPandas()
    last = {}
    for r in events.itertuples(index=False):
        snapshot = json.loads(r.subscription_snapshot) if r.subscription_snapshot is not None else None
        sid = snapshot.get("id") if isinstance(snapshot, dict) else None
        if not isinstance(sid, str):
            continue
        key = _order_key(r.created_at, r.event_id)
        if sid not in last or key > last[sid][0]:
            last[sid] = (key, r.event_id, snapshot)
    current = jobs.latest_raw_objects(spark, folder).filter("object = 'subscriptions'").toPandas()
    payload = dict(zip(current["id"], current["payload"]))
    subs = jobs.stg_subscriptions(spark, folder).toPandas()
    want = set()
    for r in subs.itertuples(index=False):
        if r.subscription_id not in last:
            continue
        _, event_id, snapshot = last[r.subscription_id]
        if json.loads(payload[r.subscription_id]) != snapshot:
            want.add((r.subscription_id, event_id, snapshot.get("status"), r.status))
    got = jobs.dq_last_snapshot(spark, folder).toPandas()
    assert {tuple(r) for r in got[["subscription_id", "last_event_id", "status_in_event", "status_current"]].itertuples(index=False)} == want


def _shifted(anchor: dt.datetime, months: int) -> dt.datetime:
    if months == 0:
        return anchor
    index = anchor.month - 1 + months
    return anchor.replace(year=anchor.year + index // 12, month=index % 12 + 1, day=min(anchor.day, 28))


def test_billing_periods_follow_the_anchor_day(spark, folder):
    subs = jobs.stg_subscriptions(spark, folder).toPandas()
    moments = [
        pd.Timestamp(v).to_pydatetime()
        for col in ("created_at", "started_at", "canceled_at", "ended_at")
        for v in subs[col]
        if v is not None and not pd.isna(v)
    ]
    horizon = max(moments)
    want = set()
    for r in subs.itertuples(index=False):
        if r.started_at is None or pd.isna(r.started_at):
            continue
        anchor = pd.Timestamp(r.started_at).to_pydatetime()
        stop = horizon if r.ended_at is None or pd.isna(r.ended_at) else pd.Timestamp(r.ended_at).to_pydatetime()
        step = 12 if r.billing_interval == "year" else 1
        k = 0
        while k == 0 or _shifted(anchor, k * step) < stop:
            want.add((r.subscription_id, k, _shifted(anchor, k * step), _shifted(anchor, (k + 1) * step)))
            k += 1
    got = jobs.billing_periods(spark, folder).toPandas()
    rows = {
        (r.subscription_id, r.period_number, pd.Timestamp(r.period_start).to_pydatetime(), pd.Timestamp(r.period_end).to_pydatetime())
        for r in got.itertuples(index=False)
    }
    assert len(got) == len(rows)
    assert rows == want


# Object literal each raw table's records must carry.
OBJECT_LITERALS = {
    "customers": "customer",
    "products": "product",
    "prices": "price",
    "subscriptions": "subscription",
    "invoices": "invoice",
    "charges": "charge",
    "refunds": "refund",
    "events": "event",
}


def test_validate_raw_flags_unparseable_lines_and_wrong_object_literals(spark, folder):
    want = set()
    for obj in RAW_OBJECTS:
        raw = pd.read_parquet(f"{folder}/raw_{obj}.parquet")
        for payload, source_file, line_no in zip(raw["payload"], raw["source_file"], raw["line_no"]):
            if payload is None or not payload.strip():
                continue
            doc = _json_object(payload)
            if doc is None:
                want.add((obj, source_file, int(line_no), "unparseable"))
            elif doc.get("object") is not None and doc.get("object") != OBJECT_LITERALS[obj]:
                want.add((obj, source_file, int(line_no), "object_literal"))
    found = jobs.validate_raw(spark, folder)
    got = found.filter("rule in ('unparseable', 'object_literal')").toPandas()
    rows = {(r.object, r.source_file, int(r.line_no), r.rule) for r in got.itertuples(index=False)}
    assert len(rows) == len(got)
    assert rows == want
    unparseable = {(o, f, n) for o, f, n, rule in want if rule == "unparseable"}
    others = found.filter("rule <> 'unparseable'").toPandas()
    assert not unparseable & {(r.object, r.source_file, int(r.line_no)) for r in others.itertuples(index=False)}


def test_validate_raw_quarantine_holds_each_failing_line_once_with_its_rules(spark, folder, scratch_dir):
    raw = read_raw_tables(spark, folder)
    found = validation.validate_raw(raw, f"{scratch_dir}/quarantine")
    expected = defaultdict(set)
    for r in found.toPandas().itertuples(index=False):
        expected[(r.object, r.source_file, int(r.line_no))].add(r.rule)
    kept = spark.read.parquet(f"{scratch_dir}/quarantine").toPandas()
    assert len(kept) == len(expected) > 0
    for r in kept.itertuples(index=False):
        assert set(r.rules) == expected[(r.object, r.source_file, int(r.line_no))]
        assert r.payload
    with pytest.raises(ValueError):
        validation.validate_raw(raw, f"{scratch_dir}/strict", strict=True)
