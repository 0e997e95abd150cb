"""Refreshing the written monthly fact, against a full rebuild."""

from __future__ import annotations

import json

import pytest

from ledgerline import Warehouse
from ledgerline.plans.facts import FACT_COLUMNS
from ledgerline.plans.incremental import CustomerMrrTable, _changed_customers, source_files
from ledgerline.sources.raw import read_raw_tables
from tests.conftest import data_dir


def _rows(fact) -> list[str]:
    return sorted(str(tuple(r)) for r in fact.select(*FACT_COLUMNS).collect())


def _until(raw, stamp: str):
    """The raw rows of files pulled before ``stamp``; the catalog's first copies are always there."""
    return {o: df.filter(f"split(source_file, '/')[2] < '{stamp}'") for o, df in raw.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshes_give_the_full_rebuild(spark, tmp_path, folder):
    raw = read_raw_tables(spark, data_dir(folder))
    table = CustomerMrrTable(spark, str(tmp_path), buckets=4)
    for stamp in ("2024", "3"):
        assert table.refresh(_until(raw, stamp))
        assert _rows(table.read()) == _rows(Warehouse(spark, _until(raw, stamp)).customer_mrr_monthly)
    generation = table.log.latest()
    assert not table.refresh(raw)
    assert table.log.latest() == table.table.index.latest() == generation


def test_a_late_event_writes_only_the_bucket_of_its_customer(spark, tmp_path):
    raw = read_raw_tables(spark, data_dir("sf0.001"))
    table = CustomerMrrTable(spark, str(tmp_path), buckets=64)
    table.refresh(raw)
    before = table.table.folders()
    one = Warehouse(spark, raw).subscription_history.filter("event_id IS NOT NULL AND is_current AND status = 'active'").first()
    # A made-up event that doubles the seats of one subscription shortly after its last one.
    payload = next(p for p in (json.loads(r.payload) for r in raw["events"].filter(f"payload LIKE '%{one.event_id}%'").collect()) if p["id"] == one.event_id)
    payload["id"], payload["created"] = "evt_late", payload["created"] + 1
    payload["data"]["object"]["items"]["data"][0]["quantity"] *= 2
    late = spark.createDataFrame([(json.dumps(payload), "raw/events/30000101T000000Z_inc_s000.jsonl", 1, None)], raw["events"].schema)
    raw["events"] = raw["events"].union(late)
    assert table.refresh(raw)
    changed = {b for b, folders in table.table.folders().items() if folders != before.get(b)}
    assert len(changed) == 1
    assert _rows(table.read()) == _rows(Warehouse(spark, raw).customer_mrr_monthly)


def test_changed_customers_are_found_in_records_parsed_once(spark):
    raw = read_raw_tables(spark, data_dir("sf0.001"))
    earlier, files = source_files(_until(raw, "20240101")), source_files(raw)
    changed = _changed_customers(raw, earlier, files.join(earlier, "source_file", "left_anti"), Warehouse(spark, raw).subscription_history.limit(0))
    assert "data.object.customer" not in changed._jdf.queryExecution().optimizedPlan().toString()
