"""What is read from subscription events, and where their JSON is kept."""

from __future__ import annotations

import json

from ledgerline import Warehouse
from ledgerline.sources.raw import RAW_OBJECTS


def test_history_does_not_carry_the_json_of_snapshots(spark):
    # Made-up events with discounts and items in every shape.
    shapes = [
        {"items": {"data": [{"quantity": 2, "price": {"id": "p", "unit_amount": 5}}, {}]}, "discounts": ["di_1"]},
        {"items": {"data": []}, "discounts": [{"start": 0, "source": {"coupon": {"percent_off": 10}}}]},
        {"items": "none", "discount": {"end": 0, "coupon": {"percent_off": 7.5}}},
    ]
    lines = []
    for n, shape in enumerate(shapes, 1):
        event = {"id": f"evt_{n}", "type": "customer.subscription.updated", "created": n, "data": {"object": {"id": f"sub_{n}", **shape}}}
        lines.append((json.dumps(event), "raw/events/a", n))
    schema = "payload string, source_file string, line_no int"
    w = Warehouse(spark, {o: spark.createDataFrame(lines if o == "events" else [], schema) for o in RAW_OBJECTS})
    assert "subscription_snapshot" not in w.subscription_events.columns
    columns = ["item_count", "quantity", "price_id", "unit_amount_cents", "discount_percent_off"]
    found = w.subscription_history.join(w.subscription_events.select("event_id"), "event_id").orderBy("event_id")
    assert [r.quantity for r in found.collect()] == [2, None, None]
    typed = [tuple(r) for r in w.subscription_events.orderBy("event_id").select(columns).collect()]
    assert typed == [(2, 2, "p", 5, None), (0, None, None, None, 10.0), (None, None, None, None, 7.5)]
    snapshots = {r.event_id: json.loads(r.subscription_snapshot) for r in w.stg_events.collect()}
    assert snapshots == {f"evt_{n}": {"id": f"sub_{n}", **shape} for n, shape in enumerate(shapes, 1)}
