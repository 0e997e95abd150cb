"""Staging: one typed row per billing object, from its newest copy.

Each raw table is parsed once; the typed fields are projected from the
VARIANT and carried through the newest-copy aggregation, so the payload text
is never shuffled and never parsed twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.json import epoch_to_ts, is_json_object, jget, jint, jlong, jstr, jts, parse_payload
from ledgerline.operators.dedupe import keep_newest
from ledgerline.sources.raw import with_payload

SUBSCRIPTION_COLUMNS = (
    "subscription_id",
    "customer_id",
    "status",
    "created_at",
    "started_at",
    "trial_started_at",
    "trial_ended_at",
    "canceled_at",
    "ended_at",
    "is_cancel_at_period_end",
    "cancellation_reason",
    "item_count",
    "price_id",
    "product_id",
    "unit_amount_cents",
    "billing_interval",
    "quantity",
    "discount_percent_off",
    "discount_started_at",
    "discount_ended_at",
)


def newest_records(raw: DataFrame, fields: Callable[[Column], list[Column]]) -> DataFrame:
    """Newest copy per payload id with ``fields(v)`` projected from it.

    Keeps ``id``, ``source_file``, ``line_no`` and ``loaded_at`` of the
    winning line.  Ties inside one file go to the later line.
    """
    lines = with_payload(raw)
    position = [c for c in ("source_file", "line_no", "loaded_at") if c in lines.columns]
    typed = lines.select("id", *position, *fields(F.col("v")))
    return keep_newest(typed, ["id"], ["source_file", "line_no"], drop_null_keys=True)


_COUPON = "coupon struct<percent_off double>"
_DISCOUNT = f"struct<start bigint, end bigint, {_COUPON}, source struct<{_COUPON}>>"
_ITEM = "struct<quantity int, price struct<id string, product string, unit_amount bigint, recurring struct<interval string>>>"
_SUBSCRIPTION = (
    "struct<id string, customer string, status string, created bigint, start_date bigint, trial_start bigint, trial_end bigint, "
    "canceled_at bigint, ended_at bigint, cancel_at_period_end boolean, cancellation_details struct<reason string>, "
    f"items struct<data array<variant>>, discounts array<variant>, discount {_DISCOUNT}>"
)


def subscription_fields(v: Column, base: str = "$") -> list[Column]:
    """The twenty typed subscription columns read from a subscription object at ``base``.

    Only the first item feeds price and quantity.  The discount is read from
    ``discounts[0].coupon``, then ``discounts[0].source.coupon``, then the
    single ``discount`` object; discounts given as bare id strings give NULL.

    The object is read in one pass: looking up each field by its own path
    takes longer than parsing the line.
    """
    s = jget(v, base, _SUBSCRIPTION)
    item = jget(F.get(s["items"]["data"], F.lit(0)), "$", _ITEM)
    first = jget(F.get(s["discounts"], F.lit(0)), "$", _DISCOUNT)
    single = s["discount"]
    return [
        s["id"].alias("subscription_id"),
        s["customer"].alias("customer_id"),
        s["status"].alias("status"),
        epoch_to_ts(s["created"]).alias("created_at"),
        epoch_to_ts(s["start_date"]).alias("started_at"),
        epoch_to_ts(s["trial_start"]).alias("trial_started_at"),
        epoch_to_ts(s["trial_end"]).alias("trial_ended_at"),
        epoch_to_ts(s["canceled_at"]).alias("canceled_at"),
        epoch_to_ts(s["ended_at"]).alias("ended_at"),
        F.coalesce(s["cancel_at_period_end"], F.lit(False)).alias("is_cancel_at_period_end"),
        s["cancellation_details"]["reason"].alias("cancellation_reason"),
        F.when(s["items"]["data"].isNotNull(), F.size(s["items"]["data"])).alias("item_count"),
        item["price"]["id"].alias("price_id"),
        item["price"]["product"].alias("product_id"),
        item["price"]["unit_amount"].alias("unit_amount_cents"),
        item["price"]["recurring"]["interval"].alias("billing_interval"),
        item["quantity"].alias("quantity"),
        F.coalesce(
            first["coupon"]["percent_off"], first["source"]["coupon"]["percent_off"], single["coupon"]["percent_off"]
        ).alias("discount_percent_off"),
        F.coalesce(epoch_to_ts(first["start"]), epoch_to_ts(single["start"])).alias("discount_started_at"),
        F.coalesce(epoch_to_ts(first["end"]), epoch_to_ts(single["end"])).alias("discount_ended_at"),
    ]


def subscription_snapshots(subscriptions: DataFrame, events: DataFrame) -> DataFrame:
    """The twenty subscription fields of every raw row that holds a subscription.

    These are current records (``object`` is subscriptions) and the snapshots
    that subscription events carry (events). Older copies and repeated lines
    count as well.
    """
    place = ("source_file", "line_no")
    current = subscriptions.select(*place, "payload", parse_payload("payload").alias("v")).filter(is_json_object("payload", F.col("v")))
    parsed = events.select(*place, parse_payload("payload").alias("v"))
    snapshot = F.schema_of_variant(F.try_variant_get("v", "$.data.object", "variant"))
    changes = parsed.filter(jstr(F.col("v"), "$.type").startswith("customer.subscription.") & snapshot.startswith("OBJECT"))
    return current.select(F.lit("subscriptions").alias("object"), *place, *subscription_fields(F.col("v"))).unionByName(
        changes.select(F.lit("events").alias("object"), *place, *subscription_fields(F.col("v"), "$.data.object"))
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    def fields(v: Column) -> list[Column]:
        return [
            jstr(v, "$.name").alias("customer_name"),
            jstr(v, "$.email").alias("email"),
            F.coalesce(jstr(v, "$.metadata.country"), jstr(v, "$.address.country")).alias("country"),
            jstr(v, "$.metadata.industry").alias("industry"),
            jstr(v, "$.metadata.employee_band").alias("employee_band"),
            jts(v, "$.created").alias("created_at"),
        ]

    return newest_records(raw, fields).select(
        F.col("id").alias("customer_id"), "customer_name", "email", "country", "industry", "employee_band", "created_at"
    )


def stg_products(raw: DataFrame) -> DataFrame:
    def fields(v: Column) -> list[Column]:
        return [
            jstr(v, "$.name").alias("product_name"),
            F.coalesce(jstr(v, "$.metadata.tier"), F.lower(jstr(v, "$.name"))).alias("plan_tier"),
            jts(v, "$.created").alias("created_at"),
        ]

    return newest_records(raw, fields).select(F.col("id").alias("product_id"), "product_name", "plan_tier", "created_at")


def stg_prices(raw: DataFrame) -> DataFrame:
    def fields(v: Column) -> list[Column]:
        return [
            jstr(v, "$.product").alias("product_id"),
            jstr(v, "$.nickname").alias("price_nickname"),
            jlong(v, "$.unit_amount").alias("unit_amount_cents"),
            jstr(v, "$.currency").alias("currency"),
            jstr(v, "$.recurring.interval").alias("billing_interval"),
            F.coalesce(jint(v, "$.recurring.interval_count"), F.lit(1)).alias("interval_count"),
            jts(v, "$.created").alias("created_at"),
        ]

    return newest_records(raw, fields).select(
        F.col("id").alias("price_id"),
        "product_id",
        "price_nickname",
        "unit_amount_cents",
        "currency",
        "billing_interval",
        "interval_count",
        "created_at",
    )


def stg_subscriptions_with_payload(raw: DataFrame) -> DataFrame:
    """Current subscriptions plus ``current_json``, the canonical JSON of the newest copy."""

    def fields(v: Column) -> list[Column]:
        return [jstr(v, "$").alias("current_json")] + subscription_fields(v)

    # The id column equals subscription_id; keep only the typed columns.
    return newest_records(raw, fields).select(*SUBSCRIPTION_COLUMNS, "current_json")


def stg_subscriptions(raw: DataFrame) -> DataFrame:
    def fields(v: Column) -> list[Column]:
        return subscription_fields(v)

    return newest_records(raw, fields).select(*SUBSCRIPTION_COLUMNS)


SUBSCRIPTION_EVENT_PREFIX = "customer.subscription."


def event_records(raw: DataFrame, text: bool = False) -> DataFrame:
    """Newest copy of every event (any type) with the snapshot's twenty fields.

    With ``text`` also the snapshot's JSON as ``subscription_snapshot``, which
    takes up most of an event.
    """

    def fields(v: Column) -> list[Column]:
        return [
            jstr(v, "$.type").alias("event_type"),
            jts(v, "$.created").alias("event_created_at"),
            *([jstr(v, "$.data.object").alias("subscription_snapshot")] if text else []),
        ] + subscription_fields(v, "$.data.object")

    return newest_records(raw, fields)


def only_subscription_events(events: DataFrame) -> DataFrame:
    """Keep subscription events (type judged on the winning copy); ``id`` becomes ``event_id``."""
    return events.filter(F.col("event_type").startswith(SUBSCRIPTION_EVENT_PREFIX)).withColumnRenamed(
        "id", "event_id"
    )


def subscription_events(raw: DataFrame, text: bool = False) -> DataFrame:
    """Newest copy of each subscription event with the snapshot's twenty fields.

    Keeps events whose type starts with ``customer.subscription.``; the type
    is judged on the winning copy.  Carries the winning line's position
    (``source_file``, ``line_no``) for feed-order checks, and with ``text`` the
    snapshot's JSON.
    """
    return only_subscription_events(event_records(raw, text))


def stg_events(raw: DataFrame) -> DataFrame:
    """Every subscription event with the JSON of its snapshot."""

    def fields(v: Column) -> list[Column]:
        return [
            jstr(v, "$.type").alias("event_type"),
            jts(v, "$.created").alias("event_created_at"),
            jstr(v, "$.data.object").alias("subscription_snapshot"),
        ]

    return only_subscription_events(newest_records(raw, fields)).select("event_id", "event_type", F.col("event_created_at").alias("created_at"), "subscription_snapshot")


def stg_invoices(raw: DataFrame) -> DataFrame:
    def fields(v: Column) -> list[Column]:
        return [
            jstr(v, "$.customer").alias("customer_id"),
            jstr(v, "$.subscription").alias("subscription_id"),
            jstr(v, "$.status").alias("invoice_status"),
            jstr(v, "$.billing_reason").alias("billing_reason"),
            jlong(v, "$.amount_due").alias("amount_due_cents"),
            jlong(v, "$.amount_paid").alias("amount_paid_cents"),
            jint(v, "$.attempt_count").alias("attempt_count"),
            jts(v, "$.created").alias("created_at"),
            jts(v, "$.period_start").alias("period_started_at"),
            jts(v, "$.period_end").alias("period_ended_at"),
        ]

    return newest_records(raw, fields).select(
        F.col("id").alias("invoice_id"),
        "customer_id",
        "subscription_id",
        "invoice_status",
        "billing_reason",
        "amount_due_cents",
        "amount_paid_cents",
        "attempt_count",
        "created_at",
        "period_started_at",
        "period_ended_at",
    )


def stg_charges(raw: DataFrame) -> DataFrame:
    def fields(v: Column) -> list[Column]:
        return [
            jstr(v, "$.customer").alias("customer_id"),
            F.coalesce(jstr(v, "$.invoice"), jstr(v, "$.metadata.invoice")).alias("invoice_id"),
            jstr(v, "$.status").alias("charge_status"),
            jstr(v, "$.failure_code").alias("failure_code"),
            jlong(v, "$.amount").alias("amount_cents"),
            jstr(v, "$.currency").alias("currency"),
            jts(v, "$.created").alias("created_at"),
        ]

    return newest_records(raw, fields).select(
        F.col("id").alias("charge_id"),
        "customer_id",
        "invoice_id",
        "charge_status",
        "failure_code",
        "amount_cents",
        "currency",
        "created_at",
    )


def stg_refunds(raw: DataFrame) -> DataFrame:
    def fields(v: Column) -> list[Column]:
        return [
            jstr(v, "$.charge").alias("charge_id"),
            jstr(v, "$.reason").alias("refund_reason"),
            jlong(v, "$.amount").alias("amount_cents"),
            jts(v, "$.created").alias("created_at"),
        ]

    return newest_records(raw, fields).select(
        F.col("id").alias("refund_id"), "charge_id", "refund_reason", "amount_cents", "created_at"
    )


def latest_raw_objects(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Newest copy of every object of every raw table, with its number of copies."""
    parts = []
    for obj, raw in raw_tables.items():
        lines = with_payload(raw, "payload")
        newest = keep_newest(
            lines.select("id", "payload", "source_file", "line_no", "loaded_at"),
            ["id"],
            ["source_file", "line_no"],
            copies_col="copies",
            drop_null_keys=True,
        )
        parts.append(
            newest.select(F.lit(obj).alias("object"), "id", "payload", "source_file", "loaded_at", "copies")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
