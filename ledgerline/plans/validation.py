"""Record validation of raw billing objects, as one Spark job.

Every non-blank line is parsed once and checked against its object's rules;
failing lines go to a quarantine table with their rules, from which the
result, one row per (object, file, line, broken rule), is read.  Strict mode
raises when anything fails.  Unknown extra fields are always allowed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.json import is_json_object, jstr, non_blank, parse_payload
from ledgerline.sources.raw import ID_PREFIX, OBJECT_LITERAL

# Allowed values of the enumerated fields.
SUBSCRIPTION_STATUSES = (
    "trialing",
    "active",
    "past_due",
    "unpaid",
    "canceled",
    "incomplete",
    "incomplete_expired",
    "paused",
)
CANCELLATION_REASONS = ("cancellation_requested", "payment_failed", "payment_disputed")
INVOICE_STATUSES = ("draft", "open", "paid", "uncollectible", "void")
INTERVALS = ("month", "year")
CHARGE_STATUSES = ("succeeded", "pending", "failed")
COUPON_DURATIONS = ("once", "repeating", "forever")

# Integer fields that must be present, and those that must not be negative, per object.
REQUIRED_INTEGERS = {
    "customers": ("created",),
    "products": ("created",),
    "prices": ("created", "unit_amount"),
    "subscriptions": ("created",),
    "invoices": ("created", "amount_due", "amount_paid", "attempt_count", "period_start", "period_end"),
    "charges": ("created", "amount"),
    "refunds": ("created", "amount"),
    "events": ("created",),
}
NON_NEGATIVE = {
    "prices": ("unit_amount",),
    "invoices": ("amount_due", "amount_paid", "attempt_count"),
    "charges": ("amount",),
    "refunds": ("amount",),
}

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def is_integer(v: Column, path: str) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.coalesce(kind.isin(*INTEGER_TYPES), F.lit(False))


def _present(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant").isNotNull() & ~F.coalesce(
        F.is_variant_null(F.try_variant_get(v, path, "variant")), F.lit(False)
    )


def _outside(value: Column, allowed: tuple[str, ...]) -> Column:
    return value.isNotNull() & ~value.isin(*allowed)


def _coupon_rules(coupon: Column) -> list[tuple[str, Column]]:
    pct = F.try_variant_get(coupon, "$.percent_off", "double")
    duration = F.try_variant_get(coupon, "$.duration", "string")
    months_given = _present(coupon, "$.duration_in_months")
    present = coupon.isNotNull()
    return [
        ("percent_off", present & (pct.isNull() | (pct <= 0) | (pct > 100))),
        ("enum", present & _outside(duration, COUPON_DURATIONS)),
        ("repeating_months", present & ((F.coalesce(duration == "repeating", F.lit(False))) != months_given)),
    ]


def _discount_rules(d: Column) -> dict[str, Column]:
    """Broken rules of a discount that holds its coupon as ``coupon`` or ``source.coupon``."""
    coupon = F.coalesce(
        *[F.when(_present(d, path), F.try_variant_get(d, path, "variant")) for path in ("$.coupon", "$.source.coupon")]
    )
    rid = jstr(d, "$.id")
    return {"id_prefix": coupon.isNotNull() & rid.isNotNull() & ~rid.startswith("di_"), **dict(_coupon_rules(coupon))}


def _discount_test(rule: str) -> Callable[[Column], Column]:
    return lambda d: F.coalesce(_discount_rules(d)[rule], F.lit(False))


def _array_any(arr: Column, test) -> Column:
    return F.coalesce(F.exists(arr, test), F.lit(False))


def rules_for(obj: str, v: Column) -> list[tuple[str, Column]]:
    """(rule, broken) pairs for one object type; ``broken`` is a boolean Column."""
    rid = jstr(v, "$.id")
    literal = jstr(v, "$.object")
    rules: list[tuple[str, Column]] = [
        ("id_prefix", ~F.coalesce(rid.startswith(ID_PREFIX[obj]), F.lit(False))),
        ("object_literal", literal.isNotNull() & (literal != OBJECT_LITERAL[obj])),
    ]
    required = [~is_integer(v, f"$.{f}") for f in REQUIRED_INTEGERS[obj]]
    rules.append(("required_integer", reduce(lambda a, b: a | b, required)))
    negative = [F.try_variant_get(v, f"$.{f}", "double") < 0 for f in NON_NEGATIVE.get(obj, ())]
    if negative:
        rules.append(("negative_amount", F.coalesce(reduce(lambda a, b: a | b, negative), F.lit(False))))
    if obj == "prices":
        rules.append(("enum", _outside(jstr(v, "$.recurring.interval"), INTERVALS)))
    if obj == "invoices":
        rules.append(("enum", _outside(jstr(v, "$.status"), INVOICE_STATUSES)))
    if obj == "charges":
        rules.append(("enum", _outside(jstr(v, "$.status"), CHARGE_STATUSES)))
    if obj == "subscriptions":
        status = jstr(v, "$.status")
        items = F.try_variant_get(v, "$.items.data", "array<variant>")
        discounts = F.try_variant_get(v, "$.discounts", "array<variant>")
        rules += [
            (
                "id_prefix",
                _array_any(items, lambda x: ~F.coalesce(jstr(x, "$.id").startswith("si_"), F.lit(False))),
            ),
            ("item_quantity", _array_any(items, lambda x: F.try_variant_get(x, "$.quantity", "double") < 1)),
            (
                "enum",
                _outside(status, SUBSCRIPTION_STATUSES)
                | _outside(jstr(v, "$.cancellation_details.reason"), CANCELLATION_REASONS)
                | _array_any(items, lambda x: _outside(jstr(x, "$.price.recurring.interval"), INTERVALS)),
            ),
            (
                "canceled_without_end",
                F.coalesce(status == "canceled", F.lit(False))
                & (~_present(v, "$.canceled_at") | ~_present(v, "$.ended_at")),
            ),
            (
                "trialing_without_trial_end",
                F.coalesce(status == "trialing", F.lit(False)) & ~_present(v, "$.trial_end"),
            ),
        ]
        single = _discount_rules(F.try_variant_get(v, "$.discount", "variant"))
        for rule, broken in single.items():
            rules.append((rule, broken))
            rules.append((rule, _array_any(discounts, _discount_test(rule))))
    # Merge rules that share a name.
    merged: dict[str, Column] = {}
    for rule, broken in rules:
        merged[rule] = merged.get(rule, F.lit(False)) | F.coalesce(broken, F.lit(False))
    return list(merged.items())


def broken_rules(obj: str, payload: str, v: Column) -> Column:
    """Names of the rules that a line of one raw table breaks; ``v`` is its parsed value.

    A line that holds no JSON object breaks the one rule ``unparseable``.
    """
    broken = F.array_compact(F.array(*[F.when(b, F.lit(r)) for r, b in rules_for(obj, v)]))
    return F.when(is_json_object(payload, v), broken).otherwise(F.array(F.lit("unparseable")))


def failing_lines(raw: DataFrame, obj: str) -> DataFrame:
    """Lines of one raw table that break a rule: object, source_file, line_no, payload, record_id, rules."""
    v = F.col("v")
    lines = raw.filter(non_blank("payload")).select("source_file", "line_no", "payload", parse_payload("payload").alias("v"))
    return (
        lines.select(
            F.lit(obj).alias("object"),
            "source_file",
            "line_no",
            "payload",
            F.when(is_json_object("payload", v), jstr(v, "$.id")).alias("record_id"),
            broken_rules(obj, "payload", v).alias("rules"),
        )
        .filter(F.size("rules") > 0)
        .distinct()
    )


def validate_raw(raw_tables: dict[str, DataFrame], quarantine: str, strict: bool = False) -> DataFrame:
    """Check every raw table: object, source_file, line_no, record_id, rule.

    Failing lines are written to ``quarantine``, a new parquet table
    partitioned by object. Lines loaded twice count once. With ``strict`` any
    failing line raises an error, after the table is written.
    """
    failing = reduce(lambda a, b: a.unionByName(b), [failing_lines(raw, obj) for obj, raw in raw_tables.items()])
    failing.write.partitionBy("object").parquet(quarantine)
    kept = failing.sparkSession.read.schema(failing.schema).parquet(quarantine)
    if strict:
        first = kept.drop("payload").first()
        if first:
            raise ValueError(f"raw records fail validation, first: {first.asDict()}")
    return kept.select("object", "source_file", "line_no", "record_id", F.explode("rules").alias("rule")).distinct()
