"""Subscription history and month-end state.

Versions come from subscription events (one per event, in force from the
event time) or, for subscriptions never seen in the event feed, from the
current record (a start version and, when canceled, an end version).

Month-end state is computed by explosion instead of a range join: each
version is expanded to exactly the months whose end it governs, so the work
is linear in the output and no (months x versions) pairs are ever tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.scd2 import close_versions, months_in_force, version_order
from ledgerline.plans.staging import SUBSCRIPTION_COLUMNS

VERSION_COLUMNS = ("event_id", "event_type", "valid_from", "valid_to") + SUBSCRIPTION_COLUMNS

PAYING_STATUSES = ("active", "past_due")


def subscriptions_without_events(stg_subscriptions: DataFrame, events: DataFrame) -> DataFrame:
    """Current subscriptions whose id appears in no subscription event snapshot."""
    seen = events.select(F.col("subscription_id").alias("_seen_id")).filter(F.col("_seen_id").isNotNull()).distinct()
    return stg_subscriptions.join(seen, stg_subscriptions["subscription_id"] == seen["_seen_id"], "left_anti")


def subscription_versions(stg_subscriptions: DataFrame, events: DataFrame) -> DataFrame:
    """Every version of every subscription with its validity interval.

    ``events`` is the staged event table with snapshot fields
    (``subscription_events``).
    """
    from_events = events.select(
        "event_id",
        "event_type",
        F.col("event_created_at").alias("valid_from"),
        *SUBSCRIPTION_COLUMNS,
    )
    # Versions from the current record count only for subscriptions no event
    # mentions.  Instead of an anti join (a second pass over the events), both
    # kinds are unioned and a per-subscription flag drops record versions of
    # subscriptions that have event versions; the flag's window and the one
    # that closes versions have the same order, so versions are sorted once.
    start_status = (
        F.when(
            F.col("status").isNull() | (F.col("status") == "canceled"),
            F.when(F.col("ended_at") == F.col("trial_ended_at"), F.lit("trialing")).otherwise(F.lit("active")),
        ).otherwise(F.col("status"))
    )
    # One pass over the current records: a start version for each, plus an
    # end version for canceled ones, as an exploded array of two structs.
    start = F.struct(
        F.lit(None).cast("string").alias("event_id"),
        F.lit("snapshot.start").alias("event_type"),
        F.col("started_at").alias("valid_from"),
        *[start_status.alias(c) if c == "status" else F.col(c) for c in SUBSCRIPTION_COLUMNS],
    )
    end = F.struct(
        F.lit(None).cast("string").alias("event_id"),
        F.lit("snapshot.end").alias("event_type"),
        F.col("ended_at").alias("valid_from"),
        *SUBSCRIPTION_COLUMNS,
    )
    ended = (F.col("status") == "canceled") & F.col("ended_at").isNotNull()
    both = F.when(ended, F.array(start, end)).otherwise(F.array(start))
    record_versions = stg_subscriptions.select(F.explode(both).alias("_v")).select("_v.*")
    from_record = record_versions.withColumn("_from_events", F.lit(False))
    versions = from_events.withColumn("_from_events", F.lit(True)).unionByName(from_record)
    tiebreak = ("event_id", "event_type")
    all_versions = version_order("subscription_id", "valid_from", tiebreak).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    has_events = F.max("_from_events").over(all_versions)
    versions = (
        versions.withColumn("_has_events", has_events)
        .filter(F.col("_from_events") | ~F.col("_has_events"))
        .drop("_from_events", "_has_events")
    )
    closed = close_versions(versions, "subscription_id", "valid_from", tiebreak)
    return closed.select(*VERSION_COLUMNS)


def with_plan(versions: DataFrame, dim_plan: DataFrame) -> DataFrame:
    """Versions with plan tier and current flag: the history without its ids."""
    tiers = dim_plan.select(F.col("price_id").alias("_price_id"), F.col("plan_tier"))
    joined = versions.join(F.broadcast(tiers), versions["price_id"] == tiers["_price_id"], "left")
    return joined.select(
        "subscription_id",
        "customer_id",
        "event_id",
        "event_type",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "status",
        "price_id",
        "product_id",
        "plan_tier",
        "billing_interval",
        "unit_amount_cents",
        "quantity",
        "item_count",
        "discount_percent_off",
        "discount_started_at",
        "discount_ended_at",
        "is_cancel_at_period_end",
        "cancellation_reason",
    )


def with_version_id(versions: DataFrame) -> DataFrame:
    """``versions`` with a stable md5 id, which is taken from the row itself."""
    version_id = F.md5(
        F.concat(
            F.col("subscription_id"),
            F.date_format("valid_from", "yyyy-MM-dd HH:mm:ss"),
            F.coalesce(F.col("event_id"), F.lit("")),
        )
    )
    return versions.select(version_id.alias("subscription_version_id"), "*")


def subscription_history(versions: DataFrame, dim_plan: DataFrame) -> DataFrame:
    """SCD2 dimension: versions with plan tier, current flag and a stable md5 id."""
    return with_version_id(with_plan(versions, dim_plan))


def report_end(history: DataFrame) -> DataFrame:
    """One row, one column ``report_end``: month of the latest version start."""
    return history.agg(F.trunc(F.max("valid_from").cast("date"), "MM").alias("report_end"))


def customer_month_spine(history: DataFrame, end: DataFrame | None = None) -> DataFrame:
    """Every month from each customer's first version month through the report end.

    ``end`` (one row, ``report_end``) defaults to the report end of ``history``;
    pass it when ``history`` holds only some customers.
    """
    firsts = history.groupBy("customer_id").agg(F.trunc(F.min("valid_from").cast("date"), "MM").alias("_first"))
    spine = firsts.crossJoin(F.broadcast(report_end(history) if end is None else end))
    months = F.when(
        F.col("_first").isNotNull() & (F.col("_first") <= F.col("report_end")),
        F.sequence(F.col("_first"), F.col("report_end"), F.expr("INTERVAL 1 MONTH")),
    )
    return spine.select("customer_id", F.explode(months).alias("month"))


def subscription_mrr(next_month: Column) -> Column:
    """Monthly recurring revenue of one version in cents, as double.

    Zero unless the status pays; annual prices are spread over twelve months;
    the discount applies when it started before ``next_month`` and has not
    ended before it.
    """
    discount_live = (F.col("discount_started_at") < next_month) & (
        F.col("discount_ended_at").isNull() | (F.col("discount_ended_at") >= next_month)
    )
    pct = F.when(discount_live, F.coalesce(F.col("discount_percent_off"), F.lit(0.0))).otherwise(F.lit(0.0))
    gross = F.col("unit_amount_cents").cast("double") * F.col("quantity").cast("double")
    monthly = F.when(F.col("billing_interval") == "year", gross / F.lit(12.0)).otherwise(gross)
    return F.when(F.col("status").isin(*PAYING_STATUSES), monthly * (F.lit(1.0) - pct / F.lit(100.0))).otherwise(
        F.lit(0.0)
    )


# Monthly revenue of a version is unit x seats x (100 - pct) / 100 / (12 or 1).
# Scaled by MRR_DENOMINATOR it is an integer for percents with up to
# PERCENT_DIGITS decimals, so month totals can be summed exactly and rounded
# exactly at halves.
PERCENT_DIGITS = 10
MRR_DENOMINATOR = 12 * 100 * 10**PERCENT_DIGITS


def subscription_mrr_scaled(next_month: Column) -> Column:
    """Version MRR times ``MRR_DENOMINATOR`` as an exact DECIMAL(38, 0)."""
    discount_live = (F.col("discount_started_at") < next_month) & (
        F.col("discount_ended_at").isNull() | (F.col("discount_ended_at") >= next_month)
    )
    pct = F.when(discount_live, F.coalesce(F.col("discount_percent_off"), F.lit(0.0))).otherwise(F.lit(0.0))
    left = F.lit(100) - pct.cast(f"decimal(13,{PERCENT_DIGITS})")
    kept = (left * F.lit(10**PERCENT_DIGITS)).cast("decimal(38,0)")
    per_month = F.when(F.col("billing_interval") == "year", F.lit(1)).otherwise(F.lit(12)).cast("decimal(38,0)")
    gross = F.col("unit_amount_cents").cast("decimal(38,0)") * F.col("quantity").cast("decimal(38,0)")
    return F.when(F.col("status").isin(*PAYING_STATUSES), gross * kept * per_month).otherwise(
        F.lit(0).cast("decimal(38,0)")
    )


def _rounded_cents(scaled: Column) -> Column:
    """Whole cents of revenue times ``MRR_DENOMINATOR``; halves go away from zero, exactly."""
    size = F.abs(scaled).cast("decimal(38,0)")
    cents = F.call_function("div", 2 * size + F.lit(MRR_DENOMINATOR), F.lit(2 * MRR_DENOMINATOR))
    return F.when(scaled < 0, -cents).otherwise(cents)


def version_months(history: DataFrame, scaled: bool = False, end: DataFrame | None = None) -> DataFrame:
    """One row per (version, month) for every month end the version governs."""
    end = F.broadcast(report_end(history) if end is None else end)
    exploded = history.crossJoin(end).select(
        "*", F.explode(months_in_force(F.col("valid_from"), F.col("valid_to"), F.col("report_end"))).alias("month")
    )
    next_month = F.add_months(F.col("month"), 1).cast("timestamp_ntz")
    return exploded.select(
        "customer_id",
        "month",
        "subscription_id",
        "status",
        "plan_tier",
        "billing_interval",
        "cancellation_reason",
        ((F.col("status") == "canceled") & (F.col("valid_from") >= F.col("month").cast("timestamp_ntz"))).alias(
            "is_canceled_this_month"
        ),
        subscription_mrr(next_month).alias("subscription_mrr_cents"),
        *([subscription_mrr_scaled(next_month).alias("_mrr_scaled")] if scaled else []),
    )


def state_at_month_end(history: DataFrame, spine: DataFrame, end: DataFrame | None = None) -> DataFrame:
    """Per spine row, each version in force at its month end; unmatched rows once with NULLs."""
    vm = version_months(history, end=end)
    keys = vm.select("customer_id", "month").distinct()
    unmatched = spine.join(
        keys,
        spine["customer_id"].eqNullSafe(keys["customer_id"]) & (spine["month"] == keys["month"]),
        "left_anti",
    )
    empty = [
        F.lit(None).cast(t).alias(c)
        for c, t in (
            ("subscription_id", "string"),
            ("status", "string"),
            ("plan_tier", "string"),
            ("billing_interval", "string"),
            ("cancellation_reason", "string"),
            ("is_canceled_this_month", "boolean"),
            ("subscription_mrr_cents", "double"),
        )
    ]
    return vm.unionByName(unmatched.select("customer_id", "month", *empty))


def roll_up_months(vm: DataFrame, *more: str) -> DataFrame:
    """Aggregate version-months to one row per (customer, month) with state present; the flags ``more`` hold if any row's does.

    Rows are moved before they are aggregated: few versions of a customer meet
    earlier, and looking for them would sort all rows once more. A month of a
    customer with very many subscriptions is still a small part of all rows.
    All shuffle partitions are used: these rows compress well, so partitions
    joined by their compressed size don't fit in memory when they are sorted.
    """
    partitions = int(vm.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paying = F.col("subscription_mrr_cents") > 0
    # The highest paying subscription decides on the plan.
    ranked = ("subscription_mrr_cents", "subscription_id", "plan_tier", "billing_interval")
    narrow = vm.select(
        "customer_id",
        "month",
        "_mrr_scaled",
        *[F.when(paying, F.col(c)).alias(c) for c in ranked],
        (F.col("status") == "past_due").alias("_past_due"),
        F.when(F.col("is_canceled_this_month"), F.col("cancellation_reason")).alias("cancellation_reason"),
        *more,
    )
    return narrow.repartition(partitions, "customer_id", "month").groupBy("customer_id", "month").agg(
        F.sum("_mrr_scaled").alias("_mrr_scaled"),
        F.max(F.when(F.col("subscription_mrr_cents").isNotNull(), F.struct(*ranked))).alias("_top"),
        F.bool_or("_past_due").alias("has_past_due_subscription"),
        F.max("cancellation_reason").alias("cancellation_reason"),
        *[F.bool_or(flag).alias(flag) for flag in more],
    )


def customer_months(history: DataFrame, spine: DataFrame, end: DataFrame | None = None) -> DataFrame:
    """One revenue row per customer and spine month.

    Version-months and spine months are aggregated together, so both are moved
    once and neither is joined.
    """
    vm = version_months(history, scaled=True, end=end).withColumn("_in_spine", F.lit(False))
    both = vm.unionByName(spine.select("customer_id", "month", F.lit(True).alias("_in_spine")), allowMissingColumns=True)
    return roll_up_months(both, "_in_spine").filter("_in_spine").select(
        "customer_id",
        "month",
        _rounded_cents(F.coalesce("_mrr_scaled", F.lit(0))).alias("mrr_cents"),
        F.col("_top.plan_tier").alias("plan_tier"),
        F.col("_top.billing_interval").alias("billing_interval"),
        "has_past_due_subscription",
        "cancellation_reason",
    )
