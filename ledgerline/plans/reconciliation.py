"""Where the books disagree: money recorded but not moved, service given but not billed, and why revenue moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.scd2 import months_in_force
from ledgerline.plans.history import PAYING_STATUSES, report_end


def _cents(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0).cast("bigint"))


def cash_reconciliation(stg_invoices: DataFrame, stg_charges: DataFrame, stg_refunds: DataFrame) -> DataFrame:
    """Invoices, charges and refunds whose recorded and moved money differ, one row per finding and record.

    An invoice's payment should equal its succeeded charges, and a charge's
    refunds should not exceed what it collected. Charges and refunds that point
    at no known record are findings too. Null amounts count as 0.
    """

    def finding(name: str | Column, record: str, customer: Column, expected: Column, actual: Column) -> list[Column]:
        kind = F.lit(name) if isinstance(name, str) else name
        amounts = [expected.cast("bigint").alias("expected_cents"), actual.cast("bigint").alias("actual_cents")]
        return [kind.alias("finding"), F.col(record).alias("record_id"), customer.cast("string").alias("customer_id"), *amounts]

    customer, nothing = F.col("customer_id"), F.lit(0)
    succeeded = stg_charges.filter("charge_status = 'succeeded'")
    charged = succeeded.groupBy("invoice_id").agg(F.sum("amount_cents").alias("charged"))
    paid, moved = _cents("amount_paid_cents"), _cents("charged")
    invoices = stg_invoices.join(charged, "invoice_id", "left").filter(paid != moved)
    refunded = stg_refunds.groupBy("charge_id").agg(F.sum("amount_cents").alias("refunded"))
    collected = F.when(F.col("charge_status") == "succeeded", _cents("amount_cents")).otherwise(0)
    over = stg_charges.join(refunded, "charge_id").filter(_cents("refunded") > collected)
    parts = [
        invoices.select(finding(F.when(moved < paid, "not_collected").otherwise("not_recorded"), "invoice_id", customer, paid, moved)),
        succeeded.join(stg_invoices.select("invoice_id"), "invoice_id", "left_anti").select(
            finding("unknown_invoice", "charge_id", customer, nothing, _cents("amount_cents"))
        ),
        over.select(finding("over_refunded", "charge_id", customer, collected, _cents("refunded"))),
        stg_refunds.join(stg_charges.select("charge_id"), "charge_id", "left_anti").select(
            finding("unknown_charge", "refund_id", F.lit(None), nothing, _cents("amount_cents"))
        ),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def unbilled_service(versions: DataFrame, stg_invoices: DataFrame) -> DataFrame:
    """Stretches of paid service that no invoice covers, with the monthly price of the version in force at their start.

    Starts and ends of service and of billing periods are put in one order for
    each subscription and counted along it, so no interval is compared with
    another one. Service after the latest invoice is not due yet.
    """
    price = F.col("unit_amount_cents").cast("double") * F.col("quantity")
    version = F.struct("valid_from", "customer_id", F.when(F.col("billing_interval") == "year", price / 12).otherwise(price).alias("monthly_cents"))
    latest = F.broadcast(stg_invoices.agg(F.max("created_at").alias("latest")))
    served = versions.filter(F.col("status").isin(*PAYING_STATUSES)).crossJoin(latest)
    served = served.select("subscription_id", F.col("valid_from").alias("start"), F.least("valid_to", "latest").alias("end"), version.alias("version"))
    billed = stg_invoices.filter("invoice_status IS NULL OR invoice_status NOT IN ('draft', 'void')").select(
        "subscription_id", F.col("period_started_at").alias("start"), F.col("period_ended_at").alias("end")
    )
    both = served.withColumn("served", F.lit(1)).unionByName(billed.withColumn("billed", F.lit(1)), allowMissingColumns=True)
    both = both.filter("subscription_id IS NOT NULL AND start < end").na.fill(0, ["served", "billed"])
    ends = F.array(
        F.struct(F.col("start").alias("at"), "served", "billed", "version"),
        F.struct(F.col("end").alias("at"), (-F.col("served")).alias("served"), (-F.col("billed")).alias("billed"), F.lit(None).alias("version")),
    )
    moments = both.select("subscription_id", F.inline(ends)).groupBy("subscription_id", "at")
    moments = moments.agg(F.sum("served").alias("served"), F.sum("billed").alias("billed"), F.max("version").alias("version"))
    in_order = Window.partitionBy("subscription_id").orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    gap = (F.sum("served").over(so_far) > 0) & (F.sum("billed").over(so_far) == 0)
    states = moments.select("subscription_id", "at", gap.alias("gap"), F.last("version", ignorenulls=True).over(so_far).alias("version"))
    changes = states.withColumn("before", F.lag("gap", 1, False).over(in_order)).filter("gap != before")
    return (
        changes.withColumn("gap_ended_at", F.lead("at").over(in_order))
        .filter("gap")
        .select("subscription_id", "version.customer_id", F.col("at").alias("gap_started_at"), "gap_ended_at", "version.monthly_cents")
    )


def mrr_drivers(history: DataFrame) -> DataFrame:
    """Why revenue moved in each month: subscriptions started or ended, seats, plan prices, discounts.

    Each subscription's month meets the month before in one aggregation. Seats
    are valued at the old price and discount, the price at the new seats, the
    discount at both new ones, so the parts add up to the whole change.
    """
    end = F.broadcast(report_end(history))
    months = months_in_force(F.col("valid_from"), F.col("valid_to"), F.col("report_end"))
    counted = history.filter(F.col("subscription_id").isNotNull() & F.col("status").isin(*PAYING_STATUSES))
    counted = counted.filter("unit_amount_cents IS NOT NULL AND quantity IS NOT NULL").crossJoin(end).select("*", F.explode(months).alias("month"))
    following = F.add_months("month", 1).cast("timestamp_ntz")
    discounted = (F.col("discount_started_at") < following) & (F.col("discount_ended_at").isNull() | (F.col("discount_ended_at") >= following))
    unit = F.col("unit_amount_cents").cast("double")
    state = F.struct(
        F.col("quantity").cast("double").alias("q"),
        F.when(F.col("billing_interval") == "year", unit / 12).otherwise(unit).alias("u"),
        (1 - F.when(discounted, F.coalesce("discount_percent_off", F.lit(0.0))).otherwise(0.0) / 100).alias("g"),
    )
    pairs = F.array(
        F.struct(F.col("month"), state.alias("now"), F.lit(None).cast("struct<q:double,u:double,g:double>").alias("old")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(None).alias("now"), state.alias("old")),
    )
    moved = counted.select("customer_id", "subscription_id", "report_end", F.inline(pairs)).filter("month <= report_end")
    moved = moved.groupBy("customer_id", "subscription_id", "month").agg(F.max("now").alias("now"), F.max("old").alias("old"))
    drivers = F.expr("""
        CASE WHEN old IS NULL THEN array(struct('started' AS driver, now.q * now.u * now.g AS change))
             WHEN now IS NULL THEN array(struct('ended' AS driver, -old.q * old.u * old.g AS change))
             ELSE array(struct('seats' AS driver, (now.q - old.q) * old.u * old.g AS change),
                        struct('plan' AS driver, now.q * (now.u - old.u) * old.g AS change),
                        struct('discount' AS driver, now.q * now.u * (now.g - old.g) AS change)) END""")
    changes = moved.select("month", F.inline(drivers)).filter("change != 0")
    return changes.groupBy("month", "driver").agg(
        F.sum(F.greatest("change", F.lit(0.0))).alias("gained_cents"),
        F.sum(F.greatest(-F.col("change"), F.lit(0.0))).alias("lost_cents"),
        F.count("*").alias("subscriptions"),
    )
