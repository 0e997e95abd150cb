"""What became of payments: failed ones that succeeded later, and money paid ahead of the service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import month_start

DAY_SECONDS = 86_400


def payment_recovery(stg_charges: DataFrame) -> DataFrame:
    """Invoices with a failed charge and those of them that were paid later, per month and code of the first failure.

    An invoice's first failure and the success that follows it come out of one
    aggregation over its charges: successes before the first failure are known
    only at its end, so their times are kept until then.
    """
    charges = stg_charges.filter("invoice_id IS NOT NULL AND created_at IS NOT NULL")
    failure = F.struct("created_at", "charge_id", "failure_code", F.coalesce("amount_cents", F.lit(0)).alias("cents"))
    invoices = charges.groupBy("invoice_id").agg(
        F.min(F.when(F.col("charge_status") == "failed", failure)).alias("first"),
        F.collect_set(F.when(F.col("charge_status") == "succeeded", F.col("created_at"))).alias("paid"),
    )
    recovered_at = F.array_min(F.filter("paid", lambda t: t > F.col("first.created_at")))
    found = invoices.filter("first IS NOT NULL").select("first.*", recovered_at.alias("recovered_at"))
    recovered = F.col("recovered_at").isNotNull()
    waited = F.timestamp_diff("SECOND", F.col("created_at"), F.col("recovered_at"))
    return found.groupBy(month_start(F.col("created_at")).alias("month"), "failure_code").agg(
        F.count("*").alias("failed_invoices"),
        F.sum("cents").alias("failed_cents"),
        F.count_if(recovered).alias("recovered_invoices"),
        F.coalesce(F.sum(F.when(recovered, F.col("cents"))), F.lit(0)).alias("recovered_cents"),
        (F.avg(waited) / DAY_SECONDS).alias("mean_days_to_recovery"),
    )


def deferred_revenue(stg_invoices: DataFrame) -> DataFrame:
    """Money earned in each month and money paid for service still to come: month, paid_cents, earned_cents, deferred_cents.

    What an invoice was paid is earned evenly over its period. Whole cents are
    cut from what is earned up to each month's end, so an invoice's months add up
    to what was paid. A period without length is earned in its first month.
    """
    start, end = F.col("period_started_at"), F.col("period_ended_at")
    first, last = month_start(start), F.greatest(month_start(start), month_start(end))
    invoices = stg_invoices.filter("period_started_at IS NOT NULL AND period_ended_at IS NOT NULL").select(
        F.coalesce("amount_paid_cents", F.lit(0)).alias("paid"),
        start.alias("start"),
        F.timestamp_diff("SECOND", start, end).alias("seconds"),
        first.alias("first"),
        F.least(first, month_start(end)).alias("earliest"),
        last.alias("last"),
    )
    months = invoices.select("*", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))

    def earned_by(moment: str) -> str:
        served = f"timestampdiff(SECOND, start, CAST({moment} AS TIMESTAMP_NTZ))"
        part = f"CAST(paid AS DECIMAL(19, 0)) * CAST({served} AS DECIMAL(19, 0)) DIV CAST(seconds AS DECIMAL(19, 0))"
        return f"CASE WHEN {served} <= 0 THEN 0 WHEN {served} >= seconds THEN paid ELSE {part} END"

    earned = F.expr(f"{earned_by('add_months(month, 1)')} - {earned_by('month')}")
    sums = months.groupBy("month").agg(F.sum(F.when(F.col("month") == F.col("first"), F.col("paid"))).alias("paid_cents"), F.sum(earned).alias("earned_cents"))
    calendar = invoices.agg(F.min("earliest").alias("a"), F.max("last").alias("b")).filter("a IS NOT NULL")
    calendar = calendar.select(F.explode(F.expr("sequence(a, b, INTERVAL 1 MONTH)")).alias("month"))
    filled = calendar.join(sums, "month", "left").na.fill(0)
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row for each month of the calendar
    return filled.withColumn("deferred_cents", F.sum(F.col("paid_cents") - F.col("earned_cents")).over(so_far))


def receivables_aging(stg_invoices: DataFrame, stg_charges: DataFrame) -> DataFrame:
    """What customers owe on open invoices, by the age of the debt at the time of the latest invoice.

    The record of an invoice can be older than its payment, so the larger of the
    amount paid by the record and by succeeded charges counts.
    """
    charged = (
        stg_charges.filter("charge_status = 'succeeded' AND invoice_id IS NOT NULL")
        .groupBy(F.col("invoice_id").alias("_invoice"))
        .agg(F.sum("amount_cents").alias("_charged"))
    )
    latest = stg_invoices.agg(F.max("created_at").alias("_latest"))
    zero = F.lit(0)
    owed = F.coalesce("amount_due_cents", zero) - F.greatest(F.coalesce("amount_paid_cents", zero), F.coalesce("_charged", zero))
    days = F.timestamp_diff("SECOND", F.col("created_at"), F.col("_latest")) / DAY_SECONDS
    bucket = F.when(days <= 30, "0-30").when(days <= 60, "31-60").when(days <= 90, "61-90").when(days > 90, "90+")
    still_open = stg_invoices.filter("invoice_status = 'open'")
    debts = still_open.join(charged, still_open["invoice_id"] == charged["_invoice"], "left").crossJoin(F.broadcast(latest))
    return (
        debts.select("customer_id", bucket.alias("age_bucket"), owed.alias("owed"), "created_at")
        .filter("owed > 0")
        .groupBy("customer_id", "age_bucket")
        .agg(F.count("*").alias("invoices"), F.sum("owed").alias("owed_cents"), F.min("created_at").alias("oldest_invoice_at"))
    )
