"""How reported months changed through data that came or was corrected later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.warehouse import Warehouse

CUTOFF = "2025-01-01 00:00:00"


def mrr_restatement(spark: SparkSession, raw: dict[str, DataFrame], current: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Customer months whose revenue or movement isn't what was known at ``cutoff``, a time in UTC.

    The monthly fact is built once more from the rows loaded before then.
    Compared are months that it holds and that were over. A customer month that
    one of the two lacks counts as one without revenue or movement.
    """
    at = F.lit(cutoff).cast("timestamp_ntz")
    known = {o: df.filter(F.col("loaded_at").cast("timestamp_ntz") < at) for o, df in raw.items()}
    reported = Warehouse(spark, known).customer_mrr_monthly

    def side(fact: DataFrame, name: str) -> DataFrame:
        state = F.struct(F.col("ending_mrr_cents").alias("mrr"), F.col("movement_type").alias("movement"))
        return fact.filter(F.add_months("month", 1).cast("timestamp_ntz") <= at).select("customer_id", "month", state.alias(name))

    both = side(reported, "reported").unionByName(side(current, "current"), allowMissingColumns=True)
    months = both.groupBy("customer_id", "month").agg(F.max("reported").alias("reported"), F.max("current").alias("current"))
    held = side(reported, "reported").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    compared = months.join(F.broadcast(held), F.col("month").between(F.col("first"), F.col("last")))
    found = compared.select(
        "customer_id",
        "month",
        *[F.coalesce(f"{s}.mrr", F.lit(0)).alias(f"{s}_mrr_cents") for s in ("reported", "current")],
        *[F.coalesce(f"{s}.movement", F.lit("none")).alias(f"{s}_movement_type") for s in ("reported", "current")],
    )
    changed = (F.col("reported_mrr_cents") != F.col("current_mrr_cents")) | (F.col("reported_movement_type") != F.col("current_movement_type"))
    difference = (F.col("current_mrr_cents") - F.col("reported_mrr_cents")).alias("difference_cents")
    amounts, movements = found.columns[2:4], found.columns[4:]
    return found.filter(changed).select("customer_id", "month", *amounts, difference, *movements)
