"""The monthly revenue fact as a written table that new pulls refresh in place.

A refresh looks for files that were not applied yet. Only customers whose history
they can have changed are recomputed, and only the buckets of these customers
are written anew. When the report end moves, the others get rows for the new
months, which are added to their buckets. A log of applied files makes a refresh
without new files do nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.json import jstr, parse_payload
from ledgerline.plans import dimensions, facts, history, staging
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.folders import written
from ledgerline.streaming.buckets import BucketedTable
from ledgerline.streaming.files import Generations

FACT_OBJECTS = ("subscriptions", "events", "prices", "products")
BUCKETS = 32
FACT_SCHEMA = (
    "customer_month_id string, customer_id string, month date, movement_type string, plan_tier string, billing_interval string, "
    "churn_type string, starting_mrr_cents bigint, ending_mrr_cents bigint, new_mrr_cents bigint, expansion_mrr_cents bigint, "
    "contraction_mrr_cents bigint, churned_mrr_cents bigint, reactivation_mrr_cents bigint, net_new_mrr_cents bigint, "
    "retained_mrr_cents bigint, is_active_start boolean, is_active_end boolean, has_past_due_subscription boolean, cohort_month date"
)
INCREMENTAL_COLUMNS = (
    "customer_id",
    "month",
    "movement_type",
    "starting_mrr_cents",
    "ending_mrr_cents",
    "churn_type",
    "cohort_month",
)


def source_files(raw: dict[str, DataFrame]) -> DataFrame:
    parts = [raw[o].select("source_file").distinct() for o in FACT_OBJECTS]
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def _of_customers(rows: DataFrame, customers: DataFrame, how: str) -> DataFrame:
    """``rows`` whose customer is (left_semi) or isn't (left_anti) one of ``customers``; a missing id is one as well."""
    chosen = customers.select(F.col("customer_id").alias("_customer"))
    return rows.join(chosen, rows["customer_id"].eqNullSafe(chosen["_customer"]), how)


def _plans(raw: dict[str, DataFrame]) -> DataFrame:
    return dimensions.dim_plan(staging.stg_prices(raw["prices"]), staging.stg_products(raw["products"])).select("price_id", "plan_tier")


def _changed_customers(raw: dict[str, DataFrame], applied: DataFrame, new: DataFrame, hist: DataFrame) -> DataFrame:
    """Customers whose history the files ``new`` can have changed, before or after.

    A new copy of an event takes the place of an older one, which may have named
    another subscription, and that one another customer. So all copies count.
    """

    def named(obj: str, at: str) -> DataFrame:
        parsed = raw[obj].select("source_file", parse_payload("payload").alias("v"))
        paths = {"id": "$.id", "subscription_id": f"{at}.id", "customer_id": f"{at}.customer"}
        return parsed.select("source_file", *[jstr(F.col("v"), path).alias(name) for name, path in paths.items()])

    # Written, as three steps read it: each would parse every line again.
    lines = written(named("subscriptions", "$").unionByName(named("events", "$.data.object")), "named-records")
    records = lines.join(F.broadcast(new), "source_file", "left_semi").select("id").distinct()
    subscriptions = lines.join(records, "id", "left_semi").select("subscription_id").distinct()
    by_record = lines.join(subscriptions, "subscription_id", "left_semi").select("customer_id")
    earlier = {o: raw[o].join(applied, "source_file", "left_semi") for o in ("prices", "products")}
    prices = _plans(raw).exceptAll(_plans(earlier)).select("price_id")
    by_price = hist.join(F.broadcast(prices), "price_id", "left_semi").select("customer_id")
    return by_record.union(by_price).distinct()


def _fact(hist: DataFrame, end: DataFrame) -> DataFrame:
    """All rows of the customers that ``hist`` has versions of."""
    months = history.customer_months(hist, history.customer_month_spine(hist, end=end), end=end)
    return facts.customer_mrr_monthly(months).select(*facts.FACT_COLUMNS)


def _new_months(hist: DataFrame, stored: DataFrame, last: DataFrame, end: DataFrame) -> DataFrame:
    """Rows after the last stored month for customers whose history is as it was.

    Their state is taken from that month on. Their first paying month, which is
    stored, goes before it, so both the cohort and whether they paid before are
    known without the months between. Versions that were over before are left out,
    and the others begin no earlier than just before that month.
    """
    opened = F.greatest("valid_from", F.col("last_month").cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND"))
    live = hist.join(F.broadcast(last), F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("last_month").cast("timestamp_ntz")))
    hist = live.withColumn("valid_from", F.when(F.col("valid_from").isNotNull(), opened)).drop("last_month")
    first = stored.filter("month = cohort_month").join(F.broadcast(last), F.col("month") < F.col("last_month"))
    customers = stored.select("customer_id").distinct().crossJoin(F.broadcast(last)).crossJoin(F.broadcast(end))
    spine = customers.select("customer_id", F.explode(F.expr("sequence(last_month, report_end, INTERVAL 1 MONTH)")).alias("month"))
    months = history.customer_months(hist, spine, end=end)
    paid = first.select("customer_id", "month", F.col("ending_mrr_cents").alias("mrr_cents"))
    fact = facts.customer_mrr_monthly(months.unionByName(paid, allowMissingColumns=True))
    return fact.join(F.broadcast(last), F.col("month") > F.col("last_month")).select(*facts.FACT_COLUMNS)


class CustomerMrrTable:
    """``customer_mrr_monthly`` under ``folder``, with the log of the files that it was made from."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark = spark
        self.table = BucketedTable(spark, f"{folder}/fact", FACT_SCHEMA, ["customer_id"], buckets)
        self.log = Generations(spark, f"{folder}/applied")

    def read(self) -> DataFrame:
        return self.table.read(before=None if (gen := self.log.latest()) is None else gen + 1)

    def refresh(self, raw: dict[str, DataFrame]) -> bool:
        """Apply those files of ``raw`` that were not applied yet; whether there were any.

        The log is written last: if a refresh breaks off, the next one does the
        same work again.
        """
        gen = self.log.latest()
        applied = self.spark.createDataFrame([], "source_file string") if gen is None else self.log.read(gen)
        new = written(source_files(raw).join(applied, "source_file", "left_anti"), "new-files")
        if new.isEmpty():
            return False
        hist = written(Warehouse(self.spark, raw).subscription_history, "history")
        end = written(history.report_end(hist), "report-end")
        if gen is None:
            self.table.write(_fact(hist, end), 0, replaced=range(self.table.buckets))
        else:
            self._merge(hist, end, _changed_customers(raw, applied, new, hist), gen + 1)
        self.log.write(applied.union(new), 0 if gen is None else gen + 1)
        return True

    def _merge(self, hist: DataFrame, end: DataFrame, changed: DataFrame, gen: int) -> None:
        stored = self.table.read(before=gen)
        last = written(stored.agg(F.max("month").alias("last_month")), "last-month")
        changed = written(changed, "changed-customers")
        others = _of_customers(stored, changed, "left_anti")
        added = written(_new_months(_of_customers(hist, changed, "left_anti"), others, last, end), "new-months")
        # Who pays for the first time in a new month gets that cohort in all earlier months too.
        late = added.join(F.broadcast(last), F.col("cohort_month") > F.col("last_month")).select("customer_id")
        changed = written(changed.union(late).distinct(), "changed-customers")
        touched = self.table.touched(changed)
        kept = _of_customers(self.table.read(touched, before=gen), changed, "left_anti")
        rebuilt = _fact(_of_customers(hist, changed, "left_semi"), end)
        self.table.write(kept.unionByName(rebuilt).unionByName(_of_customers(added, changed, "left_anti")), gen, touched)
