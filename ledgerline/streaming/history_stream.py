"""Subscription history maintained continuously as event pull files arrive.

State: the newest copy of every event seen and the history table, both dealt to
the same buckets by subscription. Micro-batches write down their lines. When all
files present are read, their events are merged into the buckets of their
subscriptions and the history of these buckets only is rebuilt, so valid_to and
is_current are right again when a later or late event arrives. A run that stops
before leaves history as it was, and the next one applies what it had read.
Before any event, history holds the versions built from the current subscription
records.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.dedupe import keep_newest
from ledgerline.plans import dimensions, history, staging
from ledgerline.streaming.buckets import BucketedTable
from ledgerline.streaming.files import ArrivedLines, pull_file_stream, run_until_caught_up

BUCKETS = 32
HISTORY_STREAM_COLUMNS = (
    "subscription_version_id",
    "subscription_id",
    "customer_id",
    "event_id",
    "event_type",
    "valid_from",
    "valid_to",
    "is_current",
    "status",
    "price_id",
    "plan_tier",
    "unit_amount_cents",
    "quantity",
)


class HistoryStream:
    def __init__(self, spark: SparkSession, raw_dir: str, raw_tables: dict[str, DataFrame], state_dir: str, buckets: int = BUCKETS):
        self.spark = spark
        self.raw_dir = raw_dir
        self.state = state_dir.rstrip("/")
        self.arrived = ArrivedLines(spark, f"{self.state}/arrived")
        self.subscriptions = staging.stg_subscriptions(raw_tables["subscriptions"])
        self.plans = dimensions.dim_plan(staging.stg_prices(raw_tables["prices"]), staging.stg_products(raw_tables["products"]))
        events = staging.event_records(spark.createDataFrame([], "payload string, source_file string, line_no int")).schema
        self.events = BucketedTable(spark, f"{self.state}/events", events, ["subscription_id"], buckets)
        rebuilt = self._rebuilt(spark.createDataFrame([], events), self.subscriptions).schema
        self.history = BucketedTable(spark, f"{self.state}/history", rebuilt, ["subscription_id"], buckets)

    def _rebuilt(self, events: DataFrame, subscriptions: DataFrame) -> DataFrame:
        versions = history.subscription_versions(subscriptions, staging.only_subscription_events(events))
        return history.subscription_history(versions, self.plans)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.arrived.keep(batch, batch_id + 1)  # generation 0 has no events yet

    def _apply(self) -> None:
        """Apply the events of all batches that history doesn't hold yet."""
        done = self.history.index.latest()
        gens = self.arrived.after(done)
        if not gens:
            return
        lines, gen = self.arrived.read(gens), gens[-1]
        # Parsed once: the merge and the search for buckets read it.
        arriving = staging.event_records(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # An event's older copy may have named another subscription.
            older = self.events.read(before=done + 1).select("id", "subscription_id").join(arriving.select("id"), "id", "left_semi")
            touched = self.events.touched(arriving.select("subscription_id").union(older.select("subscription_id")))
            stored = self.events.read(touched, before=done + 1)
            self.events.write(keep_newest(stored.unionByName(arriving), ["id"], ["source_file", "line_no"]), gen, touched)
        finally:
            arriving.unpersist()
        records = self.subscriptions.filter(self.history.bucket().isin(touched))
        self.history.write(self._rebuilt(self.events.read(touched), records), gen, touched)
        self.arrived.delete(gens)

    def run(self, max_files: int | None = None) -> None:
        self.subscriptions.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if self.history.index.latest() is None:
                self.history.write(self._rebuilt(self.events.read(), self.subscriptions), 0, replaced=())
            stream = pull_file_stream(self.spark, self.raw_dir, objects="events", max_files=max_files)
            run_until_caught_up(stream, f"{self.state}/checkpoint", self.process)
            self._apply()
        finally:
            self.subscriptions.unpersist()

    def result(self) -> DataFrame:
        return self.history.read().select(*HISTORY_STREAM_COLUMNS)


def subscription_history_stream(
    spark: SparkSession, raw_dir: str, raw_tables: dict[str, DataFrame], state_dir: str, max_files: int | None = None
) -> DataFrame:
    job = HistoryStream(spark, raw_dir, raw_tables, state_dir)
    job.run(max_files=max_files)
    return job.result()
