"""Incremental pull: append what was created after each object's cursor.

Pull files are read in the order of their names. Of each object, a record is
new when its integer ``created`` is greater than the cursor as it stood before
its file, and the cursor then becomes the greatest ``created`` appended. With
validation, new records that break a rule go to a quarantine table instead and
never move the cursor, and so do lines that hold no record at all.

A record that is not new never exceeds the cursor. So the cursor before a file
is the greatest ``created`` of all valid records in earlier files: a running
maximum over one row per file, without a loop over files. Events are limited to
subscriptions created, updated and deleted.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.json import is_json_object, jlong, jstr, non_blank, parse_payload
from ledgerline.plans.validation import broken_rules, is_integer
from ledgerline.sources.pull_files import list_pull_files, load_time, read_files
from ledgerline.sources.raw import RAW_OBJECTS
from ledgerline.streaming.files import Generations
from ledgerline.streaming.named_files import named_file_stream

# Event types an incremental pull asks for.
PULLED_EVENT_TYPES = (
    "customer.subscription.created",
    "customer.subscription.updated",
    "customer.subscription.deleted",
)
#: Files that a batch reads at most.
MAX_FILES = 2_000


def records(lines: DataFrame, rules: Column) -> DataFrame:
    """``lines`` with ``created``, null unless an integer, the ``rules`` they break, and whether they are of the ``pulled`` kinds.

    ``rules`` is an expression over the columns ``object``, ``payload`` and ``v``, the parsed payload.
    Keep the result before filtering it: a filter on what was parsed would parse each line again.
    """
    v = F.col("v")
    parsed = lines.filter(non_blank("payload")).withColumn("v", parse_payload("payload"))
    pulled = (F.col("object") != "events") | ~is_json_object("payload", v) | F.coalesce(jstr(v, "$.type").isin(*PULLED_EVENT_TYPES), F.lit(False))
    created = F.when(is_integer(v, "$.created"), jlong(v, "$.created"))
    return parsed.select(*lines.columns, created.alias("created"), rules.alias("rules"), pulled.alias("pulled"))


def with_cursor(found: DataFrame, cursors: DataFrame) -> DataFrame:
    """``records`` with ``cursor``: that of their object as it stood before their file."""
    newest = F.max(F.when(F.size("rules") == 0, F.col("created")))
    files = found.groupBy("object", "source_file").agg(newest.alias("_newest"))
    earlier = Window.partitionBy("object").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.withColumn("_earlier", F.max("_newest").over(earlier)).join(cursors, "object")
    # One row for each file of the batch, so the records themselves stay where they are.
    known = before.select("object", "source_file", F.greatest("cursor", "_earlier").alias("cursor"))
    return found.join(F.broadcast(known), ["object", "source_file"])


class Pull:
    """Restartable pull of the files under ``raw_dir`` into append-only raw tables under ``out_dir``.

    A batch writes its rows and its cursors to folders of its own, cursors last.
    A batch that is run again after a failure writes the same once more, so
    stops lose and repeat nothing, and the size of batches changes nothing.

    With ``validate`` records are checked and bad ones quarantined. With
    ``strict`` a bad one makes the run fail before its batch is written: tables
    and cursors stay as they were, and the next run begins with that batch.
    """

    def __init__(
        self, spark: SparkSession, raw_dir: str, out_dir: str, state_dir: str, start_cursor: int = 0, validate: bool = False, strict: bool = False
    ):
        self.spark = spark
        self.raw_dir = raw_dir.rstrip("/")
        self.out_dir = out_dir.rstrip("/")
        self.state = state_dir.rstrip("/")
        self.start_cursor = start_cursor
        self.validate = validate or strict
        self.strict = strict
        self.cursors = Generations(spark, f"{self.state}/cursors")

    @cached_property
    def _rules(self) -> Column:
        """Rules that a record of any object breaks; built once, as there are many."""
        if not self.validate:
            return F.array().cast("array<string>")
        return F.coalesce(*[F.when(F.col("object") == o, broken_rules(o, "payload", F.col("v"))) for o in RAW_OBJECTS])

    def saved_cursors(self, before: int | None = None) -> DataFrame:
        """``object, cursor`` after the last complete batch, or the last one before ``before``."""
        gen = self.cursors.latest(before)
        if gen is not None:
            return self.cursors.read(gen)
        return self.spark.createDataFrame([(o, self.start_cursor) for o in RAW_OBJECTS], "object string, cursor bigint")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.collect()]  # no more than the batch's number of files
        if not paths:
            return
        cursors = self.saved_cursors(before=batch_id)
        parsed = records(read_files(self.spark, paths), self._rules)
        parsed.persist(StorageLevel.MEMORY_AND_DISK)  # parsed and checked once: the cursors and all that is written read it
        try:
            found = parsed.filter("pulled" if self.validate else "pulled AND created IS NOT NULL").drop("pulled")
            new = with_cursor(found, cursors).filter("created IS NULL OR created > cursor")
            good = F.size("rules") == 0
            bad = new.filter(~good)
            if self.strict and (first := bad.drop("payload").first()):
                raise ValueError(f"a record fails validation: {first.asDict()}")
            columns = ["object", "payload", "source_file", "line_no"]
            self._write(new.filter(good).select(*columns, load_time().alias("loaded_at")), "_batches", batch_id)
            if self.validate:
                self._write(bad.select(*columns, "rules"), "_quarantine", batch_id)
            moved = new.filter(good).groupBy("object").agg(F.max("created").alias("_newest"))
            after = cursors.join(moved, "object", "left").select("object", F.greatest("cursor", "_newest").alias("cursor"))
            self.spark.createDataFrame([(p,) for p in paths], "path string").write.mode("overwrite").parquet(f"{self.state}/files/batch_id={batch_id}")
            self.cursors.write(after.coalesce(1), batch_id)
        finally:
            parsed.unpersist()

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").partitionBy("object").parquet(f"{self.out_dir}/{table}/batch_id={batch_id}")

    def run(self, max_files: int = MAX_FILES) -> None:
        """Pull all files present, up to ``max_files`` in a batch, then stop."""
        stream = named_file_stream(self.spark, self.raw_dir, max_files)
        query = stream.writeStream.foreachBatch(self._process).option("checkpointLocation", f"{self.state}/checkpoint").start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def _read(self, table: str, schema: str) -> DataFrame:
        """All rows that complete batches wrote to ``table``."""
        last = self.cursors.latest()
        if last is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{self.out_dir}/{table}").filter(F.col("batch_id") <= last).drop("batch_id")

    def appended(self) -> DataFrame:
        return self._read("_batches", "payload string, source_file string, line_no int, loaded_at timestamp_ntz, object string")

    def quarantined(self) -> DataFrame:
        """Records held back, with the rules they break."""
        return self._read("_quarantine", "payload string, source_file string, line_no int, rules array<string>, object string")

    def raw_table(self, obj: str) -> DataFrame:
        """Lines pulled so far for one object: payload, source_file, line_no, loaded_at."""
        return self.appended().filter(F.col("object") == obj).drop("object")

    def late_files(self) -> list[str]:
        """Files present that no batch read, as they came after files with later names."""
        if self.cursors.latest() is None:
            return []
        done = {r.path for r in self.spark.read.parquet(f"{self.state}/files").select("path").collect()}
        names = {p.split("/")[-1] for p in done}
        present = [f"{self.raw_dir}/{'/'.join(p.split('/')[-2:])}" for p in list_pull_files(self.spark, self.raw_dir)]
        return sorted(p for p in present if p not in done and p.split("/")[-1] <= max(names))

    def summary(self) -> DataFrame:
        """``object, rows_appended, rows_quarantined, cursor`` for all eight objects."""
        counts = self.appended().groupBy("object").agg(F.count("*").alias("_appended"))
        found = self.saved_cursors().join(counts, "object", "left")
        held_back = F.lit(None).cast("bigint")
        if self.validate:
            found = found.join(self.quarantined().groupBy("object").agg(F.count("*").alias("_quarantined")), "object", "left")
            held_back = F.col("_quarantined")
        return found.select(
            "object", F.coalesce("_appended", F.lit(0)).alias("rows_appended"), F.coalesce(held_back, F.lit(0)).alias("rows_quarantined"), "cursor"
        )


def incremental_pull(spark: SparkSession, raw_dir: str, out_dir: str, state_dir: str, start_cursor: int = 0) -> DataFrame:
    """Pull all files present without checking records: object, rows_pulled, cursor."""
    job = Pull(spark, raw_dir, out_dir, state_dir, start_cursor)
    job.run()
    return job.summary().select("object", F.col("rows_appended").alias("rows_pulled"), "cursor")


def validated_pull(spark: SparkSession, raw_dir: str, out_dir: str, state_dir: str, start_cursor: int = 0, strict: bool = False) -> DataFrame:
    """Pull all files present and quarantine bad records: object, rows_appended, rows_quarantined, cursor."""
    job = Pull(spark, raw_dir, out_dir, state_dir, start_cursor, validate=True, strict=strict)
    job.run()
    return job.summary()
