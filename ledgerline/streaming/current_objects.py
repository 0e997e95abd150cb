"""Current-state table per raw object, upserted as pull files arrive.

Micro-batches write down their lines. When all files present are read, the newest
copy per (object, id) is merged into the buckets of the current table that these
ids belong to; the files of other buckets stay as they are. A run that stops
before leaves the table as it was, and the next one merges what it had read. A
copy replaces the stored one only when its source_file is greater, so late files
with older names never win. Skipped blank and malformed lines are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.json import non_blank
from ledgerline.operators.dedupe import keep_newest
from ledgerline.sources.folders import written
from ledgerline.sources.raw import with_payload
from ledgerline.streaming.buckets import BucketedTable
from ledgerline.streaming.files import ArrivedLines, Generations, pull_file_stream, run_until_caught_up

CURRENT_SCHEMA = "object string, id string, payload string, source_file string, line_no int"
BUCKETS = 32


class CurrentObjects:
    def __init__(self, spark: SparkSession, raw_dir: str, state_dir: str, buckets: int = BUCKETS):
        self.spark = spark
        self.raw_dir = raw_dir
        self.state = state_dir.rstrip("/")
        self.table = BucketedTable(spark, f"{self.state}/current", CURRENT_SCHEMA, ["object", "id"], buckets)
        self.arrived = ArrivedLines(spark, f"{self.state}/arrived")
        self.skipped = Generations(spark, f"{self.state}/skipped")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.arrived.keep(batch, batch_id)

    def _merge(self) -> None:
        """Merge the lines of all batches that the table doesn't hold yet."""
        gens = self.arrived.after(self.table.index.latest())
        if not gens:
            return
        # Each line is parsed once, into a table that the steps below read in part.
        parsed = with_payload(self.arrived.read(gens), "object", "payload")
        kind = F.when(F.col("id").isNull(), F.when(non_blank("payload"), "malformed").otherwise("blank"))
        lines = written(parsed.select("object", "id", "payload", "source_file", "line_no", kind.alias("skipped")), "arrived-objects")
        skipped = (
            lines.filter(F.col("skipped").isNotNull())
            .groupBy("object")
            .agg(
                F.count_if(F.col("skipped") == "blank").alias("blank_lines"),
                F.count_if(F.col("skipped") == "malformed").alias("malformed_lines"),
            )
            .withColumn("batch_id", F.lit(gens[-1]))
        )
        self.skipped.write(skipped, gens[-1])
        new = lines.filter(F.col("id").isNotNull()).drop("skipped")
        touched = self.table.touched(new)
        both = self.table.placed(self.table.read(touched).unionByName(new))
        self.table.write(keep_newest(both, ["bucket", "object", "id"], ["source_file", "line_no"]), gens[-1], touched)
        self.arrived.delete(gens)

    def run(self, max_files: int | None = None) -> None:
        stream = pull_file_stream(self.spark, self.raw_dir, max_files=max_files)
        run_until_caught_up(stream, f"{self.state}/checkpoint", self.process)
        self._merge()

    def result(self) -> DataFrame:
        return self.table.read().select("object", "id", "payload", "source_file")

    def skipped_lines(self) -> DataFrame:
        """Blank and malformed lines per object over all runs."""
        found = self.skipped.complete()
        if not found:
            return self.spark.createDataFrame([], "object string, blank_lines bigint, malformed_lines bigint")
        parts = [self.skipped.read(g) for g in found]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.groupBy("object").agg(
            F.sum("blank_lines").alias("blank_lines"), F.sum("malformed_lines").alias("malformed_lines")
        )


def current_objects_merge(
    spark: SparkSession, raw_dir: str, state_dir: str, max_files: int | None = None
) -> DataFrame:
    job = CurrentObjects(spark, raw_dir, state_dir)
    job.run(max_files=max_files)
    return job.result()
