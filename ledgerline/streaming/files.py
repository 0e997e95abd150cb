"""Pieces shared by the pull-file streams.

Streams read ``<raw_dir>/<object>/*.jsonl`` with the file source and process
each micro-batch with ``foreachBatch``.  Progress lives in the stream's
checkpoint; results live in generation folders (``gen=<batch id>``) that a
batch writes whole and marks complete, so a batch re-run after a failure
overwrites its own generation and a restart resumes from the last complete
one without losing or repeating input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.folders import delete_folder, list_paths
from ledgerline.sources.pull_files import number_lines, with_source_file


def pull_file_stream(spark: SparkSession, raw_dir: str, objects: str = "*", max_files: int | None = None) -> DataFrame:
    """Streaming DataFrame of pull-file lines with file metadata."""
    reader = spark.readStream.format("text")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    stream = reader.load(f"{raw_dir.rstrip('/')}/{objects}/*.jsonl")
    return stream.select(
        F.col("value").alias("payload"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def run_until_caught_up(
    stream: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None], name: str | None = None
) -> None:
    """Process every file available now, batch by batch, then stop."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class Generations:
    """Whole-table versions under ``<root>/gen=<n>``; the greatest complete one is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, gen: int) -> str:
        return f"{self.root}/gen={gen:012d}"

    def complete(self) -> list[int]:
        found = list_paths(self.spark, f"{self.root}/gen=*/_SUCCESS")
        return sorted(int(p.rstrip("/").split("/")[-2].split("=")[1]) for p in found)

    def latest(self, before: int | None = None) -> int | None:
        gens = [g for g in self.complete() if before is None or g < before]
        return gens[-1] if gens else None

    def read(self, gen: int) -> DataFrame:
        return self.spark.read.parquet(self.path(gen))

    def write(self, df: DataFrame, gen: int) -> None:
        df.write.mode("overwrite").parquet(self.path(gen))


class ArrivedLines:
    """Lines that batches took in, kept until a table holds them.

    A batch only writes its lines down. The table takes in those of all batches
    at once when the stream has caught up, so its buckets are written once in a
    run, however many batches there were.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.kept = Generations(spark, root)
        self._made: set[int] = set()

    def keep(self, batch: DataFrame, gen: int) -> None:
        self.kept.write(batch.withColumn("mid", F.monotonically_increasing_id()), gen)
        self._made.add(gen)

    def after(self, gen: int | None) -> list[int]:
        """Generations of lines that came after ``gen``."""
        return [g for g in self.kept.complete() if gen is None or g > gen]

    def read(self, gens: list[int]) -> DataFrame:
        """The lines of these generations: object, payload, source_file, line_no."""
        schema = "payload string, file_path string, file_name string, block_start bigint, mid bigint"
        lines = self.kept.spark.read.schema(schema).parquet(*map(self.kept.path, gens))
        return with_source_file(number_lines(lines)).select("object", "payload", "source_file", "line_no")

    def delete(self, gens: list[int]) -> None:
        """Delete those of the generations that this object wrote."""
        for gen in self._made & set(gens):
            delete_folder(self.kept.spark, self.kept.path(gen))
            self._made.discard(gen)
