"""A table kept in buckets, of which a batch replaces only those that it touches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.sources.folders import delete_folder, list_paths
from ledgerline.streaming.files import Generations


class BucketedTable:
    """Rows of one ``schema`` under ``root``, dealt to ``buckets`` by the hash of ``keys``.

    A generation writes its rows to folders of its own,
    ``data/gen=<n>/bucket=<b>``, and then an index that tells for every bucket
    which folders hold it. Files of other buckets stay as they are. Until the
    index is written readers see the table as it was, so a generation may be
    written again after a failure.

    A bucket is written by one task. Choose their number so that one holds up to
    about a gigabyte; it can't change later.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str, keys: Iterable[str], buckets: int):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.buckets = buckets
        self.index = Generations(spark, f"{self.root}/index")
        self._made: set[str] = set()
        self._replaced: list[tuple[int, str]] = []

    def bucket(self) -> Column:
        """The bucket of a row that has the table's keys."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def placed(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``bucket``, each bucket in one task; grouping by it and more moves no row again."""
        return rows.withColumn("bucket", self.bucket()).repartition("bucket")

    def touched(self, rows: DataFrame) -> list[int]:
        """Buckets that ``rows`` belong to; there are no more than the table has."""
        return sorted(r.b for r in rows.select(self.bucket().alias("b")).distinct().collect())

    def folders(self, before: int | None = None) -> dict[int, list[str]]:
        """Where the rows of each bucket that has any are, after the last generation or the last one before ``before``."""
        gen = self.index.latest(before)
        return {} if gen is None else {r.bucket: r.folders for r in self.index.read(gen).collect()}

    def read(self, buckets: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """The rows of the given buckets, or of all."""
        found = self.folders(before)
        wanted = sorted(found if buckets is None else set(buckets) & set(found))
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/data/{folder}" for b in wanted for folder in found[b]])

    def write(self, rows: DataFrame, gen: int, replaced: Iterable[int]) -> None:
        """Make generation ``gen``: ``rows`` are all that the buckets ``replaced`` hold from then on, and are added to others.

        Rows that come from ``placed`` are written as they lie.
        """
        self._delete_replaced(gen)
        before, name = self.folders(before=gen), f"gen={gen:012d}"
        placed = rows if "bucket" in rows.columns else self.placed(rows)
        placed.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/data/{name}")
        written = {int(path.rsplit("=", 1)[1]) for path in list_paths(self.spark, f"{self.root}/data/{name}/bucket=*")}
        replaced = set(replaced)
        self._replaced += [(gen, folder) for b in replaced for folder in before.get(b, ())]
        folders = {b: f for b, f in before.items() if b not in replaced}
        for b in written:
            folders[b] = [*folders.get(b, ()), f"{name}/bucket={b}"]
            self._made.add(folders[b][-1])
        self.index.write(self.spark.createDataFrame(sorted(folders.items()), "bucket int, folders array<string>").coalesce(1), gen)

    def _delete_replaced(self, gen: int) -> None:
        """Delete folders that this object made and that a generation before ``gen`` replaced.

        What ``gen`` itself replaces stays until the next one begins, as ``gen``
        may have to be written again. Folders of earlier runs stay for good.
        """
        for folder in {f for g, f in self._replaced if g < gen} & self._made:
            delete_folder(self.spark, f"{self.root}/data/{folder}")
            self._made.discard(folder)
        self._replaced = [(g, f) for g, f in self._replaced if g >= gen]
