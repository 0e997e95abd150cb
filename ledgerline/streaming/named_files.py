"""A stream of pull files in the order of their names.

Names of pull files begin with the time of the pull, so this is the order in
which their records were created. Spark's own file source goes by the time at
which files were written, which copying changes.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader


def _named_file_source() -> type[DataSource]:
    """The source's class; Spark sends classes made in a function to processes that lack this package."""

    class Reader(SimpleDataSourceStreamReader):
        """The offset is the name of the last file handed out, with its object for files of one name."""

        def __init__(self, folder: str, max_files: int):
            self.folder = folder.rstrip("/")
            self.max_files = max_files

        def files_after(self, last: str) -> list[tuple[str, str]]:
            from pyarrow import fs

            remote = "://" in self.folder
            store, root = fs.FileSystem.from_uri(self.folder) if remote else (fs.LocalFileSystem(), self.folder.removeprefix("file:"))
            names = [f.path.split("/")[-2:] for f in store.get_file_info(fs.FileSelector(root, recursive=True)) if f.path.endswith(".jsonl")]
            found = sorted((f"{name} {obj}", f"{self.folder}/{obj}/{name}") for obj, name in names)
            return [f for f in found if f[0] > last]

        def initialOffset(self) -> dict:
            return {"last": ""}

        def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
            found = self.files_after(start["last"])[: self.max_files]
            return iter([(path,) for _, path in found]), {"last": found[-1][0]} if found else start

        def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
            return iter([(path,) for place, path in self.files_after(start["last"]) if place <= end["last"]])

    class NamedFiles(DataSource):
        @classmethod
        def name(cls) -> str:
            return "named_pull_files"

        def schema(self) -> str:
            return "path string"

        def simpleStreamReader(self, schema) -> Reader:
            return Reader(self.options["folder"], int(self.options["max_files"]))

    return NamedFiles


def named_file_stream(spark: SparkSession, raw_dir: str, max_files: int) -> DataFrame:
    """Stream of the one column ``path``: the files ``<raw_dir>/<object>/*.jsonl`` by name, up to ``max_files`` in a batch.

    A file that arrives under a name before the last one handed out is left
    out; ``Pull.late_files`` lists such files.
    """
    spark.dataSource.register(_named_file_source())
    return spark.readStream.format("named_pull_files").option("folder", raw_dir).option("max_files", str(max_files)).load()
