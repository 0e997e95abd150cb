"""Folders of the tables that jobs write, on any store that Spark can reach."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, label: str) -> str:
    """An unused path under the session's ``spark.checkpoint.dir``, which all executors reach.

    A local session without that setting gets a temporary folder; a cluster
    must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once, as a new table in the shared folder, so what follows has a short plan."""
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _located(spark: SparkSession, path: str):
    """``path`` as the file system's own object, and that file system."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with ``*``."""
    path, files = _located(spark, pattern)
    return [str(found.getPath().toString()) for found in files.globStatus(path) or []]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself made in this run."""
    located, files = _located(spark, path)
    files.delete(located, True)
