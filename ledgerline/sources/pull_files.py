"""JSON Lines pull files: scanning, loading into raw tables, writing.

Layout: ``<raw_dir>/<object>/<YYYYMMDDTHHMMSSZ>_<inc|full>_sNNN.jsonl``; the
raw ``source_file`` of a line is ``raw/<object>/<file name>``.

Line numbers are computed without reading a file in one task: the text
source splits large files into blocks, lines of one block are contiguous in
one partition, so a line's number is its offset inside its block plus the
number of lines of the file's earlier blocks (a small per-block count).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerline.functions.json import non_blank
from ledgerline.sources.folders import list_paths
from ledgerline.sources.raw import RAW_OBJECTS, raw_table_name


def object_glob(raw_dir: str, obj: str) -> str:
    return f"{raw_dir.rstrip('/')}/{obj}/*.jsonl"


def objects_without_files(spark: SparkSession, raw_dir: str, objects=RAW_OBJECTS) -> list[str]:
    """Objects whose pull-file folder holds no ``.jsonl`` file."""
    return [obj for obj in objects if not list_paths(spark, object_glob(raw_dir, obj))]


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` (1-based, per file) to text lines with file metadata.

    ``lines`` needs ``file_path``, ``block_start`` and ``mid``
    (``monotonically_increasing_id`` taken right after the scan).
    """
    blocks = lines.groupBy("file_path", "block_start").agg(
        F.min("mid").alias("_first_mid"), F.count(F.lit(1)).alias("_lines")
    )
    w = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(w), F.lit(0)))
    # One row for each block of a file, so the lines themselves stay where they are.
    joined = lines.join(F.broadcast(blocks), ["file_path", "block_start"], "inner")
    return joined.withColumn(
        "line_no", (F.col("mid") - F.col("_first_mid") + F.col("_before") + F.lit(1)).cast("int")
    ).drop("_first_mid", "_lines", "_before")


def scan_text(df: DataFrame) -> DataFrame:
    """Text rows with ``file_path``, ``file_name``, ``block_start`` and ``mid``."""
    return df.select(
        F.col("value").alias("payload"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("mid"),
    )


def with_source_file(lines: DataFrame) -> DataFrame:
    """``source_file`` = ``raw/<object>/<file name>`` from the file path."""
    obj = F.element_at(F.split(F.col("file_path"), "/"), -2)
    return lines.withColumn("object", obj).withColumn(
        "source_file", F.concat(F.lit("raw/"), obj, F.lit("/"), F.col("file_name"))
    )


def list_pull_files(spark: SparkSession, raw_dir: str) -> list[str]:
    """Paths of the pull files of all objects."""
    return list_paths(spark, object_glob(raw_dir, "*"))


def read_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of the given pull files: object, payload, source_file, line_no."""
    numbered = with_source_file(number_lines(scan_text(spark.read.text(paths))))
    return numbered.select("object", "payload", "source_file", "line_no")


def read_pull_files(spark: SparkSession, raw_dir: str, obj: str) -> DataFrame:
    """Every line of one object's pull files: payload, source_file, line_no."""
    return read_files(spark, object_glob(raw_dir, obj)).drop("object")


def load_time():
    """Current time as a naive UTC timestamp."""
    return F.expr("convert_timezone('UTC', current_timestamp())")


def raw_ingest(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Load every object's pull files into ``<out_dir>/raw_<object>.parquet``.

    Blank lines are skipped; every other line is loaded as it is.  Each
    table is replaced, never appended.  Fails, writing nothing, when any
    object has no files.  Returns rows loaded per object (all eight).
    """
    missing = objects_without_files(spark, raw_dir)
    if missing:
        raise FileNotFoundError(f"no pull files for objects: {', '.join(missing)} under {raw_dir}")
    for obj in RAW_OBJECTS:
        lines = read_pull_files(spark, raw_dir, obj).filter(non_blank("payload"))
        table = lines.select("payload", "source_file", "line_no", load_time().alias("loaded_at"))
        table.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{raw_table_name(obj)}.parquet")
    return raw_row_counts(spark, out_dir)


def raw_row_counts(spark: SparkSession, raw_tables_dir: str) -> DataFrame:
    """Rows per raw table, blank lines aside: object, rows_loaded."""
    parts = [
        spark.read.parquet(f"{raw_tables_dir.rstrip('/')}/{raw_table_name(obj)}.parquet")
        .filter(non_blank("payload"))
        .agg(F.count(F.lit(1)).alias("rows_loaded"))
        .select(F.lit(obj).alias("object"), "rows_loaded")
        for obj in RAW_OBJECTS
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
