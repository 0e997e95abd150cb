"""Applying a function to the texts of a table, in batches of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text that a function gets at once; a longer text comes alone.
BATCH_BYTES = 1_000_000
PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def slices(batch: pa.RecordBatch, *texts: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` whose ``texts`` columns take at most ``limit`` bytes, or one row."""
    start = size = 0
    lengths = zip(*(pc.fill_null(pc.binary_length(batch.column(t)), 0).to_pylist() for t in texts), strict=True)
    for i, length in enumerate(map(sum, lengths)):
        size += length
        if size > limit and i > start:
            yield batch.slice(start, i - start)
            start, size = i, length
    if start < batch.num_rows:
        yield batch.slice(start)


def map_batches(
    rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``rows.mapInArrow`` whose workers also look for this package where the caller found it.

    They return the memory of large arrays as soon as these are freed, so idle
    workers leave it to others.
    """
    environment = rows.sparkSession.sparkContext.environment
    environment.setdefault("MALLOC_MMAP_THRESHOLD_", "1000000")
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, PACKAGE_ROOT]))
    return rows.mapInArrow(function, schema)


def map_texts(
    rows: DataFrame, keys: Sequence[str], text: str, schema: str, function: Callable[[list[str]], Sequence[pa.Array | list]]
) -> DataFrame:
    """``keys`` of each row, then the columns of ``schema`` that ``function`` makes of its text.

    The function gets a list of texts, a null one as an empty string, and
    returns one array or list for each column of ``schema``.
    """
    made = rows.select(*[F.col(k) for k in keys], F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text of the row"))
    kept = made.drop("text of the row").schema
    for field in StructType.fromDDL(schema):
        kept = kept.add(field)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(kept)
        for part in (p for b in batches for p in slices(b, "text of the row")):
            *given, texts = part.columns
            columns = [*given, *function(texts.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) and c.type == f.type else pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)],
                schema=arrow,
            )

    return map_batches(made, apply, kept)
