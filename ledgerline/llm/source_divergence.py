"""How much the vocabularies of a language's sources differ.

Terms are counted by sorting pointers to them: every part of a table is one
buffer of bytes, of which the places where a term starts are sorted by what
follows. Equal terms are then neighbours, and each run of them gives the
number of documents and of occurrences for each source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.llm.storage import settled
from ledgerline.llm.texts import map_batches, slices

#: Bytes of text whose pointers are sorted together; a longer text comes alone.
SLICE_BYTES = 4_000_000
#: Documents of a language that must hold a term for it to be compared.
MIN_DOCUMENTS = 30
#: Added to every number of occurrences.
SMOOTHING = 5
#: What the shares of all terms add up to, but for rounding.
WHOLE = 1_000_000_000
#: Terms listed for each source.
TOP_TERMS = 50

COUNTS = StructType(
    [StructField(name, StringType()) for name in ("lang", "source", "term")]
    + [StructField(name, LongType()) for name in ("documents", "occurrences")]
)


def _letters() -> np.ndarray:
    """Each byte as it counts in a term: A-Z as a-z, and 0 if it ends one."""
    kept = np.arange(256, dtype=np.uint8)
    kept[ord("A") : ord("Z") + 1] += 32
    kept[:0x41] = kept[0x5B:0x61] = kept[0x7B:0x80] = 0
    return kept


LETTERS = _letters()
#: For each number of bytes that a term has left, the part of an 8-byte symbol that belongs to it.
MASKS = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], np.uint64)


def sort_pointers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the terms ``data[starts:ends]``, and which of them in it differ from the one before.

    A multikey quicksort whose symbols are 8 bytes: all terms are sorted by
    their first symbol, and only those that share it and go on are sorted by
    the next one. ``data`` holds no zero byte in a term and at least 8 bytes
    beyond the last one.
    """
    order = np.arange(len(starts))
    fresh = np.zeros(len(starts), bool)
    symbols_at = np.lib.stride_tricks.sliding_window_view(data, 8)
    places, runs, depth = order.copy(), np.zeros(len(starts), np.int64), 0
    while len(places):
        terms = order[places]
        left = np.minimum(ends[terms] - starts[terms] - depth, 8)
        symbols = symbols_at[starts[terms] + depth].view(">u8").ravel().astype(np.uint64) & MASKS[left]
        by = np.lexsort((symbols, runs)) if depth else np.argsort(symbols)
        order[places], symbols, left, runs = terms[by], symbols[by], left[by], runs[by]
        new = np.ones(len(places), bool)
        new[1:] = (symbols[1:] != symbols[:-1]) | (runs[1:] != runs[:-1])
        fresh[places[new]] = True
        runs = np.cumsum(new) - 1
        open_runs = (left == 8) & (np.bincount(runs)[runs] > 1)
        places, runs, depth = places[open_runs], runs[open_runs], depth + 8
    return order, fresh


def _terms(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The buffer behind ``texts`` with letters alone, where its terms start and end, and the text of each."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    data = np.concatenate([LETTERS[raw], np.zeros(16, np.uint8)])
    edges = np.flatnonzero(np.diff(data != 0, prepend=False))
    # Where a text ends with a term and the next one starts with one, there are two terms.
    joints = offsets[:-1][(offsets[:-1] > 0) & (offsets[:-1] < offsets[1:])]
    joints = joints[(data[joints - 1] != 0) & (data[joints] != 0)]
    starts, ends = (np.sort(np.concatenate([found, joints])) for found in (edges[::2], edges[1::2]))
    return data, starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def _count(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Documents and occurrences of each term for each language and source of ``batch``."""
    langs, sources = (batch.column(i).dictionary_encode() for i in (0, 1))
    groups = np.asarray(langs.indices).astype(np.int64) * len(sources.dictionary) + np.asarray(sources.indices)
    data, starts, ends, documents = _terms(batch.column(2))
    order, fresh = sort_pointers(data, starts, ends)
    firsts = order[fresh]
    # Documents are numbered by group, so within a term both stand in order.
    by_group = np.argsort(groups, kind="stable")
    numbers = np.empty_like(by_group)
    numbers[by_group] = np.arange(len(groups))
    places = np.sort((np.cumsum(fresh) - 1) * len(groups) + numbers[documents[order]])
    terms, found = np.divmod(places, max(1, len(groups)))
    found = groups[by_group][found]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (found[1:] != found[:-1])
    cells = np.flatnonzero(new)
    new[1:] = places[1:] != places[:-1]
    text = data.tobytes()
    names = pa.array([text[s:e].decode() for s, e in zip(starts[firsts].tolist(), ends[firsts].tolist(), strict=True)], pa.string())
    lang, source = np.divmod(found[cells], max(1, len(sources.dictionary)))
    columns = [
        langs.dictionary.take(pa.array(lang)),
        sources.dictionary.take(pa.array(source)),
        names.take(pa.array(terms[cells])),
        pa.array(np.diff(np.append(np.cumsum(new)[cells], new.sum() + 1)), pa.int64()),
        pa.array(np.diff(np.append(cells, len(terms))), pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(columns, schema=to_arrow_schema(COUNTS))


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in slices(b, "text", limit=SLICE_BYTES)):
        yield _count(part)


def _groups(docs: DataFrame, lang: str, source: str, *more: Column) -> DataFrame:
    """``lang`` and ``source`` of every row, nulls as empty strings, and further columns."""
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))], *more)


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, term, documents, occurrences`` for every term of whole texts.

    A term is a run of letters a-z and characters beyond ASCII; A-Z count as
    a-z. Nulls count as empty strings, and a text without terms adds no row.
    Each part of the table counts its own terms before they are shuffled, so a
    source may hold any share of the rows.
    """
    rows = _groups(docs, lang, source, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    counted = map_batches(rows, _count_parts, COUNTS)
    return counted.groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))


def _share(occurrences: str, total: str, terms: str) -> Column:
    """The smoothed share of a term that occurs so often among ``total``, in parts of ``WHOLE`` and at least 1."""
    part = f"CAST({occurrences} + {SMOOTHING} AS DECIMAL(20, 0)) * CAST({WHOLE} AS DECIMAL(10, 0))"
    return F.expr(f"1 + {part} DIV CAST({total} + {SMOOTHING} * {terms} AS DECIMAL(20, 0))")


def _pair_differences(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the summed differences of the shares of all terms, for all two sources of a language.

    Most terms are missing in most sources, so only terms that two sources have
    in common are paired. For the others it matters only how often each share
    occurs in a source, and what a missing term's share is in the other one.
    """
    a, b = F.col("source"), F.col("item")
    other = groups.select("lang", F.col("source").alias("item"), F.col("missing").alias("item missing"), F.col("present").alias("item present"))
    absent = (F.col("kept terms") - F.col("present") - F.col("item present")) * F.abs(F.col("missing") - F.col("item missing"))
    all_absent = groups.join(other, "lang").where(a < b).select("lang", "source", "item", absent.alias("value"))
    shares = cells.groupBy("lang", "source", "share").agg(F.count("*").alias("terms"))
    one_absent = (
        shares.join(other, "lang")
        .where(a != b)
        .select("lang", F.least(a, b).alias("source"), F.greatest(a, b).alias("item"), (F.col("terms") * F.abs(F.col("share") - F.col("item missing"))).alias("value"))
    )
    mine = cells.select("lang", "term", "source", "share", "missing")
    theirs = cells.select("lang", "term", F.col("source").alias("item"), F.col("share").alias("item share"), F.col("missing").alias("item missing"))
    # Both terms were counted as if the other source lacked them.
    correction = (
        F.abs(F.col("share") - F.col("item share"))
        - F.abs(F.col("share") - F.col("item missing"))
        - F.abs(F.col("item share") - F.col("missing"))
        + F.abs(F.col("missing") - F.col("item missing"))
    )
    common = mine.join(theirs, ["lang", "term"]).where(a < b).select("lang", "source", "item", correction.alias("value"))
    summed = all_absent.unionByName(one_absent).unionByName(common).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(b.alias("source"), a.alias("item"))))
    return summed.select("lang", both.alias("pair"), "value").select("lang", "pair.source", "pair.item", "value")


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source of a language differs from the others.

    A language's terms are those in at least ``MIN_DOCUMENTS`` of its documents.
    A source's share of a term is its smoothed part of all occurrences there, in
    whole parts of ``WHOLE``. The rows of part ``pair`` compare a source with
    every other one of its language: the differences of all shares, summed.
    Those of part ``term`` are the up to ``TOP_TERMS`` terms whose share most
    exceeds the one that they have in the whole language. ``rank`` counts from 1,
    largest values first, then by item.

    Null texts, languages and sources count as empty strings. A source without
    terms takes part; a language without common terms has differences of 0. An
    empty table gives an empty result.
    """
    counts = settled(term_counts(docs, text, lang, source))
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("lang occurrences"))
    kept = settled(kept.where(F.col("documents") >= MIN_DOCUMENTS).drop("documents"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("kept terms"), F.sum("lang occurrences").alias("lang total"))
    found = settled(counts.drop("documents").join(kept, ["lang", "term"]))
    totals = found.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"), F.count("*").alias("present"))
    groups = settled(
        _groups(docs, lang, source)
        .distinct()
        .join(languages, "lang", "left")
        .join(totals, ["lang", "source"], "left")
        .na.fill(0)
        .withColumn("missing", F.when(F.col("kept terms") > 0, _share("0", "total", "`kept terms`")).otherwise(0))
    )
    cells = settled(
        found.join(groups, ["lang", "source"])
        .withColumn("share", _share("occurrences", "total", "`kept terms`"))
        .withColumn("excess", F.col("share") - _share("`lang occurrences`", "`lang total`", "`kept terms`"))
    )
    terms = cells.where("excess > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.col("excess").alias("value"))
    pairs = _pair_differences(cells, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS))
