"""Passages that stand in several places of a corpus, cut out of its documents.

A passage is repeated if some string of ``WINDOW`` bytes starts there and in
another place. Suffixes of the whole corpus would have to be sorted to see that
at once, one more symbol of every document in each round. Here only passages
that can be repeated are compared, and those side by side, so the rounds are few:

* Every window has an anchor, the least of its stretches of ``ANCHOR`` bytes by
  their hashes. Equal windows have equal anchors, so only windows that share one
  are compared. Neighbouring windows with one anchor form a context.
* The contexts of an anchor are laid above each other with their anchors in one
  column. Rounds go through the columns from the right, insert one symbol of
  every context and keep the order of all suffixes that start there (a positional
  Burrows-Wheeler transform) with the lengths of their common prefixes. A window
  is repeated if its suffix shares ``WINDOW`` bytes with a neighbour in that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ledgerline.llm.storage import only_ids, settled
from ledgerline.llm.texts import map_batches, slices
from ledgerline.llm.word_hashes import BASE, SpanHasher, mix

#: Bytes that must be equal for a passage to count as repeated.
WINDOW = 200
#: Bytes of an anchor.
ANCHOR = 50
#: Bytes by which a context can go beyond its anchor's start to the left.
REACH = WINDOW - ANCHOR
#: Window starts of a long text that are looked at together.
STRETCH = 1_000_000
#: Low bits of a hash that give way to its place, so the leftmost of equal anchors is the least.
PLACE = np.uint64((1 << 21) - 1)
#: Different contexts of one anchor that one task compares; those of anchors with more are counted window by window.
CROWD = 20_000
#: Contexts from which on a task compares those that it has.
TOGETHER = 5_000

CONTEXT_NUMBERS = ("start", "length", "place", "end", "copies", "anchor", "whole")

BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    so_far = np.minimum.accumulate(blocks, axis=1).ravel()
    to_come = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(values) - width + 1
    return np.minimum(to_come[:windows], so_far[width - 1 : width - 1 + windows])


def contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The contexts of the texts ``data[offsets[i]:offsets[i + 1]]``.

    Arrays of equal length: the start of each context in ``data``, its length,
    the place of the anchor in it, the end of the last of the equal contexts that
    follow each other from here on (as in a long row of dashes), their number,
    and the hashes of the anchor and of the whole context.
    """
    windows = len(data) - WINDOW + 1
    if windows < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(7))
    hasher = SpanHasher(BYTES[data])
    hashes = hasher(slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, None))
    anchors = _least(hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64), REACH + 1) & PLACE
    inside = np.arange(windows) <= np.repeat(offsets[1:] - WINDOW, np.diff(offsets))[:windows]
    goes_on = inside[1:] & inside[:-1] & (anchors[1:] == anchors[:-1])
    starts = np.flatnonzero(inside & ~np.concatenate([[False], goes_on]))
    ends = np.flatnonzero(inside & ~np.concatenate([goes_on, [False]])) + WINDOW
    places = anchors[starts].astype(np.int64)
    whole, anchor = hasher(starts, ends), hashes[places]
    repeats = np.zeros(len(starts), bool)
    repeats[1:] = (whole[1:] == whole[:-1]) & (anchor[1:] == anchor[:-1]) & (starts[1:] == ends[:-1] - WINDOW + 1)
    firsts = np.flatnonzero(~repeats)
    copies = np.diff(np.append(firsts, len(starts)))
    last = ends[firsts + copies - 1]
    return starts[firsts], (ends - starts)[firsts], (places - starts)[firsts], last, copies, anchor[firsts].view(np.int64), whole[firsts].view(np.int64)


def _buffer(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each of them starts."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _batch(source: pa.RecordBatch, rows: np.ndarray, numbers: dict[str, np.ndarray]) -> pa.RecordBatch:
    """The ``id`` of the given ``rows`` of ``source`` beside columns of numbers."""
    return pa.RecordBatch.from_arrays([source.column("id").take(pa.array(rows)), *map(pa.array, numbers.values())], ["id", *numbers])


def _find_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in slices(b, "content", limit=STRETCH)):
        data, offsets = _buffer(part.column("content"))
        for begin in range(0, len(data), STRETCH):
            end = min(len(data), begin + STRETCH + WINDOW - 1)
            starts, lengths, places, ends, *others = contexts(data[begin:end], np.clip(offsets, begin, end) - begin)
            documents = np.searchsorted(offsets, starts + begin, side="right") - 1
            moved = begin - offsets[documents]
            numbers = [starts + moved, lengths, places, ends + moved, *others]
            yield _batch(part, documents, dict(zip(CONTEXT_NUMBERS, numbers, strict=True)))


def repeated_windows(groups: np.ndarray, data: np.ndarray, offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which windows of contexts also start in another context of their group.

    ``groups`` numbers the group of each context in ascending order, ``places``
    tells where the anchor is in each of ``data[offsets[i]:offsets[i + 1]]``. The
    result has a row for each column up to the anchor's, and ``True`` for the
    contexts of which a repeated window starts there.
    """
    lengths = np.diff(offsets)
    table = np.zeros((REACH + WINDOW, len(groups)), np.int16)  # 0 where a context has no symbol
    rows = np.repeat(REACH - places - offsets[:-1], lengths) + np.arange(offsets[-1])
    table[rows, np.repeat(np.arange(len(groups)), lengths)] = data.astype(np.int16) + 1
    found = np.zeros((REACH + 1, len(groups)), bool)
    order, sections = np.arange(len(groups)), groups * 257
    common = np.zeros(len(groups) + 1, np.int64)  # of each suffix with the one before
    for column in range(len(table) - 1, -1, -1):
        symbols = table[column, order]
        keys = sections + symbols
        if (keys[1:] < keys[:-1]).any():
            by = np.argsort(keys, kind="stable")
            order, symbols, keys = order[by], symbols[by], keys[by]
            shared = common[by]
            apart = np.flatnonzero((keys[1:] == keys[:-1]) & (by[1:] != by[:-1] + 1)) + 1
            if len(apart):
                between = np.stack([by[apart - 1] + 1, by[apart] + 1], axis=1).ravel()
                shared[apart] = np.minimum.reduceat(common, between)[::2]
        else:
            shared = common[:-1]
        common = np.zeros_like(common)
        common[1:-1] = np.where((keys[1:] == keys[:-1]) & (symbols[1:] > 0), shared[1:] + 1, 0)
        if column <= REACH:
            whole = common >= WINDOW
            found[column, order[whole[:-1] | whole[1:]]] = True
    return found


def _spans(contexts: pa.RecordBatch) -> pa.RecordBatch:
    """The spans that repeated windows cover in contexts sorted by anchor."""
    anchors, starts, places = (np.asarray(contexts.column(c)) for c in ("anchor", "start", "place"))
    data, offsets = _buffer(contexts.column("passage"))
    groups = np.cumsum(np.concatenate([[0], anchors[1:] != anchors[:-1]]))
    found = np.zeros((len(groups), REACH + 3), np.int8)
    found[:, 1:-1] = repeated_windows(groups, data, offsets, places).T
    edges = np.diff(found, axis=1)
    rows, firsts = np.nonzero(edges == 1)
    lasts = np.nonzero(edges == -1)[1] - 1
    moved = (starts + places)[rows] - REACH
    return _batch(contexts, rows, {"start": firsts + moved, "end": lasts + moved + WINDOW})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans of contexts that come sorted by anchor; those of one anchor are kept together."""
    waiting: list[pa.RecordBatch] = []
    for batch in (b for b in batches if b.num_rows):
        anchors = np.asarray(batch.column("anchor"))
        cuts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        if waiting and waiting[-1].column("anchor")[-1].as_py() != anchors[0]:
            cuts = np.concatenate([[0], cuts])
        if len(cuts) and sum(b.num_rows for b in waiting) + cuts[-1] >= TOGETHER:
            # Contexts of the last anchor may follow in the next batch.
            yield _spans(pa.concat_batches([*waiting, batch.slice(0, cuts[-1])]))
            waiting, batch = [], batch.slice(cuts[-1])
        waiting.append(batch)
    if waiting:
        yield _spans(pa.concat_batches(waiting))


def _hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every context, by its hash."""
    for part in (p for b in batches for p in slices(b, "passage", limit=STRETCH // 10)):
        data, offsets = _buffer(part.column("passage"))
        counts = np.diff(offsets) - WINDOW + 1
        rows = np.repeat(np.arange(len(counts)), counts)
        steps = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        begins = offsets[rows] + steps
        hashes = SpanHasher(BYTES[data])(begins, begins + WINDOW).view(np.int64)
        anchors, starts = np.asarray(part.column("anchor")), np.asarray(part.column("start"))
        yield _batch(part, rows, {"anchor": anchors[rows], "window": hashes, "start": starts[rows] + steps})


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``id, start, end``: bytes of the column ``content`` that repeated windows cover.

    Spans may overlap. Two contexts count as equal if the hashes of both their
    anchors and their whole bytes are, 128 bits in all.
    """
    schema = StructType([texts.schema["id"]])
    numbers = [StructField(name, LongType()) for name in ("start", "end")]
    places = settled(map_batches(texts, _find_contexts, StructType([*schema, *[StructField(c, LongType()) for c in CONTEXT_NUMBERS]])))
    anchors = places.groupBy("anchor").agg(F.sum("copies").alias("places"), (F.min("whole") != F.max("whole")).alias("mixed"))
    shared = settled(only_ids(places.withColumnsRenamed({"id": "document", "anchor": "id"}), anchors.where("places > 1").selectExpr("anchor AS id", "mixed")))
    # Where all contexts of an anchor are equal, all their windows are repeated.
    mixed = shared.where("mixed").withColumnRenamed("id", "anchor")
    one = F.min(F.struct("document", "start", "length", "place")).alias("one")
    kinds = settled(mixed.groupBy("anchor", "whole").agg(F.sum("copies").alias("copies"), one))
    equal = mixed.join(kinds.where("copies > 1").select("anchor", "whole"), ["anchor", "whole"])
    covered = shared.where("NOT mixed").select("document", "start", "end").union(equal.select("document", "start", "end"))
    # Of the others one of each kind is compared with the rest.
    sizes = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest")).where("fewest = 1")
    wanted = kinds.join(sizes, "anchor").select(
        F.col("one.document").alias("id"), F.struct("anchor", "one.start", "one.length", "one.place", (F.col("kinds") > CROWD).alias("crowded")).alias("context")
    )
    wanted = settled(wanted.groupBy("id").agg(F.collect_list("context").alias("contexts")))
    content = F.col("content").cast("binary")
    passages = F.transform("contexts", lambda c: c.withField("passage", F.substring(content, c["start"].cast("int") + 1, c["length"].cast("int"))))
    cut = settled(only_ids(texts, wanted).select("id", F.inline(passages)))
    few = cut.where("NOT crowded").repartition("anchor").sortWithinPartitions("anchor")
    compared = map_batches(few, _compare, StructType([*schema, *numbers]))
    fields = [StructField(name, LongType()) for name in ("anchor", "window", "start")]
    windows = settled(map_batches(cut.where("crowded"), _hash_windows, StructType([*schema, *fields])))
    again = windows.groupBy("anchor", "window").count().where("count > 1").drop("count")
    counted = windows.join(again, ["anchor", "window"]).select("id", "start", (F.col("start") + WINDOW).alias("end"))
    return covered.union(compared).union(counted)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for content, spans in zip(batch.column("content"), batch.column("spans"), strict=True):
            text, found = content.as_buffer(), []
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                if found and start <= found[-1]["end"]:
                    found[-1]["end"] = max(found[-1]["end"], end)
                else:
                    found.append({"start": start, "end": end})
            borders = [0, *[b for f in found for b in (f["start"], f["end"])], text.size if text else 0]
            kept.append(b"".join(memoryview(text)[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)) if text else b"")
            removed.append(found)
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary()), pa.array(removed, spans_type)], ["id", "kept", "removed"])


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, kept, removed`` for every row of ``docs``.

    ``kept`` holds the UTF-8 bytes of the text without every byte that a string
    of ``WINDOW`` bytes covers which starts anywhere else in the table, in the same
    text or another; all such strings go, the first one too. ``removed`` lists the
    places of the bytes that went, as runs ``start, end`` that don't touch. A
    character may lose some of its bytes, so ``kept`` is binary.

    A null text counts as an empty one, and texts shorter than ``WINDOW`` bytes
    are kept whole. Repeated rows are copies of each other, with equal ids or
    without. An empty table gives an empty result.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    texts = docs.select(F.struct(F.col(doc_id).alias("id"), F.xxhash64(content).alias("version")).alias("id"), content.alias("content"))
    spans = settled(repeated_spans(texts).toDF("id", "start", "end").groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    schema = StructType([texts.schema["id"], StructField("kept", BinaryType()), StructField("removed", spans.schema["spans"].dataType)])
    return map_batches(texts.join(spans, "id", "left"), _cut_out, schema).select("id.id", "kept", "removed")
