"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.storage import only_ids, settled
from ledgerline.llm.texts import map_batches, map_texts, slices
from ledgerline.llm.word_hashes import WordHasher, mix

SHINGLE_WORDS = 5
#: Documents are linked if their sets share this part of their union, in hundredths, unless the caller names another.
SIMILARITY = 85
#: Buckets of a sketch, as a power of two, and bits of the mantissa kept in each.
BUCKET_BITS = 7
MANTISSA_BITS = 10
#: A pair of sets that are just similar enough misses all bands with at most this chance.
BANDS_MISS = 1e-6
#: Standard deviations below the wanted similarity at which an estimate rules a pair out.
#: At 80 and 85 hundredths that loses no more pairs than the bands do, whatever the sizes of the sets.
MARGIN = 6.5
#: Classes of set sizes for each factor of e.
SIZE_CLASSES = 25


@lru_cache
def _hasher() -> WordHasher:
    return WordHasher()


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    factors = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64))
    for words in _hasher().each(texts):
        n = max(1, len(words) - SHINGLE_WORDS + 1) if len(words) else 0
        sums = np.zeros(n, np.uint64)
        for k in range(min(SHINGLE_WORDS, len(words))):
            sums += words[k : k + n] * factors[k]
        ordered = np.sort(mix(sums))
        yield ordered[np.append(True, ordered[1:] != ordered[:-1])] if n else ordered


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """A HyperMinHash sketch of each set: a row with one register for each bucket.

    The top bits of a hash choose its bucket, so in a sorted set a bucket's
    smallest hash comes first. The register holds that hash as its leading
    zeros and the bits after the first one; an empty bucket is 0. A float keeps
    just that: its exponent counts the zeros, its mantissa has the bits.
    """
    shift = np.uint64(64 - BUCKET_BITS)
    buckets = np.arange(1 << BUCKET_BITS, dtype=np.uint64)
    lowest = np.zeros((len(sets), len(buckets)), np.uint64)
    for row, shingles in zip(lowest, sets, strict=True):
        if len(shingles):
            np.take(shingles, np.searchsorted(shingles, buckets << shift), mode="clip", out=row)
    filled = (lowest >> shift == buckets) & np.array([len(s) > 0 for s in sets])[:, None]
    bits = ((lowest << np.uint64(BUCKET_BITS)) | np.uint64(1)).astype(np.float64).view(np.uint64)
    zeros = np.uint64(1023 + 64) - (bits >> np.uint64(52))
    mantissa = (bits >> np.uint64(52 - MANTISSA_BITS)) & np.uint64((1 << MANTISSA_BITS) - 1)
    return np.where(filled, (zeros << np.uint64(MANTISSA_BITS)) | mantissa, 0).astype(np.uint16)


def band_shape(similarity: int) -> tuple[int, int]:
    """The number of bands and the buckets in each: the widest bands that miss no more than ``BANDS_MISS``."""
    shapes = [((1 << BUCKET_BITS) // width, width) for width in range(1, 1 + (1 << BUCKET_BITS))]
    return max((s for s in shapes if (1 - (similarity / 100) ** s[1]) ** s[0] <= BANDS_MISS), key=lambda s: s[1])


def _bands(sketches: np.ndarray, similarity: int) -> np.ndarray:
    """A hash of each band's registers; 0 for a band of empty buckets."""
    bands, width = band_shape(similarity)
    parts = sketches[:, : bands * width].reshape(-1, bands, width).astype(np.uint64)
    sums = np.arange(1, bands + 1, dtype=np.uint64) * np.ones((len(parts), 1), np.uint64)
    for k in range(width):
        sums = mix(sums ^ parts[:, :, k])
    return np.where(parts.any(axis=2), sums, 0)


def _sketches(texts: list[str], similarity: int) -> tuple[list, ...]:
    sets = list(shingle_sets(texts))
    sketches = registers(sets)
    keys = np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets], np.uint64).astype(np.int64)
    bands = [[b for b in row if b] for row in _bands(sketches, similarity).astype(np.int64).tolist()]
    return [len(s) for s in sets], keys[:, 0], keys[:, 1], [s.tobytes() for s in sketches], bands


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity of pairs of sketches, and the number of buckets it rests on.

    Different smallest hashes may share a register. The chance of that, summed
    over the numbers of leading zeros, is taken out of the share of equal
    registers.
    """
    used = ((a > 0) | (b > 0)).sum(axis=1)
    equal = ((a == b) & (a > 0)).sum(axis=1) / np.maximum(used, 1)
    rate_a, rate_b = size_a[:, None] / (1 << BUCKET_BITS), size_b[:, None] / (1 << BUCKET_BITS)
    width = 0.5 ** np.arange(1, 40)  # hashes with one more leading zero are half as many
    chance = (rate_a * rate_b * np.exp(-(rate_a + rate_b) * 1.5 * width) * width**2).sum(axis=1) / (1 << MANTISSA_BITS)
    return np.clip((equal - chance) / (1 - chance), 0, 1), used


def _could_be_similar(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    share = similarity / 100
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.array([np.frombuffer(s, np.uint16) for s in batch.column(c).to_pylist()]) for c in ("sketch_a", "sketch_b"))
        size_a, size_b = (batch.column(c).to_numpy() for c in ("size_a", "size_b"))
        guess, used = estimated_similarity(a, b, size_a, size_b)
        fits = guess >= share - MARGIN * np.sqrt(share * (1 - share) / np.maximum(used, 1))
        fits &= 100 * np.minimum(size_a, size_b) >= similarity * np.maximum(size_a, size_b)
        yield pa.RecordBatch.from_pandas(batch.select(["a", "b"]).to_pandas()[fits], preserve_index=False)


def _are_similar(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in slices(b, "text_a", "text_b")):
        similar = []
        sets = (shingle_sets(part.column(c).to_pylist()) for c in ("text_a", "text_b"))
        for a, b in zip(*sets, strict=True):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            similar.append(100 * shared >= similarity * (len(a) + len(b) - shared))
        yield part.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _confirmed(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole shingle sets are similar."""
    of_a = sketches.select(F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("sketch").alias("sketch_a"))
    of_b = sketches.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("sketch").alias("sketch_b"))
    likely = settled(map_batches(pairs.join(of_a, "a").join(of_b, "b"), lambda batches: _could_be_similar(batches, similarity), pairs.schema))
    ids = settled(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    wanted = only_ids(texts, ids)
    both = likely.join(wanted.toDF("a", "text_a"), "a").join(wanted.toDF("b", "text_b"), "b")
    return settled(map_batches(both, lambda batches: _are_similar(batches, similarity), pairs.schema))


def _size_class(size: Column) -> Column:
    return F.floor(F.log(size.cast("double")) * SIZE_CLASSES)


def _rare_shingles(sets: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """``id, shingle, left, room`` for the shingles by which ``sets`` can meet similar ones first.

    All sets are read from their rarest shingle to their commonest. Where two
    sets first meet, ``left`` tells how many shingles each still has, and they
    cannot share more. So they must meet early, while both have enough left to
    be similar. Near copies of one text do so only in what few of them have. No
    similar pair fails to meet. ``room`` is the size of the largest set that can
    still be similar.
    """
    wanted = only_ids(texts, sets.select("id"))
    of_texts = map_texts(wanted, ["id"], "text", "shingles array<long>", lambda t: ([s.astype(np.int64) for s in shingle_sets(t)],))
    rows = settled(of_texts.select("id", F.explode("shingles").alias("shingle")))
    shared = settled(rows.groupBy("shingle").agg(F.count("*").alias("owners")).where("owners > 1"))
    commonest_first = Window.partitionBy("id").orderBy(F.desc("owners"), "shingle")
    placed = rows.join(shared, "shingle").select("id", "shingle", F.dense_rank().over(commonest_first).alias("left"))
    room = F.floor(F.col("left") * (100 + similarity) / similarity) - F.col("size")
    early = placed.join(sets.select("id", "size"), "id").where(F.col("left") * 100 >= F.col("size") * similarity)
    return settled(early.select("id", "shingle", "left", room.alias("room")).where(F.col("room") * 100 >= F.col("size") * similarity))


def _hopeful(early: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``early`` whose shingle a small enough set of another component has, and one such set, ``guess``.

    The smallest set of each shingle, and the smallest one outside its
    component, answer that for all its rows, so no pairs are formed.
    """
    rows = early.join(sets, "id")
    smallest = rows.groupBy("shingle", "component").agg(F.min(F.struct("size", "id")).alias("set"))
    in_order = Window.partitionBy("shingle").orderBy("set")
    two = smallest.withColumn("place", F.row_number().over(in_order)).where("place <= 2").groupBy("shingle")
    two = two.agg(F.min(F.struct("set", "component")).alias("first"), F.max("set").alias("second"), F.count("*").alias("components"))
    other = F.when(F.col("component") != F.col("first.component"), F.col("first.set")).otherwise(F.col("second"))
    met = rows.join(settled(two.where("components > 1")), "shingle").withColumn("other", other)
    return met.where("other.size <= room").select(*rows.columns, F.col("other.id").alias("guess"))


def _meetings(hopeful: DataFrame, similarity: int) -> DataFrame:
    """All pairs (a, b) of different components that meet early enough to be similar.

    Of each pair one set is ``open``; it looks up the classes of sizes that could
    still match.
    """
    size = F.col("size")
    smallest = F.ceil(size * similarity / 100)
    seeking = hopeful.where("open").withColumn("class", F.explode(F.sequence(_size_class(smallest), _size_class(F.col("room")))))
    others = hopeful.select("shingle", _size_class(size).alias("class"), *[F.col(c).alias(f"other_{c}") for c in ("id", "size", "room", "component")])
    enough = (F.col("other_size") <= F.col("room")) & (size <= F.col("other_room"))
    met = seeking.join(others, ["shingle", "class"]).where(enough & (F.col("component") != F.col("other_component")))
    return met.select(F.greatest("id", "other_id").alias("a"), F.least("id", "other_id").alias("b")).distinct()


def _links(sketches: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """``node, component`` of all sets that have a similar one.

    Sets that share a band lie in one bucket. Each bucket compares its members
    with its smallest id, which is the original as often as not; a bucket of
    copies thus takes one comparison for each member. Buckets whose members are
    then connected are finished. In the others, the members outside the
    bucket's first component look for similar sets by their rarest shingles.
    There too each set is compared with one of another component first, which
    joins large groups of near copies; pairs are formed only of components that
    then still lie apart.
    """
    rows = sketches.select("id", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("members"), F.min("id").alias("centre")).where("members > 1")
    members = settled(rows.join(settled(shared), "bucket"))
    links = _confirmed(members.where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct(), sketches, texts, similarity)
    connected = settled(connected_components(links))
    labelled = members.where("members > 2").join(connected.withColumnRenamed("node", "id"), "id", "left")
    labelled = settled(labelled.select("bucket", "id", F.coalesce("component", "id").alias("component")))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("home"), F.max("component").alias("last")).where("home != last")
    unfinished = labelled.join(settled(mixed), "bucket").groupBy("id", "component").agg(F.max(F.col("component") != F.col("home")).alias("open"))
    sets = settled(unfinished.join(sketches.select("id", "size"), "id"))
    early = _rare_shingles(sets, texts, similarity)
    known = connected.where("node != component").toDF("a", "b")
    guesses = _hopeful(early, sets).select(F.greatest("id", "guess").alias("a"), F.least("id", "guess").alias("b")).distinct()
    joined = _confirmed(settled(guesses), sketches, texts, similarity)
    if not joined.isEmpty():
        known = known.unionByName(joined)
        connected = settled(connected_components(known)).toDF("id", "now")
        sets = settled(sets.join(connected, "id", "left").withColumn("component", F.coalesce("now", "component")).drop("now"))
    more = _confirmed(_meetings(settled(_hopeful(early, sets)), similarity), sketches, texts, similarity)
    return connected_components(known.unionByName(more))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """``id, n_shingles, component_id`` for every row of ``docs``.

    A document's set holds its distinct runs of five words; words lie between
    white space, and A-Z count as a-z. Documents whose sets share at least
    ``similarity`` hundredths of their union are linked, and ``component_id``
    is the smallest id that links reach. A text of one to four words is one
    shingle. A null or empty text has none and is linked with nothing.

    Documents with equal sets are one class, and only its smallest id is
    compared with others. Sketches of these propose pairs, and their estimated
    similarity rules out most wrong ones; whole sets decide about the rest. A
    pair at just 85 hundredths is lost by either with a chance below 1 in a
    million, and one at just 80 with less than that.
    Repeated rows with one id get equal results. Rows without an id, and those
    of an empty table, are compared with nothing.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = "size long, key_a long, key_b long, sketch binary, bands array<long>"
    measured = settled(map_texts(texts, ["id"], "text", schema, lambda t: _sketches(t, similarity)))
    filled = measured.where("size > 0 AND id IS NOT NULL")
    classes = settled(filled.groupBy("key_a", "key_b").agg(F.min("id").alias("class")))
    sketches = settled(filled.join(classes, (filled["id"] == classes["class"]), "left_semi").dropDuplicates(["id"]).select("id", "size", "sketch", "bands"))
    connected = _links(sketches, texts, similarity).select(F.col("node").alias("class"), "component")
    labelled = settled(classes.join(connected, "class", "left"))
    return measured.join(labelled, ["key_a", "key_b"], "left").select(
        "id",
        F.col("size").alias("n_shingles"),
        F.when((F.col("size") > 0) & F.col("id").isNotNull(), F.coalesce("component", "class")).otherwise(F.col("id")).alias("component_id"),
    )
