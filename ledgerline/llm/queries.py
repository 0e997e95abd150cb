"""The corpus operators applied to whole tables, with results as compact digests.

Each function takes a session and the folder of the tables ``documents``,
``labels``, ``benchmark`` and ``pages``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.chat_format import pack_conversations, unpack_conversations
from ledgerline.llm.decontamination import contamination
from ledgerline.llm.exact_dedup import exact_copies
from ledgerline.llm.filter_audit import coalition_counts, failures, step_counts
from ledgerline.llm.html_text import extract_text
from ledgerline.llm.language_id import identify_languages, learn_languages
from ledgerline.llm.near_dedup import near_duplicates
from ledgerline.llm.repeated_passages import without_repeats
from ledgerline.llm.secrets import RULES, find_secrets
from ledgerline.llm.sentence_pieces import encode_documents
from ledgerline.llm.shards import assign_shards, rendezvous
from ledgerline.llm.source_divergence import source_divergence
from ledgerline.llm.storage import settled
from ledgerline.llm.toxicity import learn_toxicity, score_toxicity

SHARDS = 40
#: Bytes that each record takes in a shard beside its text.
RECORD_BYTES = 16


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def _fold(folds: int, doc_id: str = "doc_id") -> Column:
    """A document's fold, from its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's shingle count, the smallest id that similar documents reach, and whether it is that one."""
    found = near_duplicates(read(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of equal texts and the one that stays, with the text's digest."""
    found = exact_copies(read(spark, sf_dir, "documents"), digests=True)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents; the rest is held out."""
    docs = read(spark, sf_dir, "documents")
    held_out = _fold(4) == 2
    samples = learn_languages(docs.where(~held_out))
    return identify_languages(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's toxicity, learned from four fifths of the labels; the rest is held out."""
    docs = read(spark, sf_dir, "documents")
    held_out = _fold(5) == 0
    model = learn_toxicity(docs, read(spark, sf_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of secrets of each kind in each document, and where they are."""
    found = find_secrets(read(spark, sf_dir, "documents"))
    places = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    spans = F.array_join(places, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(rule.kind) for rule in RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(read(spark, sf_dir, "pages"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's shard of 40, its place there, and its shard if there were one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    carried = {
        "size": (F.octet_length(text) + RECORD_BYTES).cast("long"),
        "text_crc32": F.crc32(text),
        "grown_shard": rendezvous(F.col("doc_id"), dict.fromkeys(range(SHARDS + 1), 1.0))["shard"],
    }
    dealt = assign_shards(read(spark, sf_dir, "documents"), "doc_id", dict.fromkeys(range(SHARDS), 1.0), carried)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document belong to benchmark passages, and of which items."""
    found = contamination(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Each conversation as read back from packed training sequences: its turns and the text under the loss mask."""
    found = unpack_conversations(pack_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, with some merges dropped, and whether they decode to its text."""
    return encode_documents(read(spark, sf_dir, "documents"))


def source_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each source's vocabulary differs from the other sources of its language."""
    return source_divergence(read(spark, sf_dir, "documents"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five filters removes from each language's documents, at every step of every order."""
    carried = {"part": F.coalesce(F.col("lang"), F.lit(""))}
    labels = read(spark, sf_dir, "labels").select(F.col("doc_id").alias("id"), "quality", "toxic")
    rows = failures(read(spark, sf_dir, "documents"), carried=carried).join(labels, "id", "left")
    counts = {"all rows": F.lit(True), "good rows": F.col("quality") == 1, "toxic rows": F.col("toxic") == 1}
    tabulated = settled(coalition_counts(rows, "part", counts))
    return step_counts(tabulated, "part", "all rows", {"good_lost": "good rows", "toxic_lost": "toxic rows"})


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes of each document stand elsewhere too, and the digest of the others."""
    found = without_repeats(read(spark, sf_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
