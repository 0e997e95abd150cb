"""Exact copies, found by comparing ever more of the texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import settled

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Characters of a text that the second comparison takes.
HEAD_CHARS = 64


def _content(text: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def _measured(docs: DataFrame, doc_id: str, text: str, digests: bool) -> DataFrame:
    content = F.col("content")
    return docs.select(
        F.col(doc_id).alias("id"), F.char_length(F.coalesce(F.col(text), F.lit(""))).alias("chars"), _content(text).alias("content")
    ).select(
        "id",
        "chars",
        F.octet_length(content).alias("size"),
        F.xxhash64(F.left(content, F.lit(HEAD_CHARS))).alias("head"),
        *([F.sha2(content, 256).alias("digest")] if digests else []),
    )


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digests: bool = False) -> DataFrame:
    """``id, keep_id, group_size, kept, digest`` for every row of ``docs``.

    Texts are equal if they are identical without white space; a null text is
    an empty one, and all empty texts are equal. Of equal texts the longest
    original stays, then the smallest id.

    Rows are first grouped by length and by a hash of the first characters.
    Only texts that share both are read again and hashed in full, so ``digest``
    is null for the others. With ``digests`` every row gets its SHA-256, taken
    during the first reading, and no text is read twice.

    Only hashes and ids are grouped, each group as its count and its best row,
    so a group may hold any share of the rows. Repeated rows with one id count
    as copies and stay or go together. An empty table gives an empty result.
    """
    measured = settled(_measured(docs, doc_id, text, digests))
    shared = settled(measured.groupBy("size", "head").count().where("count > 1").drop("count"))
    suspects = measured.join(shared, ["size", "head"], "left_semi")
    if not digests:
        ids = settled(suspects.select("id"))
        again = docs.join(ids, F.col(doc_id).eqNullSafe(ids["id"]), "left_semi")
        suspects = settled(_measured(again, doc_id, text, True))
    groups = settled(
        suspects.groupBy("size", "digest")
        .agg(F.count("*").alias("group_size"), F.min(F.struct(-F.col("chars"), F.col("id"))).alias("best"))
        .where("group_size > 1")
        .select("size", "digest", F.col("best.id").alias("keep_id"), "group_size")
    )
    if digests:
        found = measured.join(groups, ["size", "digest"], "left")
    else:
        alone = measured.join(shared, ["size", "head"], "left_anti")
        found = suspects.join(groups, ["size", "digest"], "left").unionByName(alone, allowMissingColumns=True)
    copies = F.col("group_size").isNotNull()
    return found.select(
        "id",
        F.when(copies, F.col("keep_id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (~copies | F.col("keep_id").eqNullSafe(F.col("id"))).alias("kept"),
        "digest",
    )
