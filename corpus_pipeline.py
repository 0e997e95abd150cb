"""From raw documents to training tokens, one written table after another.

Toxic documents go first, then exact copies, near-duplicates and documents
with benchmark passages; the rest is encoded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.decontamination import contamination
from ledgerline.llm.exact_dedup import exact_copies
from ledgerline.llm.near_dedup import near_duplicates
from ledgerline.llm.sentence_pieces import encode_documents
from ledgerline.llm.storage import settled, shared_folder
from ledgerline.llm.toxicity import learn_toxicity, score_toxicity

#: Documents that share this part of their shingles, in hundredths, are near-duplicates.
SIMILARITY = 80


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` with all their columns, without the ids in the one column of ``rejected``.

    The ids are written first, so Spark sees their size and sends them to the
    texts if they are few.
    """
    ids = settled(rejected.toDF("rejected id"))
    return docs.join(ids, docs["doc_id"] == ids["rejected id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from ``labels`` scores below 0.5."""
    model = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, score_toxicity(docs, model).where("score >= 0.5").select("doc_id"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal without white space."""
    return _without(docs, exact_copies(docs).where("NOT kept").select("id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones."""
    return _without(docs, near_duplicates(docs, similarity=SIMILARITY).where("id != component_id").select("id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ``benchmark``."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.where("n_hit > 0").select("doc_id"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and the pieces of each text."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is a Parquet table in the shared folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
