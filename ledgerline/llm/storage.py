"""Cutting lineage through the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of the map that tells which ids are wanted, and of each block of it.
MAP_BITS = 1 << 26
BLOCK_BITS = 1 << 15


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, which all executors reach.

    A local session without that setting gets a temporary folder; a cluster
    must name one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as a table to the shared folder and read back.

    A lost executor then costs no more than reading files again. Spark also
    knows the written table's size, so it broadcasts it in a join only if it is
    small, and it can split a hot key, as no earlier partitioning is kept.
    """
    folder = f"{shared_folder(df.sparkSession)}/settled-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def only_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Those of ``rows`` whose ``id`` is in ``ids``, a table of distinct ids.

    A map of ``MAP_BITS`` hashed ids, 8 MB at most, goes to the rows first and
    holds back most of the others, so their texts are not shuffled. The join
    that follows decides; with very many ids it only has more to do.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(MAP_BITS))
    block, bit = F.floor(slot / BLOCK_BITS).cast("int"), (slot % BLOCK_BITS).cast("int")
    blocks = ids.groupBy(block.alias("map block")).agg(F.bitmap_construct_agg(bit.cast("long")).alias("map bits"))
    byte = F.conv(F.hex(F.substring("map bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, bit % 8) == 1
    likely = rows.join(F.broadcast(blocks), block == F.col("map block")).where(marked).select(*rows.columns)
    return likely.join(ids, "id")  # a semi join would be moved before the map
