"""Dealing rows to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of each shard in which rows are numbered side by side.
BLOCKS = 4096


def rendezvous(key: Column, weights: Mapping[int, float]) -> Column:
    """``struct(cost, shard)`` of the shard that wins ``key``.

    Each shard draws an exponential variable with its weight as the rate from
    a hash of the key and its own number; the lowest draw wins. A shard's draws
    do not depend on the others. A new shard therefore only takes rows, and a
    removed one only gives its own away.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("shards need positive weights")

    def draw(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("cost"), F.lit(shard).alias("shard"))

    draws = [draw(s, w) for s, w in weights.items()]
    return F.least(*draws) if len(draws) > 1 else draws[0]


def assign_shards(rows: DataFrame, key: str, weights: Mapping[int, float], carried: Mapping[str, Column] | None = None) -> DataFrame:
    """``key``, the ``carried`` columns, ``shard`` and ``slot`` for every row.

    ``slot`` numbers a shard's rows from 0 without gaps. A shard is numbered in
    blocks of keys: the blocks' row counts give each block's first slot, so no
    task sees a whole shard. Equal keys share a shard; a null key is a key like
    any other. Repeated rows each get a slot of their own.
    """
    carried = carried or {}
    shard = rendezvous(F.col(key), weights)["shard"]
    block = F.pmod(F.xxhash64(F.lit("block"), F.col(key)), F.lit(BLOCKS)).cast("int")
    sizes = rows.select(shard.alias("shard"), block.alias("block")).groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # At most len(weights) * BLOCKS rows of 16 bytes.
    firsts = F.broadcast(sizes.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first slot")))
    dealt = rows.select(F.col(key), *[c.alias(n) for n, c in carried.items()], shard.alias("shard"), block.alias("block"))
    within = Window.partitionBy("shard", "block").orderBy(key, *carried)
    return (
        dealt.withColumn("slot", F.row_number().over(within) - 1)
        .join(firsts, ["shard", "block"])
        .select(key, *carried, "shard", (F.col("slot") + F.col("first slot")).cast("long").alias("slot"))
    )
