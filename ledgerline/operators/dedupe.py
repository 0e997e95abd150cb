"""Newest copy per key.

Implemented as a grouped maximum rather than a ``row_number`` window: the
aggregate runs partially on the map side, so a key with a very large number
of copies (a hot object pulled in every export) is collapsed before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_newest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    copies_col: str | None = None,
    drop_null_keys: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` columns are compared left to right; later entries break ties of
    earlier ones, and the other columns, which must be of types that can be
    compared, break what ties are left.  When ``copies_col`` is given it holds the number of rows
    seen per key.  Rows whose keys contain NULL form their own group unless
    ``drop_null_keys``; that group is then dropped after the aggregation
    through an aggregate flag, which the optimizer cannot push below the
    projection that computes the keys (an expensive parse stays single).
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    # One struct that begins with the order, so no row is held and moved with its order twice.
    ranked = [*order, *[c for c in values if c not in order]]
    aggs = [F.max(F.struct(*ranked)).alias("_newest")]
    if copies_col:
        aggs.append(F.count(F.lit(1)).alias(copies_col))
    if drop_null_keys:
        has_keys = F.lit(True)
        for k in keys:
            has_keys = has_keys & F.col(k).isNotNull()
        aggs.append(F.max(has_keys).alias("_has_keys"))
    out = df.groupBy(*keys).agg(*aggs)
    if drop_null_keys:
        out = out.filter(F.col("_has_keys"))
    cols = [F.col(k) for k in keys] + [F.col(f"_newest.{c}").alias(c) for c in values]
    if copies_col:
        cols.append(F.col(copies_col))
    return out.select(*cols)
