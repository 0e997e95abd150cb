"""Raw tables: one row per line of a pull file.

A raw table has the columns ``payload`` (the line), ``source_file``
(``raw/<object>/<stamp>_<inc|full>_sNNN.jsonl``), ``line_no`` and
``loaded_at``.  Names of pull files sort by recency within an object, so the
greatest ``source_file`` holds the newest copy of an object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.json import jstr, parse_payload

# The eight billing objects, in load order.
RAW_OBJECTS = ("customers", "products", "prices", "subscriptions", "invoices", "charges", "refunds", "events")

# Prefix of object ids and the literal of the ``object`` field, per object.
ID_PREFIX = {
    "customers": "cus_",
    "products": "prod_",
    "prices": "price_",
    "subscriptions": "sub_",
    "invoices": "in_",
    "charges": "ch_",
    "refunds": "re_",
    "events": "evt_",
}
OBJECT_LITERAL = {
    "customers": "customer",
    "products": "product",
    "prices": "price",
    "subscriptions": "subscription",
    "invoices": "invoice",
    "charges": "charge",
    "refunds": "refund",
    "events": "event",
}

RAW_COLUMNS = ("payload", "source_file", "line_no", "loaded_at")


def raw_table_name(obj: str) -> str:
    return f"raw_{obj}"


def read_raw_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The eight raw tables stored as ``<path>/raw_<object>.parquet``."""
    return {
        obj: spark.read.parquet(f"{path.rstrip('/')}/{raw_table_name(obj)}.parquet") for obj in RAW_OBJECTS
    }


def with_payload(raw: DataFrame, *keep: str) -> DataFrame:
    """Raw rows with the parsed VARIANT ``v`` and the payload ``id``.

    ``id`` is NULL for blank lines, lines that are not valid JSON, JSON that
    is not an object and objects without an id; every such line is skipped
    by the newest-copy step.  Each line is parsed exactly once.
    """
    cols = [c for c in ("source_file", "line_no", "loaded_at") + keep if c in raw.columns]
    parsed = raw.select(*cols, parse_payload("payload").alias("v"))
    return parsed.withColumn("id", jstr(F.col("v"), "$.id"))
