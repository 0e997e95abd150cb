"""Reading fields out of raw JSON payloads.

A payload is parsed once into a VARIANT; every field is then read with
``try_variant_get`` so that a field of an unexpected type becomes NULL
instead of failing the job, and absent fields and JSON nulls both read as
NULL.  Nested objects read as string come back as compact JSON text with
sorted keys, which makes them comparable as parsed values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_payload(payload: Column | str) -> Column:
    """VARIANT of a payload line; NULL when the line is not valid JSON."""
    return F.try_parse_json(_col(payload))


def is_json_object(payload: Column | str, parsed: Column) -> Column:
    """True when the line parsed and its first non-blank character opens an object."""
    head = F.ltrim(_col(payload), F.lit(" \t\r\n"))
    return parsed.isNotNull() & head.startswith("{")


def non_blank(payload: Column | str) -> Column:
    """True when the line holds anything besides white space."""
    return F.ltrim(_col(payload), F.lit(" \t\r\n")) != ""


def jget(v: Column, path: str, type_: str = "string") -> Column:
    """Field at a JSON path, cast to ``type_``; NULL when absent or of another type."""
    return F.try_variant_get(v, path, type_)


def jstr(v: Column, path: str) -> Column:
    return jget(v, path, "string")


def jlong(v: Column, path: str) -> Column:
    return jget(v, path, "bigint")


def jint(v: Column, path: str) -> Column:
    return jget(v, path, "int")


def jdouble(v: Column, path: str) -> Column:
    return jget(v, path, "double")


def jbool(v: Column, path: str) -> Column:
    return jget(v, path, "boolean")


def jarray_len(v: Column, path: str) -> Column:
    """Length of the JSON array at ``path``; NULL when absent or not an array."""
    arr = F.try_variant_get(v, path, "array<variant>")
    return F.when(arr.isNull(), F.lit(None).cast("int")).otherwise(F.size(arr))


def epoch_to_ts(seconds: Column) -> Column:
    """Unix seconds to a naive UTC timestamp, independent of the session time zone."""
    return F.timestamp_add("SECOND", seconds, F.expr(EPOCH_NTZ))


def jts(v: Column, path: str) -> Column:
    """Unix-seconds field at ``path`` as naive UTC timestamp."""
    return epoch_to_ts(jlong(v, path))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
