"""Strict base64 and JSON parsing, evaluated once per row. Malformed payloads yield null."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.projections import with_columns_evaluated_once

JSON_COLUMNS = ("_json_values", "_json_keys")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The sentinel field name is random so that producers cannot spoof it.
_END_SENTINEL = f"_{uuid.uuid4().hex[:12]}"


def with_base64_bytes(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Decode standard, padded base64 without whitespace into the binary column ``name``.

    Spark's decoder tolerates whitespace and missing padding, so a length check rejects both.
    """
    decoded = with_columns_evaluated_once(
        df, **{name: F.try_to_binary(text, F.lit("base64"))}
    )
    padding = F.when(text.endswith("=="), 2).when(text.endswith("="), 1).otherwise(0)
    is_valid = (F.octet_length(name) + padding) / 3 == F.octet_length(text) / 4
    return decoded.withColumn(name, F.when(is_valid, F.col(name)))


def with_json_fields(df: DataFrame, text: Column, names: Iterable[str]) -> DataFrame:
    """Parse the named fields from a payload that must be exactly one JSON object.

    Adds the :data:`JSON_COLUMNS`, which are read with the functions below.
    """
    fields_ddl = ",".join(f"`{name}`:string" for name in (*names, _END_SENTINEL))
    # Spark stops after the first value, so it would accept concatenated records. Wrapping the
    # payload in an array with a trailing sentinel element forces Spark to parse all of it.
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":""}}]'))
    elements = F.from_json(wrapped, f"array<struct<{fields_ddl}>>", _STRICT_JSON)
    parsed = with_columns_evaluated_once(df, _json_values=elements)
    is_fully_parsed = F.get("_json_values", 1).getField(_END_SENTINEL).isNotNull()
    values = F.when(is_fully_parsed, F.get("_json_values", 0))
    # Keys are only needed to distinguish null from missing fields, and few payloads contain nulls.
    keys = F.when(text.contains("null"), F.json_object_keys(text))
    return parsed.withColumns({"_json_values": values, "_json_keys": keys})


def is_json_object() -> Column:
    return F.col("_json_values").isNotNull()


def json_field(name: str) -> Column:
    """Return a parsed field as a string, or null if it is null or missing."""
    return F.col(f"_json_values.`{name}`")


def has_json_field(name: str) -> Column:
    """Return whether a parsed field is present in the object, even if its value is null."""
    return json_field(name).isNotNull() | F.array_contains(
        "_json_keys", name
    ).eqNullSafe(True)
