"""Decode raw records into enriched events. All transforms support batch and streaming input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.encodings import to_quoted_csv_line, to_base64
from lakeloom.functions.labels import classify, first_matching_label
from lakeloom.functions.numbers import to_integer
from lakeloom.operators.payloads import (
    has_json_field,
    is_json_object,
    json_field,
    with_base64_bytes,
    with_json_fields,
)
from lakeloom.sources.datasets import Dataset

# ``data`` is a base64-encoded UTF-8 JSON object.
RECORDS = Dataset(
    "web_records",
    "record_id string, arrived_at timestamp, data string",
    spread_by="record_id",
)

# Browser name substrings that identify a mobile device.
MOBILE_MARKERS = ("Mobile", "iPhone", "Android", "iPad")
# Traffic source substrings for each category. The first match takes precedence.
TRAFFIC_CATEGORIES = {
    "Search Engine": ("Google", "Bing"),
    "Social Media": ("Facebook", "YouTube"),
    "Email": ("Email",),
}
DEFAULT_CATEGORY = "Direct"

# The columns of the events table, in order.
EVENT_COLUMNS = (
    "id",
    "user_id",
    "session_id",
    "ip_address",
    "city",
    "state",
    "browser",
    "is_mobile",
    "traffic_source",
    "traffic_source_category",
    "uri",
    "event_type",
)
DERIVED_COLUMNS = ("is_mobile", "traffic_source_category")
INTEGER_COLUMNS = ("id", "user_id")
EVENT_SCHEMA = ", ".join(
    f"{name} {'bigint' if name in INTEGER_COLUMNS else 'string'}"
    for name in EVENT_COLUMNS
)
EVENT_TEXT_SCHEMA = ", ".join(f"{name} string" for name in EVENT_COLUMNS)
DEAD_LETTER_SCHEMA = (
    "record_id string, arrived_at timestamp, reason string, data string"
)


def decode(records: DataFrame) -> DataFrame:
    """Parse each record and set ``reason`` to its first validation failure, or null if valid."""
    records_with_bytes = with_base64_bytes(records, "_bytes", F.col("data"))
    payload = F.col("_bytes").cast("string")
    source_fields = [name for name in EVENT_COLUMNS if name not in DERIVED_COLUMNS]
    # An explicit null cannot be classified, whereas a missing field defaults to an empty string.
    has_null_field = _is_json_null("browser") | _is_json_null("traffic_source")
    failure_conditions = {
        "bad_base64": payload.isNull(),
        "bad_utf8": ~F.is_valid_utf8(payload),
        "not_an_object": ~is_json_object(),
        "null_field": has_null_field,
    }
    parsed = with_json_fields(records_with_bytes, payload, source_fields)
    return parsed.withColumn("reason", first_matching_label(failure_conditions)).drop(
        "_bytes"
    )


def extract_text_events(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns``, then the enriched event fields as strings, from valid records."""
    return decoded.where(F.col("reason").isNull()).select(
        *extra_columns, *_enriched_fields()
    )


def cast_events(text_events: DataFrame) -> DataFrame:
    """Cast events to :data:`EVENT_SCHEMA`. Non-integer IDs become null."""
    return text_events.withColumns(
        {name: to_integer(F.col(name)) for name in INTEGER_COLUMNS}
    )


def extract_enriched_events(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return a typed, enriched event per valid record. Redelivered events are not deduplicated."""
    return cast_events(extract_text_events(decode(records), *extra_columns))


def get_dead_letters(decoded: DataFrame) -> DataFrame:
    """Return invalid records with their failure reason, preserving the raw data for replay."""
    failed = decoded.where(F.col("reason").isNotNull())
    return failed.select("record_id", "arrived_at", "reason", "data")


def transform_records(records: DataFrame) -> DataFrame:
    """Convert valid records to base64 CSV lines (``Ok``) and mark the rest as failed, unchanged."""
    is_valid = F.col("reason").isNull()
    encoded_line = to_base64(to_quoted_csv_line(_enriched_fields()))
    return decode(records).select(
        "record_id",
        F.when(is_valid, "Ok").otherwise("ProcessingFailed").alias("result"),
        F.when(is_valid, encoded_line).otherwise(F.col("data")).alias("data"),
    )


def _is_json_null(name: str) -> Column:
    return json_field(name).isNull() & has_json_field(name)


def _json_field_or_empty(name: str) -> Column:
    return F.coalesce(json_field(name), F.lit(""))


def _enriched_fields() -> list[Column]:
    derived_columns = {
        "is_mobile": classify(
            _json_field_or_empty("browser"), {"Yes": MOBILE_MARKERS}, "No"
        ),
        "traffic_source_category": classify(
            _json_field_or_empty("traffic_source"), TRAFFIC_CATEGORIES, DEFAULT_CATEGORY
        ),
    }
    return [
        derived_columns.get(name, _json_field_or_empty(name)).alias(name)
        for name in EVENT_COLUMNS
    ]
