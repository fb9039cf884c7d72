"""Parse raw records into typed readings with an event time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.numbers import to_number
from lakeloom.functions.times import resolve_nearest_timestamp, combine_date_and_time
from lakeloom.operators.payloads import is_json_object, json_field, with_json_fields
from lakeloom.operators.projections import with_columns_evaluated_once
from lakeloom.sources.datasets import Dataset

RECORDS = Dataset(
    "coverage_records",
    "sequence_no bigint, arrived_at timestamp, payload string",
    spread_by="sequence_no",
)

# Payload field names, spelled as the phones send them, mapped to their target types.
FIELD_TYPES = {
    "hour": "string",
    "lat": "double",
    "long": "double",
    "signal": "string",
    "network": "string",
    "operator": "string",
    "status": "string",
    "description": "string",
    "speed": "double",
    "satellites": "string",
    "precission": "double",
    "provider": "string",
    "activity": "string",
    "postal_code": "string",
}
READING_SCHEMA = ", ".join(
    [
        "sequence_no bigint, is_object boolean, event_time timestamp, partition_hour string",
        *(f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()),
    ]
)


def parse_readings(
    records_df: DataFrame,
    event_date: date | None,
    fields: Sequence[str] = tuple(FIELD_TYPES),
) -> DataFrame:
    """Replace ``payload`` with ``is_object``, ``event_time``, ``partition_hour`` and ``fields``.

    Phones send only the time of day, so ``event_date`` supplies the date. If it is None, the date
    that puts the reading closest to its arrival time is used, which also works across midnight.
    Numbers arrive as quoted strings, and a malformed value does not affect other fields.
    """
    fields_to_parse = dict.fromkeys(["hour", *fields])
    parsed_df = with_json_fields(records_df, F.col("payload"), fields_to_parse)
    time_of_day = json_field("hour")
    event_time = (
        combine_date_and_time(time_of_day, event_date)
        if event_date
        else resolve_nearest_timestamp(time_of_day, F.col("arrived_at"))
    )
    timestamped_df = with_columns_evaluated_once(parsed_df, event_time=event_time)
    return timestamped_df.select(
        *(name for name in records_df.columns if name != "payload"),
        is_json_object().alias("is_object"),
        "event_time",
        format_partition_hour("event_time"),
        *(_parse_field(name).alias(name) for name in fields),
    )


def format_partition_hour(timestamp_col: str) -> Column:
    """Format a timestamp column as the two-digit hour used to partition outputs."""
    return F.date_format(timestamp_col, "HH").alias("partition_hour")


def normalize_group_key(field: str) -> Column:
    """Convert empty strings to null so that empty, null and missing values group as unknown."""
    return F.nullif(F.col(field), F.lit("")).alias(field)


def _parse_field(field: str) -> Column:
    raw_value = json_field(field)
    return to_number(raw_value) if FIELD_TYPES[field] == "double" else raw_value
