"""Build trip state from start and end records.

A start record overwrites the whole trip, so a repeated start discards updates from earlier end
records. An end record updates only the fields in its payload, including explicit nulls, and is
dropped if the trip has not started.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.numbers import to_integer, to_number
from lakeloom.functions.times import plain_time
from lakeloom.operators.lifecycle import fold_lifecycle
from lakeloom.operators.payloads import has_json_field, json_field
from lakeloom.taxi.records import (
    FIELD_TYPES,
    START,
    is_start,
    parse,
    start_sequence_no,
    filter_valid_records,
)

DETAIL_COLUMNS = ("trip_id", "status", *FIELD_TYPES)

# In addition to the detail columns, each trip stores the raw pickup date and unrounded amounts for
# reporting, and the sequence numbers of its first start and last record for incremental updates.
TRIP_SCHEMA = ", ".join(
    [
        "trip_id string, status string",
        *(f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()),
        "pickup_date string, fare double, tip double, first_start_no bigint, sequence_no bigint",
    ]
)


def replay(records: DataFrame) -> DataFrame:
    """Return the final state of each trip after applying records in arrival order."""
    return _fold_trip_records(
        _cast_trip_fields(filter_valid_records(parse(records))), F.col("sequence_no")
    )


def rebuild(records: DataFrame) -> DataFrame:
    """Rebuild trips with starts applied first, recovering out-of-order or overwritten ends."""
    return _fold_trip_records(
        _cast_trip_fields(filter_valid_records(parse(records))),
        F.struct(~is_start(), "sequence_no"),
    )


def apply_batch(existing_trips: DataFrame, parsed_records: DataFrame) -> DataFrame:
    """Merge a batch of ``parsed_records`` into ``existing_trips``, adding any new trips.

    Each existing trip is treated as a start record containing all of its fields. It retains its
    sequence number, so reprocessing records that were already applied has no effect.
    """
    batch = _cast_trip_fields(filter_valid_records(parsed_records)).withColumn(
        "first_start_no", start_sequence_no()
    )
    synthetic_starts = existing_trips.withColumn("stream_name", F.lit(START))
    return _fold_trip_records(
        batch.unionByName(synthetic_starts, allowMissingColumns=True),
        F.col("sequence_no"),
        F.min("first_start_no").alias("first_start_no"),
        F.max("sequence_no").alias("sequence_no"),
    )


def open_trips(records: DataFrame) -> DataFrame:
    """Return trips with no end record after their latest start, along with the reason."""
    trips = (
        filter_valid_records(parse(records, details=False))
        .groupBy("trip_id")
        .agg(
            F.max_by("arrived_at", start_sequence_no()).alias("last_start_at"),
            F.count(start_sequence_no()).alias("starts"),
            F.min(start_sequence_no()).alias("first_start"),
            F.max(start_sequence_no()).alias("last_start"),
            F.max(F.when(~is_start(), F.col("sequence_no"))).alias("last_end"),
        )
    )
    last_end = F.col("last_end")
    reason = (
        F.when(last_end.isNull(), "no_end")
        .when(last_end > F.col("first_start"), "end_erased")
        .otherwise("end_too_early")
    )
    incomplete_trips = trips.where(last_end.isNull() | (last_end < F.col("last_start")))
    return incomplete_trips.select(
        "trip_id", "last_start_at", "starts", reason.alias("reason")
    )


def _cast_field(raw_value: Column, data_type: str) -> Column:
    if data_type == "string":
        return raw_value
    if data_type == "timestamp":
        return plain_time(raw_value)
    return (
        to_integer(raw_value, data_type)
        if data_type == "int"
        else to_number(raw_value, data_type)
    )


def _cast_trip_fields(records: DataFrame) -> DataFrame:
    detail_columns = {
        name: _cast_field(json_field(name), data_type)
        for name, data_type in FIELD_TYPES.items()
    }
    derived_columns = {
        "status": F.when(is_start(), "STARTED").otherwise("COMPLETED"),
        "pickup_date": F.left(json_field("pickup_datetime"), F.lit(10)),
        "fare": to_number(json_field("fare_amount")),
        "tip": to_number(json_field("tip_amount")),
    }
    return records.withColumns(detail_columns | derived_columns)


def _fold_trip_records(
    typed_records: DataFrame, order: Column, *extra_aggs: Column
) -> DataFrame:
    field_present = {name: has_json_field(name) for name in FIELD_TYPES}
    derived_present = {
        "status": F.lit(True),
        "pickup_date": field_present["pickup_datetime"],
        "fare": field_present["fare_amount"],
        "tip": field_present["tip_amount"],
    }
    return fold_lifecycle(
        typed_records,
        "trip_id",
        order,
        is_start(),
        field_present | derived_present,
        extra_aggs,
    )
