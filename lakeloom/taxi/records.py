"""Parse and validate trip start and end records, and classify the outcome of each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.labels import first_matching_label
from lakeloom.functions.numbers import is_number, to_integer
from lakeloom.operators.joins import lookup_join, materialize_lookup
from lakeloom.operators.payloads import (
    has_json_field,
    is_json_object,
    json_field,
    with_base64_bytes,
    with_json_fields,
)
from lakeloom.sources.datasets import Dataset

# ``sequence_no`` is the arrival order across both streams.
RECORDS = Dataset(
    "trip_records",
    "sequence_no bigint, stream_name string, arrived_at timestamp, payload string",
    spread_by="sequence_no",
)
START, END = "trip_start", "trip_end"

# Trip fields and their types: start event fields first, then end event fields.
FIELD_TYPES = {
    "pickup_location_id": "int",
    "dropoff_location_id": "int",
    "vendor_id": "int",
    "pickup_datetime": "timestamp",
    "estimated_dropoff_datetime": "timestamp",
    "estimated_fare_amount": "decimal(18,2)",
    "dropoff_datetime": "timestamp",
    "rate_code": "string",
    "passenger_count": "double",
    "trip_distance": "double",
    "fare_amount": "decimal(18,2)",
    "tip_amount": "decimal(18,2)",
    "total_amount": "decimal(18,2)",
    "payment_type": "string",
    "trip_type": "string",
}
# Optional in an end event, but must be numeric when present.
END_AMOUNTS = ("fare_amount", "tip_amount", "total_amount")
OUTCOMES = ("applied", "skipped", "failed")

QUARANTINE_SCHEMA = (
    "sequence_no bigint, stream_name string, reason string, payload string"
)
COUNTS_SCHEMA = (
    "stream_name string, arrival_hour timestamp, records bigint, applied bigint, skipped bigint, "
    "failed bigint"
)


def is_start() -> Column:
    return F.col("stream_name") == START


def decode_envelopes(lines: DataFrame, stream_name: str) -> DataFrame:
    """Decode records from JSON lines containing a ``sequence_no`` and a base64 payload in ``data``.

    If either field is missing or invalid, the record is flagged as ``undecodable`` and the raw line
    is kept as its payload.
    """
    non_blank_lines = lines.where(F.trim("payload") != "")
    envelopes = with_json_fields(
        non_blank_lines, F.col("payload"), ["sequence_no", "data"]
    )
    decoded = with_base64_bytes(envelopes, "bytes", json_field("data"))
    sequence_no = to_integer(json_field("sequence_no"))
    payload = F.try_validate_utf8("bytes")
    undecodable = sequence_no.isNull() | payload.isNull()
    return decoded.select(
        sequence_no.alias("sequence_no"),
        F.lit(stream_name).alias("stream_name"),
        "arrived_at",
        F.when(undecodable, F.col("payload")).otherwise(payload).alias("payload"),
        undecodable.alias("undecodable"),
    )


def parse(records: DataFrame, details: bool = True) -> DataFrame:
    """Parse records, adding ``trip_id`` and ``fault`` (the first validation error, null if valid).

    If ``details`` is false, only the fields needed for validation are extracted, which is cheaper.
    """
    fields = FIELD_TYPES if details else ("estimated_fare_amount", *END_AMOUNTS)
    undecodable = (
        F.col("undecodable") if "undecodable" in records.columns else F.lit(False)
    )
    trip_id = F.when(~undecodable, F.nullif(json_field("trip_id"), F.lit("")))
    error_conditions = {
        "undecodable": undecodable,
        "not_an_object": ~is_json_object(),
        "trip_id": trip_id.isNull(),
        "estimated_fare_amount": is_start()
        & ~is_number(json_field("estimated_fare_amount")),
    }
    for field in END_AMOUNTS:
        error_conditions[field] = (
            ~is_start() & ~is_number(json_field(field)) & has_json_field(field)
        )
    trip_events = records.where(F.col("stream_name").isin(START, END))
    parsed = with_json_fields(trip_events, F.col("payload"), ["trip_id", *fields])
    return parsed.withColumns(
        {"trip_id": trip_id, "fault": first_matching_label(error_conditions)}
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("fault").isNull())


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return invalid records with their original payload and the validation error as ``reason``."""
    rejected = parsed.where(F.col("fault").isNotNull())
    return rejected.select(
        "sequence_no", "stream_name", F.col("fault").alias("reason"), "payload"
    )


def start_sequence_no() -> Column:
    """Return a parsed record's sequence number if it is a valid start event, otherwise null."""
    return F.when(is_start() & F.col("fault").isNull(), F.col("sequence_no"))


def get_first_starts(parsed: DataFrame) -> DataFrame:
    """Return the sequence number of each trip's first valid start event as ``first_start_no``."""
    start_events = filter_valid_records(parsed).where(is_start())
    return start_events.groupBy("trip_id").agg(
        F.min("sequence_no").alias("first_start_no")
    )


def find_early_ends(
    parsed: DataFrame, prior_starts: DataFrame | None = None
) -> DataFrame:
    """Find trips whose ``first_end_no`` precedes their ``first_start_no``, or that never started.

    ``prior_starts`` contains the first starts seen before these records. Few trips end early, so
    records can usually be joined to the result without a shuffle, regardless of ``trip_id`` skew.
    """
    sequence_nos = parsed.where(F.col("trip_id").isNotNull()).select(
        "trip_id",
        start_sequence_no().alias("first_start_no"),
        F.when(~is_start(), F.col("sequence_no")).alias("first_end_no"),
    )
    if prior_starts is not None:
        prior_start_nos = prior_starts.select("trip_id", "first_start_no")
        sequence_nos = sequence_nos.unionByName(
            prior_start_nos, allowMissingColumns=True
        )
    first_events = sequence_nos.groupBy("trip_id").agg(
        F.min("first_start_no").alias("first_start_no"),
        F.min("first_end_no").alias("first_end_no"),
    )
    return materialize_lookup(
        first_events.where(_precedes_start(F.col("first_end_no")))
    )


def with_outcomes(parsed: DataFrame, early_ends: DataFrame) -> DataFrame:
    """Add each record's ``outcome``, using the result of :func:`find_early_ends`.

    An end event with no preceding start is skipped, even if its amounts are invalid. Any other
    record is marked as applied if it is valid and as failed otherwise.
    """
    outcome_conditions = {
        "skipped": ~is_start() & _precedes_start(F.col("sequence_no")),
        "failed": F.col("fault").isNotNull(),
        "applied": F.lit(True),
    }
    joined = lookup_join(parsed, early_ends, ["trip_id"], "left")
    return joined.withColumn("outcome", first_matching_label(outcome_conditions))


def set_aside(classified: DataFrame) -> DataFrame:
    """Return unapplied records to quarantine. The reason is the validation error or ``no_trip``."""
    unapplied = classified.where(F.col("outcome") != "applied")
    return get_rejected_records(unapplied.fillna({"fault": "no_trip"}))


def hourly_counts(classified: DataFrame) -> DataFrame:
    """Count records and their outcomes per stream and arrival hour.

    ``first_no`` and ``last_no`` give the sequence number range of the records with a ``trip_id``,
    since ordering matters only for those.
    """
    sequence_no = F.when(F.isnotnull("trip_id"), F.col("sequence_no"))
    outcome_counts = (
        F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES
    )
    arrival_hour = F.date_trunc("hour", "arrived_at").alias("arrival_hour")
    return classified.groupBy("stream_name", arrival_hour).agg(
        F.count("*").alias("records"),
        *outcome_counts,
        F.min(sequence_no).alias("first_no"),
        F.max(sequence_no).alias("last_no"),
    )


def find_orphan_ends(records: DataFrame) -> DataFrame:
    """Return skipped end events, indicating whether each trip started later or never started."""
    parsed = parse(records, details=False)
    classified = with_outcomes(
        parsed.where(F.col("stream_name") == END), find_early_ends(parsed)
    )
    reason = F.when(F.col("first_start_no").isNull(), "never_started").otherwise(
        "start_later"
    )
    skipped = classified.where(F.col("outcome") == "skipped")
    return skipped.select(
        "sequence_no", "trip_id", "arrived_at", reason.alias("reason")
    )


def _precedes_start(sequence_no: Column) -> Column:
    """Return whether the trip has an end event and had not yet started at ``sequence_no``."""
    start_no = F.col("first_start_no")
    return F.col("first_end_no").isNotNull() & (
        start_no.isNull() | (sequence_no < start_no)
    )
