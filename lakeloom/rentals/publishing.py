"""Serialization of rentals for publishing to a record stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.numbers import format_decimal
from lakeloom.functions.times import TIMESTAMP_FORMAT
from lakeloom.streaming.records import to_records


def to_rental_records(rentals: DataFrame) -> DataFrame:
    """Serialize each rental as a record keyed by transaction ID.

    Timestamps are formatted to whole seconds and amounts to two decimal places.
    """
    formatted_cols = {
        "rental_start_time": F.date_format("rental_start_time", TIMESTAMP_FORMAT),
        "rental_end_time": F.date_format("rental_end_time", TIMESTAMP_FORMAT),
        "total_amount": format_decimal(F.col("total_amount"), 2),
    }
    return to_records(rentals, "transaction_id", formatted_cols)
