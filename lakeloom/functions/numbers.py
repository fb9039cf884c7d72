"""Parse numeric strings, and round and format numbers for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's casts, which also accept ' 7 ', '+7', '1e3', '7d' and 'NaN'.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def to_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse digits with an optional minus sign as ``data_type``; null if invalid or on overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def is_number(text: Column) -> Column:
    """Check whether ``text`` is an integer or decimal string. Return false for null."""
    return text.isNotNull() & text.rlike(NUMBER_PATTERN)


def to_number(text: Column, data_type: str = "double") -> Column:
    """Parse an integer or decimal string as ``data_type``; return null if invalid."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))


def round_half_away(value: Column, scale: int) -> Column:
    """Round a floating-point sum or mean to ``scale`` decimal places, with ties away from zero.

    Floating-point error depends on summation order. Rounding at a higher precision first removes
    that error, so ties round the same way regardless of partitioning.
    """
    return F.round(F.round(value, scale + 8), scale)


def format_decimal(value: Column, scale: int) -> Column:
    """Format a number with exactly ``scale`` decimal places and no thousands separator."""
    formatted = value.try_cast(f"decimal(38,{scale})").cast("string")
    return F.coalesce(
        formatted, F.when(value.isNotNull(), F.format_string(f"%.{scale}f", value))
    )
