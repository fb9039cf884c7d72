"""Parse timestamps and compute durations. Malformed input yields null instead of failing a job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_FRACTION_PATTERN = r"(?:\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = r"(?: UTC|Z|[+-][0-9]{2}:[0-9]{2})?"


def _parse_if_matches(text: Column, pattern: str) -> Column:
    """Cast to timestamp if the format matches ``pattern``. The cast rejects dates like 31 June."""
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp"))


def plain_time(text: Column) -> Column:
    """Parse a timestamp in exactly the format ``yyyy-MM-dd HH:mm:ss``."""
    return _parse_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}")


def strict_time(text: Column) -> Column:
    """Remove `` UTC`` and parse as ``yyyy-MM-dd HH:mm:ss``.

    Fractional seconds, a ``T`` separator or an offset yield null.
    """
    return plain_time(F.replace(text, F.lit(" UTC"), F.lit("")))


def lenient_time(text: Column) -> Column:
    """Parse like ``plain_time``, but allow a ``T`` separator, fractional seconds and time zone."""
    return _parse_if_matches(
        text,
        f"{_DATE_PATTERN}[ T]{_TIME_PATTERN}{_FRACTION_PATTERN}{_TIMEZONE_PATTERN}",
    )


def combine_date_and_time(time_of_day: Column, day: date) -> Column:
    """Combine ``day`` and an ``HH:mm:ss`` string into a timestamp."""
    return plain_time(F.concat(F.lit(f"{day} "), time_of_day))


def resolve_nearest_timestamp(time_of_day: Column, reference_time: Column) -> Column:
    """Resolve ``HH:mm:ss`` to the timestamp nearest ``reference_time``; ties use the earlier."""
    seconds = F.unix_seconds(combine_date_and_time(time_of_day, date(1970, 1, 1)))
    seconds_per_day = 24 * 3600
    lower_bound = F.unix_seconds(reference_time) - seconds_per_day // 2
    return F.timestamp_seconds(
        lower_bound + F.pmod(seconds - lower_bound, F.lit(seconds_per_day))
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the signed hours from ``start`` to ``end``, truncating both to whole seconds."""
    return (F.unix_seconds(end) - F.unix_seconds(start)) / 3600
