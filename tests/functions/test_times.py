from datetime import date

from pyspark.sql import functions as F

from lakeloom.functions.times import (
    hours_between,
    lenient_time,
    plain_time,
    strict_time,
    resolve_nearest_timestamp,
    combine_date_and_time,
)
from tests.support import apply_column_function, at, table, collect_values

NOON = at("2024-06-01 12:00:00")
INVALID_TIMESTAMPS = dict.fromkeys(
    [
        None,
        "",
        "today",
        "2024-06-01",
        "2024-6-1 12:00:00",
        "2024-06-31 12:00:00",
        "2023-02-29 12:00:00",
        "2024-06-01 24:00:00",
        "2024-06-01 12:00:60",
        " 2024-06-01 12:00:00",
        "2024-06-01 12:00:00.1234567",
        "2024-06-01 12:00:00 CET",
    ]
)
LENIENT_ONLY_TIMESTAMPS = {
    "2024-06-01T12:00:00": NOON,
    "2024-06-01T12:00:00Z": NOON,
    "2024-06-01 14:00:00+02:00": NOON,
    "2024-06-01 12:00:00.25 UTC": at("2024-06-01 12:00:00.250"),
}


def test_plain_time_accepts_only_one_format(spark):
    expected = INVALID_TIMESTAMPS | dict.fromkeys(
        [*LENIENT_ONLY_TIMESTAMPS, "2024-06-01 12:00:00 UTC"]
    )
    expected["2024-06-01 12:00:00"] = NOON
    assert apply_column_function(spark, plain_time, expected) == expected


def test_strict_time_accepts_utc_suffix(spark):
    expected = (
        INVALID_TIMESTAMPS
        | dict.fromkeys(LENIENT_ONLY_TIMESTAMPS)
        | {"2024-06-01 12:00:00 UTC": NOON}
    )
    assert apply_column_function(spark, strict_time, expected) == expected


def test_lenient_time_keeps_fractional_seconds_and_converts_to_utc(spark):
    expected = (
        INVALID_TIMESTAMPS | LENIENT_ONLY_TIMESTAMPS | {"2024-06-01 12:00:00": NOON}
    )
    assert apply_column_function(spark, lenient_time, expected) == expected


def test_combine_date_and_time_returns_timestamp_on_given_date(spark):
    expected = {
        "12:00:00": NOON,
        "25:00:00": None,
        "7:01:16": None,
        "12:00": None,
        None: None,
    }
    result = apply_column_function(
        spark,
        lambda time_of_day: combine_date_and_time(time_of_day, date(2024, 6, 1)),
        expected,
    )
    assert result == expected


def test_resolve_nearest_timestamp_picks_date_closest_to_reference(spark):
    expected = {
        "23:59:00": at("2024-05-31 23:59:00"),
        "00:02:00": at("2024-06-01 00:02:00"),
        "12:00:00": NOON,
        "12:01:00": at("2024-05-31 12:01:00"),
        "24:00:00": None,
    }
    reference_ts = F.lit(at("2024-06-01 00:01:00"))
    assert (
        apply_column_function(
            spark,
            lambda time_of_day: resolve_nearest_timestamp(time_of_day, reference_ts),
            expected,
        )
        == expected
    )


def test_hours_between_truncates_fractional_seconds_and_keeps_negative_durations(spark):
    intervals = table(
        spark,
        "start timestamp, end timestamp",
        (at("2024-06-01 10:00:00.900"), at("2024-06-01 11:30:00.100")),
        (NOON, at("2024-06-01 11:00:00")),
        (NOON, None),
    )
    result = intervals.withColumn("hours", hours_between(F.col("start"), F.col("end")))
    assert collect_values(result, "hours") == [None, -1.0, 1.5]
