"""Coverage queries over the records in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeloom.coverage import jobs, measures
from lakeloom.coverage.measures import (
    GPS_PRECISION,
    SIGNAL_STRENGTH,
    STATUS_COUNT,
    WindowedAggregation,
)
from lakeloom.coverage.readings import READING_SCHEMA, RECORDS
from lakeloom.plans.lineage import create_scratch_dir
from lakeloom.sources.datasets import read_parquet

# Default event date for these queries, since readings only include a time of day.
RECORDING_DATE = date(2024, 6, 1)


def signal_strength_by_operator(
    spark: SparkSession, data_dir: str, event_date: date = RECORDING_DATE
) -> DataFrame:
    """Average streamed signal strength per operator, postal code and two-minute window."""
    return _run_streaming_aggregation(spark, data_dir, event_date, SIGNAL_STRENGTH)


def gps_precision_by_provider(
    spark: SparkSession, data_dir: str, event_date: date = RECORDING_DATE
) -> DataFrame:
    """Average streamed GPS precision and satellite count per provider and two-minute window."""
    return _run_streaming_aggregation(spark, data_dir, event_date, GPS_PRECISION)


def status_count(
    spark: SparkSession, data_dir: str, event_date: date = RECORDING_DATE
) -> DataFrame:
    """Count streamed readings per connection status, postal code and two-minute window."""
    return _run_streaming_aggregation(spark, data_dir, event_date, STATUS_COUNT)


def latest_signal_strength(
    spark: SparkSession, data_dir: str, event_date: date = RECORDING_DATE
) -> DataFrame:
    """Return the ten latest signal strength rows for the dashboard."""
    return _latest(spark, data_dir, event_date, SIGNAL_STRENGTH)


def latest_gps_precision(
    spark: SparkSession, data_dir: str, event_date: date = RECORDING_DATE
) -> DataFrame:
    """Return the ten latest GPS precision rows for the dashboard."""
    return _latest(spark, data_dir, event_date, GPS_PRECISION)


def latest_status_count(
    spark: SparkSession, data_dir: str, event_date: date = RECORDING_DATE
) -> DataFrame:
    """Return the ten latest connection status count rows for the dashboard."""
    return _latest(spark, data_dir, event_date, STATUS_COUNT)


def coverage_parse_records(
    spark: SparkSession, data_dir: str, event_date: date = RECORDING_DATE
) -> DataFrame:
    """Parse every streamed record into typed columns with an event time."""
    scratch_dir = create_scratch_dir(spark, "coverage_readings")
    table_path = f"{scratch_dir}/readings"
    jobs.run_parse_job(
        spark,
        RECORDS.path(data_dir),
        table_path,
        f"{scratch_dir}/checkpoint",
        event_date,
    )
    return read_parquet(spark, table_path, READING_SCHEMA)


def coverage_late_records(
    spark: SparkSession, data_dir: str, event_date: date = RECORDING_DATE
) -> DataFrame:
    """Return the readings that would be dropped if the watermark advanced after every record."""
    return measures.find_late_records(RECORDS.read(spark, data_dir), event_date)


def _run_streaming_aggregation(
    spark: SparkSession, data_dir: str, event_date: date, which: WindowedAggregation
) -> DataFrame:
    scratch_dir = create_scratch_dir(spark, which.name)
    output = f"{scratch_dir}/output"
    checkpoint = f"{scratch_dir}/checkpoint"
    source = RECORDS.path(data_dir)
    jobs.run_monitor_job(spark, source, output, checkpoint, event_date, outputs=[which])
    return spark.table(which.name)


def _latest(
    spark: SparkSession, data_dir: str, event_date: date, which: WindowedAggregation
) -> DataFrame:
    return which.latest(which.compute(RECORDS.read(spark, data_dir), event_date))
