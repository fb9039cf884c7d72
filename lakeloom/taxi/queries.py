"""Queries over the taxi records in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.plans.lineage import create_scratch_dir
from lakeloom.sources.datasets import read_parquet
from lakeloom.taxi import jobs, records, reports, trips
from lakeloom.taxi.records import RECORDS


def taxi_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trip job on both streams and return the resulting trip table."""
    return _build_trip_store(spark, data_dir).details()


def taxi_fare_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trip job and return its latest snapshot of daily fares."""
    return _build_trip_store(spark, data_dir).fare_reports.latest()


def trip_stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applied, skipped and failed records per stream and arrival hour."""
    work_dir = create_scratch_dir(spark, "trip_metrics")
    jobs.run_metrics_job(
        spark, RECORDS.path(data_dir), f"{work_dir}/output", f"{work_dir}/checkpoint"
    )
    return jobs.read_stream_metrics(spark, f"{work_dir}/output")


def trip_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quarantine job and return each malformed record with its first validation error."""
    work_dir = create_scratch_dir(spark, "trip_quarantine")
    table_path = f"{work_dir}/quarantine"
    jobs.run_quarantine_job(
        spark, RECORDS.path(data_dir), table_path, f"{work_dir}/checkpoint"
    )
    return read_parquet(spark, table_path, records.QUARANTINE_SCHEMA)


def trip_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the trip table, applying starts first to recover early and overwritten end events."""
    return trips.rebuild(RECORDS.read(spark, data_dir)).select(*trips.DETAIL_COLUMNS)


def daily_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fare report directly from archived records; open trips count as zero fares."""
    return reports.daily_fares(trips.replay(RECORDS.read(spark, data_dir)))


def completed_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily volume, revenue, tips, distance and passengers of completed trips."""
    return reports.completed_trip_summary(trips.replay(RECORDS.read(spark, data_dir)))


def peak_pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest pickup hour of each day."""
    return reports.peak_pickup_hour(trips.replay(RECORDS.read(spark, data_dir)))


def orphan_trip_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end events that were skipped because their trip had not started."""
    return records.find_orphan_ends(RECORDS.read(spark, data_dir))


def open_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that are still open, with the reason for each."""
    return trips.open_trips(RECORDS.read(spark, data_dir))


def _build_trip_store(spark: SparkSession, data_dir: str) -> jobs.TripStore:
    work_dir = create_scratch_dir(spark, "taxi_trips")
    return jobs.run_trip_job(
        spark, RECORDS.path(data_dir), f"{work_dir}/output", f"{work_dir}/checkpoint"
    )
