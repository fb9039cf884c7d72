"""Clickstream queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.plans.lineage import create_scratch_dir
from lakeloom.sources.datasets import read_parquet
from lakeloom.web import events, jobs, reports
from lakeloom.web.events import RECORDS


def enriched_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all web events enriched with device class and traffic category."""
    return events.extract_enriched_events(RECORDS.read(spark, data_dir))


def web_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming delivery job over all records and return the events table."""
    scratch_dir = create_scratch_dir(spark, "web_delivery")
    sink = jobs.run_delivery_job(
        spark,
        RECORDS.path(data_dir),
        f"{scratch_dir}/events",
        f"{scratch_dir}/errors",
        f"{scratch_dir}/checkpoint",
    )
    return sink.events.read()


def web_record_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job and return each record's enriched CSV line, or raw data on failure."""
    scratch_dir = create_scratch_dir(spark, "web_transform")
    jobs.run_transform_job(
        spark,
        RECORDS.path(data_dir),
        f"{scratch_dir}/answers",
        f"{scratch_dir}/checkpoint",
    )
    return read_parquet(spark, f"{scratch_dir}/answers", jobs.TRANSFORM_RESULT_SCHEMA)


def web_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dead-letter job and return all invalid records with their failure reason."""
    scratch_dir = create_scratch_dir(spark, "web_dead_letters")
    jobs.run_dead_letter_job(
        spark,
        RECORDS.path(data_dir),
        f"{scratch_dir}/errors",
        f"{scratch_dir}/checkpoint",
    )
    return read_parquet(spark, f"{scratch_dir}/errors", events.DEAD_LETTER_SCHEMA)


def recent_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten events with the highest IDs, breaking ties by record ID."""
    return reports.get_recent_clicks(
        events.extract_enriched_events(RECORDS.read(spark, data_dir), "record_id")
    )


def traffic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and mobile events per traffic category, ranked by descending total."""
    return reports.traffic_breakdown(enriched_clicks(spark, data_dir))


def device_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events from mobile and non-mobile devices."""
    return reports.device_segments(enriched_clicks(spark, data_dir))


def traffic_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per traffic category."""
    return reports.traffic_attribution(enriched_clicks(spark, data_dir))


def page_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per page and event type."""
    return reports.page_event_counts(enriched_clicks(spark, data_dir))


def web_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events that violate the warehouse table's type and length constraints."""
    decoded = events.decode(RECORDS.read(spark, data_dir))
    return reports.constraint_report(events.extract_text_events(decoded))
