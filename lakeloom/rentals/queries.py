"""Rental queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.accounts import USERS
from lakeloom.rentals import metrics, reports
from lakeloom.rentals.publishing import to_rental_records
from lakeloom.rentals.schemas import ASSETS, RENTALS, select_locations, select_vehicles


def transaction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rental counts, revenue and durations."""
    return metrics.transaction_metrics(
        RENTALS.read(spark, data_dir), USERS.read(spark, data_dir)
    )


def user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime rental count, spending and rental hours per user."""
    return metrics.user_metrics(
        RENTALS.read(spark, data_dir), USERS.read(spark, data_dir)
    )


def location_performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, rental count and distinct vehicles per pickup location."""
    rentals = RENTALS.read(spark, data_dir)
    return metrics.location_performance_metrics(
        rentals, *_read_locations_and_vehicles(spark, data_dir)
    )


def vehicle_performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, rental count and average duration per vehicle type."""
    rentals = RENTALS.read(spark, data_dir)
    return metrics.vehicle_performance_metrics(
        rentals, *_read_locations_and_vehicles(spark, data_dir)
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rental count and revenue for the latest 30 days with rentals."""
    return reports.revenue_trend(transaction_metrics(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users by total spending."""
    return reports.top_spenders(user_metrics(spark, data_dir))


def vehicle_types_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vehicle types by revenue."""
    return reports.vehicle_types_by_revenue(
        vehicle_performance_metrics(spark, data_dir)
    )


def locations_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pickup locations by rental count."""
    return reports.locations_by_volume(location_performance_metrics(spark, data_dir))


def rental_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down rentals and revenue to show what reports exclude for null or unmatched keys."""
    rentals = RENTALS.read(spark, data_dir)
    users = USERS.read(spark, data_dir)
    return metrics.join_losses(
        rentals, users, *_read_locations_and_vehicles(spark, data_dir)
    )


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of the reporting period during which each vehicle was rented."""
    vehicles = select_vehicles(ASSETS.read(spark, data_dir))
    return metrics.fleet_utilization(RENTALS.read(spark, data_dir), vehicles)


def rentals_to_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each rental as a keyed JSON record, ready to publish to a stream."""
    return to_rental_records(RENTALS.read(spark, data_dir))


def _read_locations_and_vehicles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    assets = ASSETS.read(spark, data_dir)
    return select_locations(assets), select_vehicles(assets)
