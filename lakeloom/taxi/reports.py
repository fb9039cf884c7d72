"""Daily reports on trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.aggregates import most_frequent

FARES_SCHEMA = (
    "pickup_date string, total_fare double, count_trips bigint, max_fare double, min_fare double, "
    "average_fare double"
)


def daily_fares(trips: DataFrame) -> DataFrame:
    """Aggregate fares by raw pickup date, including invalid dates. A missing fare counts as 0."""
    fare = F.zeroifnull("fare")
    return trips.groupBy("pickup_date").agg(
        F.sum(fare).alias("total_fare"),
        F.count("*").alias("count_trips"),
        F.max(fare).alias("max_fare"),
        F.min(fare).alias("min_fare"),
        F.avg(fare).alias("average_fare"),
    )


def completed_trip_summary(trips: DataFrame) -> DataFrame:
    """Summarize daily volume, revenue, tips, distance and passengers of completed trips."""
    completed = _filter_with_pickup_time(trips).where(F.col("status") == "COMPLETED")
    return completed.groupBy(_pickup_day()).agg(
        F.count("*").alias("total_completed_trips"),
        F.sum("fare").alias("total_revenue"),
        F.sum("tip").alias("total_tips"),
        F.avg("fare").alias("average_fare"),
        F.sum("trip_distance").alias("total_distance"),
        F.avg("trip_distance").alias("average_distance"),
        F.sum("passenger_count").alias("total_passengers"),
    )


def peak_pickup_hour(trips: DataFrame) -> DataFrame:
    """Return the hour with the most pickups for each day; ties go to the earliest hour."""
    hour = F.hour("pickup_datetime").alias("hour")
    hourly_counts = (
        _filter_with_pickup_time(trips)
        .groupBy(_pickup_day(), hour)
        .agg(F.count("*").alias("trips"))
    )
    return hourly_counts.groupBy("pickup_date").agg(
        most_frequent(F.col("hour"), F.col("trips")).alias("peak_hour"),
        F.max("trips").alias("peak_trips"),
        F.sum("trips").alias("day_trips"),
    )


def _filter_with_pickup_time(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("pickup_datetime").isNotNull())


def _pickup_day() -> Column:
    return F.to_date("pickup_datetime").alias("pickup_date")
