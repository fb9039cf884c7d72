"""Rental metrics. Refunds and negative durations are included; nulls are ignored.

Rentals are pre-aggregated before lookup joins, so a high-volume user or location contributes only
a few rows and does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.times import hours_between
from lakeloom.operators.aggregates import MeasureSummary
from lakeloom.operators.joins import count_by_key, lookup_join
from lakeloom.operators.sequences import sum_covered_seconds

_AMOUNT = MeasureSummary("amount")
_HOURS = MeasureSummary("hours")


def transaction_metrics(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate the count, revenue and duration of known users' rentals by UTC start date."""
    day_window = F.window("rental_start_time", "1 day").alias("day")
    daily_user_stats = _filter_known_users(
        _summarize(rentals, day_window, "user_id"), users
    )
    return daily_user_stats.groupBy(
        F.col("day.start").alias("rental_date_start"),
        F.col("day.end").alias("rental_date_end"),
    ).agg(
        F.sum("rentals").alias("total_transactions"),
        _AMOUNT.total().alias("total_revenue"),
        _AMOUNT.mean().alias("average_transaction_value"),
        _HOURS.greatest().alias("max_rental_duration"),
        _HOURS.least().alias("min_rental_duration"),
        _HOURS.mean().alias("avg_rental_duration"),
    )


def user_metrics(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate lifetime rental count, spending and rental hours for each known user."""
    user_stats = rentals.groupBy("user_id").agg(
        F.count("*").alias("total_user_transactions"),
        F.sum("total_amount").alias("user_total_revenue"),
        F.avg("total_amount").alias("average_user_spending"),
        F.sum(_rented_hours()).alias("total_user_rental_hours"),
        F.max("total_amount").alias("max_user_spending"),
        F.min("total_amount").alias("min_user_spending"),
    )
    return _filter_known_users(user_stats, users)


def location_performance_metrics(
    rentals: DataFrame, locations: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Aggregate revenue, rental count and distinct vehicles by pickup location.

    As in an inner join, a rental counts once per combination of matching location and vehicle rows,
    and is excluded if either has no match.
    """
    fleet_stats = _summarize_fleet_rentals(
        rentals, locations, vehicles.select("vehicle_id")
    )
    weight = F.col("weight")
    return fleet_stats.groupBy("location_id").agg(
        _AMOUNT.total(weight).alias("location_total_revenue"),
        F.sum(F.col("rentals") * weight).alias("location_total_transactions"),
        _AMOUNT.mean(weight).alias("average_transaction_amount_at_location"),
        _AMOUNT.greatest().alias("max_transaction_amount"),
        _AMOUNT.least().alias("min_transaction_amount"),
        F.count("*").alias("unique_vehicles_used_at_location"),
    )


def vehicle_performance_metrics(
    rentals: DataFrame, locations: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Aggregate revenue, rental count and average duration by vehicle type.

    Rentals are counted as in :func:`location_performance_metrics`.
    """
    fleet_stats = _summarize_fleet_rentals(
        rentals, locations, vehicles.select("vehicle_id", "vehicle_type")
    )
    weight = F.col("weight")
    return fleet_stats.groupBy("vehicle_type").agg(
        _AMOUNT.total(weight).alias("type_total_revenue"),
        F.sum(F.col("rentals") * weight).alias("type_total_transactions"),
        _AMOUNT.mean(weight).alias("average_transaction_amount_by_type"),
        _AMOUNT.greatest().alias("max_transaction_amount_by_type"),
        _AMOUNT.least().alias("min_transaction_amount_by_type"),
        _HOURS.mean(weight).alias("avg_rental_duration_by_type"),
    )


def join_losses(
    rentals: DataFrame, users: DataFrame, locations: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Aggregate rentals and revenue by the match state of the user, vehicle and location keys.

    Each join key is ``known`` (matched), ``unknown`` (unmatched) or ``missing`` (null). Unless all
    three are known, a rental is excluded from at least one of the other metrics.
    """
    df = rentals.select(
        "user_id",
        "vehicle_id",
        F.col("pickup_location").alias("location_id"),
        F.lit(1).alias("rentals"),
        F.col("total_amount").alias("revenue"),
    )
    agg_exprs = F.sum("rentals").alias("rentals"), F.sum("revenue").alias("revenue")
    # Each lookup replaces an ID with one of three states, so each iteration reduces the row count.
    for entity, lookup_df in (
        ("user", users),
        ("location", locations),
        ("vehicle", vehicles),
    ):
        join_key = f"{entity}_id"
        known_keys = (
            lookup_df.select(join_key).distinct().withColumn("state", F.lit("known"))
        )
        match_state = F.coalesce(
            "state", F.when(F.col(join_key).isNull(), "missing").otherwise("unknown")
        )
        group_cols = [
            column
            for column in df.columns
            if column not in (join_key, "rentals", "revenue")
        ]
        joined_df = lookup_join(df, known_keys, [join_key], "left")
        df = joined_df.groupBy(*group_cols, match_state.alias(f"{entity}_state")).agg(
            *agg_exprs
        )
    return df.select(
        "user_state", "vehicle_state", "location_state", "rentals", "revenue"
    )


def fleet_utilization(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute the fraction of the reporting period each vehicle was rented; overlaps count once.

    The period runs from the earliest start to the latest end of rentals with a positive duration.
    """
    valid_rentals = rentals.select(
        "transaction_id",
        "vehicle_id",
        F.unix_seconds("rental_start_time").alias("start"),
        F.unix_seconds("rental_end_time").alias("end"),
    ).where(F.col("end") > F.col("start"))
    period_seconds = valid_rentals.agg(F.max("end") - F.min("start")).scalar()
    rental_counts = valid_rentals.groupBy("vehicle_id").agg(
        F.count_distinct("transaction_id").alias("rentals")
    )
    rented_seconds = sum_covered_seconds(
        valid_rentals, ["vehicle_id"], "start", "end", "seconds"
    )
    return (
        vehicles.select("vehicle_id")
        .distinct()
        .join(rental_counts, "vehicle_id", "left")
        .join(rented_seconds, "vehicle_id", "left")
        .select(
            "vehicle_id",
            F.zeroifnull("rentals").alias("rentals"),
            F.zeroifnull(F.col("seconds") / 3600).alias("rented_hours"),
            F.zeroifnull(F.col("seconds") / period_seconds).alias("utilization"),
        )
    )


def _rented_hours() -> Column:
    return hours_between(F.col("rental_start_time"), F.col("rental_end_time"))


def _summarize(rentals: DataFrame, *keys: Column | str) -> DataFrame:
    return rentals.groupBy(*keys).agg(
        F.count("*").alias("rentals"),
        *_AMOUNT.of("total_amount"),
        *_HOURS.of(_rented_hours()),
    )


def _filter_known_users(df: DataFrame, users: DataFrame) -> DataFrame:
    return lookup_join(df, users.select("user_id"), ["user_id"], "left_semi")


def _summarize_fleet_rentals(
    rentals: DataFrame, locations: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Aggregate by location and distinct ``vehicles`` row, with the join fan-out as ``weight``."""
    rental_stats = _summarize(
        rentals, F.col("pickup_location").alias("location_id"), "vehicle_id"
    )
    location_counts = count_by_key(locations, ["location_id"], "location_listings")
    vehicle_counts = count_by_key(vehicles, vehicles.columns, "vehicle_listings")
    joined_df = lookup_join(rental_stats, location_counts, ["location_id"])
    joined_df = lookup_join(joined_df, vehicle_counts, ["vehicle_id"])
    return joined_df.withColumn(
        "weight", F.col("location_listings") * F.col("vehicle_listings")
    )
