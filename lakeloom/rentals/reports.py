"""Ranked reports built from the metric tables. ``row_no`` is the 1-based row number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.numbers import round_half_away
from lakeloom.operators.projections import union_by_name
from lakeloom.operators.ranking import top_k
from lakeloom.operators.sequences import with_row_number

METRIC_TABLES = (
    "transaction_metrics",
    "user_metrics",
    "location_performance_metrics",
    "vehicle_performance_metrics",
)


def revenue_trend(transaction_metrics: DataFrame, num_days: int = 30) -> DataFrame:
    """Return rental count and revenue for the latest ``num_days`` days with rentals."""
    daily_totals = transaction_metrics.select(
        F.col("rental_date_start").alias("date"), "total_transactions", "total_revenue"
    )
    return top_k(daily_totals, [F.desc("date")], num_days)


def top_spenders(user_metrics: DataFrame, num_users: int = 20) -> DataFrame:
    """Return the top ``num_users`` users by total spending."""
    spending = user_metrics.select(
        "user_id",
        "user_total_revenue",
        "total_user_transactions",
        "average_user_spending",
    )
    return top_k(
        spending,
        [_revenue_cents_desc("user_total_revenue"), F.asc("user_id")],
        num_users,
    )


def vehicle_types_by_revenue(vehicle_metrics: DataFrame) -> DataFrame:
    """Rank all vehicle types by revenue, descending."""
    vehicle_types = vehicle_metrics.select(
        "vehicle_type",
        "type_total_revenue",
        "type_total_transactions",
        "avg_rental_duration_by_type",
    )
    order = [
        _revenue_cents_desc("type_total_revenue"),
        F.asc_nulls_last("vehicle_type"),
    ]
    return with_row_number(vehicle_types, order, "row_no").withColumn(
        "row_no", F.col("row_no").cast("int")
    )


def locations_by_volume(location_metrics: DataFrame) -> DataFrame:
    """Rank all pickup locations by rental count, descending."""
    locations = location_metrics.select(
        "location_id",
        "location_total_transactions",
        "location_total_revenue",
        "unique_vehicles_used_at_location",
    )
    return with_row_number(
        locations, [F.desc("location_total_transactions"), "location_id"], "row_no"
    )


def union_reports(
    transaction_metrics: DataFrame,
    user_metrics: DataFrame,
    location_metrics: DataFrame,
    vehicle_metrics: DataFrame,
) -> DataFrame:
    """Build the four reports from :data:`METRIC_TABLES` and union them under a common schema."""
    reports = {
        "revenue_trend": revenue_trend(transaction_metrics).selectExpr(
            "row_no",
            "string(to_date(date))",
            "total_transactions",
            "total_revenue",
            "NULL",
        ),
        "vehicle_types_by_revenue": vehicle_types_by_revenue(
            vehicle_metrics
        ).selectExpr(
            "row_no",
            "vehicle_type",
            "type_total_transactions",
            "type_total_revenue",
            "avg_rental_duration_by_type",
        ),
        "locations_by_volume": locations_by_volume(location_metrics).selectExpr(
            "row_no",
            "string(location_id)",
            "location_total_transactions",
            "location_total_revenue",
            "unique_vehicles_used_at_location",
        ),
        "top_spenders": top_spenders(user_metrics).selectExpr(
            "row_no",
            "string(user_id)",
            "total_user_transactions",
            "user_total_revenue",
            "average_user_spending",
        ),
    }
    output_cols = "report", "row_no", "label", "transactions", "revenue", "measure"
    return union_by_name(
        df.select(F.lit(name), "*").toDF(*output_cols) for name, df in reports.items()
    )


def _revenue_cents_desc(revenue_col: str) -> Column:
    """Sort descending by revenue rounded to cents, so floating-point error cannot affect ranks."""
    return round_half_away(F.col(revenue_col), 2).desc_nulls_last()
