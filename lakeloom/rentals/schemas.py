"""Schemas of the rental marketplace's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.sources.datasets import Dataset, parse_schema

VEHICLE_SCHEMA = "vehicle_id bigint, vehicle_type string"
LOCATION_SCHEMA = (
    "location_id bigint, location_name string, address string, city string, state string, "
    "zip_code string, latitude double, longitude double"
)

RENTALS = Dataset(
    "rental_transactions",
    "transaction_id string, user_id bigint, vehicle_id bigint, pickup_location bigint, "
    "rental_start_time timestamp, rental_end_time timestamp, total_amount double",
)
# Union of vehicles and locations; each row has nulls in the other asset type's columns.
ASSETS = Dataset(
    "rental_assets", f"source_file string, {VEHICLE_SCHEMA}, {LOCATION_SCHEMA}"
)


def select_vehicles(assets: DataFrame) -> DataFrame:
    return assets.where(F.col("vehicle_id").isNotNull()).to(
        parse_schema(VEHICLE_SCHEMA)
    )


def select_locations(assets: DataFrame) -> DataFrame:
    return assets.where(F.col("location_id").isNotNull()).to(
        parse_schema(LOCATION_SCHEMA)
    )
