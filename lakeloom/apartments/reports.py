"""Data quality and engagement reports on the archived source tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.apartments.schemas import ATTRIBUTES, LISTINGS, VIEWINGS
from lakeloom.apartments.snapshots import get_latest_records
from lakeloom.operators.joins import count_by_key, lookup_join
from lakeloom.operators.projections import all_not_null, union_by_name
from lakeloom.operators.validation import check_rules, check_unique, max_bytes, not_null

LOOKBACK = timedelta(hours=48)

# Maximum byte lengths declared for the warehouse's free-text columns.
MAX_BYTES = {
    LISTINGS.name: {"title": 255, "currency": 10},
    ATTRIBUTES.name: {
        "category": 255,
        "body": 2000,
        "address": 255,
        "cityname": 100,
        "state": 50,
    },
    VIEWINGS.name: {"is_wishlisted": 1, "call_to_action": 50},
}


def build_constraint_report(
    listings: DataFrame, attributes: DataFrame, viewings: DataFrame
) -> DataFrame:
    """Count the source rows that violate each length, not-null and uniqueness constraint."""
    tables = {
        LISTINGS.name: listings,
        ATTRIBUTES.name: attributes,
        VIEWINGS.name: viewings,
    }
    rules = {
        name: [max_bytes(column, limit) for column, limit in limits.items()]
        for name, limits in MAX_BYTES.items()
    }
    rules[VIEWINGS.name] += [not_null("id"), not_null("user_id")]
    check_results = [(name, check_rules(tables[name], rules[name])) for name in tables]
    check_results.append(
        (VIEWINGS.name, check_unique(viewings, ["id", "user_id", "viewed_at"]))
    )
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in check_results
    )


def find_missed_viewings(
    viewings: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Find viewings missed by incremental extraction and flag those that ``lookback`` recovers."""
    prior_loads_window = Window.orderBy("snapshot_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Safe to broadcast: at most one row per calendar day, regardless of the log size.
    watermarks = (
        viewings.groupBy("snapshot_date")
        .agg(F.max("viewed_at").alias("latest"))
        .select(
            "snapshot_date",
            F.max("latest").over(prior_loads_window).alias("load_position"),
        )
        .where(F.col("load_position").isNotNull())
    )
    viewed_at = F.col("viewed_at")
    watermark = F.col("load_position")
    is_recovered = F.coalesce(viewed_at > watermark - lookback, F.lit(False))
    return (
        viewings.join(F.broadcast(watermarks), "snapshot_date")
        .where(viewed_at.isNull() | (viewed_at <= watermark))
        .select(
            "snapshot_date",
            "user_id",
            F.col("id").alias("apartment_id"),
            "viewed_at",
            "load_position",
            is_recovered.alias("recovered_by_lookback"),
        )
    )


def find_key_conflicts(viewings: DataFrame) -> DataFrame:
    """Find duplicate (apartment, timestamp) keys, which make the fact table merge ambiguous.

    Exact duplicates have ``versions == 1``; simultaneous viewers have ``viewers > 1``.
    """
    keyed_viewings = viewings.where(all_not_null(["id", "viewed_at"]))
    return (
        count_by_key(
            keyed_viewings,
            ["id", "viewed_at", "user_id", "is_wishlisted", "call_to_action"],
        )
        .groupBy(F.col("id").alias("apartment_id"), "viewed_at")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count_distinct("user_id").alias("viewers"),
            F.count("*").alias("versions"),
        )
        .where(F.col("row_count") > 1)
    )


def compute_engagement_by_city(
    listings: DataFrame, attributes: DataFrame, viewings: DataFrame
) -> DataFrame:
    """Aggregate viewings, viewers, wishlist rate and view-weighted mean price by city and currency."""
    prices = get_latest_records(
        listings.select("id", "price", "currency", "snapshot_date")
    )
    locations = get_latest_records(
        attributes.select("id", "state", "cityname", "snapshot_date")
    )
    viewer_stats = viewings.groupBy("id", "user_id").agg(
        F.count("*").alias("viewings"),
        F.count_if(F.col("is_wishlisted") == "Y").alias("wishlisted"),
    )
    price = F.col("price").cast("double")
    count = F.col("viewings")
    return (
        lookup_join(viewer_stats, prices.join(locations, "id"), ["id"])
        .groupBy("state", "cityname", "currency")
        .agg(
            F.sum(count).alias("viewings"),
            F.count_distinct("user_id").alias("viewers"),
            F.count_distinct("id").alias("apartments_viewed"),
            (F.sum("wishlisted") / F.sum(count)).alias("wishlist_rate"),
            (F.sum(price * count) / F.sum(F.when(price.isNotNull(), count))).alias(
                "average_price"
            ),
        )
    )
