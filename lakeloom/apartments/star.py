"""Transformations that build the dimension and fact tables from the raw tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.apartments.schemas import DIM_APARTMENT_SCHEMA, FACT_SCHEMA
from lakeloom.clock import EPOCH
from lakeloom.operators.joins import lookup_join
from lakeloom.operators.projections import all_not_null
from lakeloom.operators.ranking import get_latest_per_key
from lakeloom.operators.sequences import with_row_number
from lakeloom.sources.datasets import parse_schema

VIEWING_KEY = ("viewed_at", "apartment_id", "user_id")
FACT_KEY = ("viewed_at", "apartment_id")
# Deduplication tie-breakers: keep the version of a viewing that sorts highest on these columns.
VERSION_ORDER = ("is_wishlisted", "call_to_action")


def dim_apartments(listings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Build the apartment dimension by inner joining listings with their attributes."""
    joined = listings.select("id", "title").join(attributes, "id")
    return joined.withColumnRenamed("id", "apartment_id").to(
        parse_schema(DIM_APARTMENT_SCHEMA)
    )


def dim_users(viewings: DataFrame) -> DataFrame:
    """Return the distinct non-null user ids in ``viewings``."""
    return viewings.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def deduplicate_viewings(viewings: DataFrame) -> DataFrame:
    """Drop rows with a null key column and keep the highest row per key by ``VERSION_ORDER``."""
    keyed_viewings = viewings.where(all_not_null(VIEWING_KEY))
    return get_latest_per_key(keyed_viewings, VIEWING_KEY, VERSION_ORDER)


def enrich_viewings(
    viewings: DataFrame,
    listings: DataFrame,
    attributes: DataFrame,
    since: datetime = EPOCH,
) -> DataFrame:
    """Return the viewings at or after ``since`` with the current price, fee and currency.

    Viewings are dropped unless their apartment has both a listing and attributes.
    """
    pricing = (
        listings.select("id", "price", "currency")
        .join(attributes.select("id", "fee"), "id")
        .withColumnRenamed("id", "apartment_id")
    )
    recent_viewings = viewings.where(F.col("viewed_at") >= since)
    return lookup_join(recent_viewings, pricing, ["apartment_id"]).select(
        *VIEWING_KEY, *VERSION_ORDER, "price", "fee", "currency"
    )


def to_fact_rows(viewings: DataFrame) -> DataFrame:
    """Convert ``is_wishlisted`` to a boolean for the fact table. Only ``Y`` maps to true."""
    return viewings.withColumn("is_wishlisted", F.col("is_wishlisted") == "Y")


def add_rejection_reason(viewings: DataFrame) -> DataFrame:
    """Add a ``reason`` column stating why a viewing is rejected, or null if it is accepted.

    The fact table's grain is one row per apartment and timestamp. On a key collision, the viewing
    with the smallest user id is accepted.
    """
    min_user_ids = viewings.groupBy(*FACT_KEY).agg(F.min("user_id").alias("winner"))
    user_id = F.col("user_id")
    reason = F.when(user_id.isNull(), "no_user").when(
        user_id != F.col("winner"), "key_collision"
    )
    return (
        lookup_join(viewings, min_user_ids, FACT_KEY)
        .withColumn("reason", reason)
        .drop("winner")
    )


def rebuild_fact(
    viewings: DataFrame, listings: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Rebuild the fact table from the full log, assigning ids from 1 in chronological order.

    Unlike the incremental load, this includes late-arriving viewings and all simultaneous viewers.
    """
    enriched = enrich_viewings(deduplicate_viewings(viewings), listings, attributes)
    fact = with_row_number(to_fact_rows(enriched), VIEWING_KEY, "viewing_id")
    return fact.to(parse_schema(FACT_SCHEMA))
