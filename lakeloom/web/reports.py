"""Reports on the events table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.joins import count_by_key
from lakeloom.operators.ranking import top_k
from lakeloom.operators.validation import check_rules, integer_text, max_bytes
from lakeloom.web.events import EVENT_COLUMNS, INTEGER_COLUMNS, TRAFFIC_CATEGORIES

# Warehouse length limits, in bytes, for the non-derived string columns.
MAX_BYTES = {
    "session_id": 36,
    "ip_address": 50,
    "city": 255,
    "state": 255,
    "browser": 50,
    "traffic_source": 50,
    "uri": 255,
    "event_type": 50,
}


def get_recent_clicks(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the events with the highest IDs, breaking ties by the other columns, left to right."""
    order = [
        F.desc_nulls_last("id"),
        *(F.asc(name) for name in events.columns if name != "id"),
    ]
    return top_k(events, order, limit).select("row_no", *EVENT_COLUMNS)


def traffic_breakdown(events: DataFrame) -> DataFrame:
    """Count total and mobile events per traffic category, ranked by descending total."""
    category_counts = events.groupBy("traffic_source_category").agg(
        F.count("*").alias("total_events"),
        F.count_if(F.col("is_mobile") == "Yes").alias("mobile_events"),
    )
    order = [F.desc("total_events"), F.asc("traffic_source_category")]
    num_categories = len(TRAFFIC_CATEGORIES) + 1
    return top_k(category_counts, order, num_categories)


def device_segments(events: DataFrame) -> DataFrame:
    """Count events from mobile and non-mobile devices."""
    return count_by_key(events, ["is_mobile"], "event_count")


def traffic_attribution(events: DataFrame) -> DataFrame:
    """Count distinct signed-in users per traffic category. A user can count toward several."""
    unique_users = F.count_distinct("user_id").alias("unique_users")
    return events.groupBy("traffic_source_category").agg(unique_users)


def page_event_counts(events: DataFrame) -> DataFrame:
    """Count events per page and event type."""
    return count_by_key(events, ["uri", "event_type"], "event_count")


def constraint_report(text_events: DataFrame) -> DataFrame:
    """Count violations of the warehouse's type and length constraints per column."""
    rules = [integer_text(name) for name in INTEGER_COLUMNS]
    rules += [max_bytes(name, limit) for name, limit in MAX_BYTES.items()]
    return check_rules(text_events, rules)
