"""Data skew tests: no single task may receive all rows for a hot key.

The hot key accounts for about a third of the rows, and broadcast joins are disabled.
"""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from lakeloom.apartments import star
from lakeloom.music import kpis as music
from lakeloom.rentals import metrics
from lakeloom.shop import kpis as shop
from lakeloom.taxi import trips
from tests.events import recorded
from tests.support import LARGE_TABLE_CONF, settings

NUM_ROWS = 60_000
TIMESTAMP_EXPR = "timestamp_seconds(1717200000 + id * 170)"


def skewed_key_expr(num_keys: int, column_name: str) -> str:
    """Return a SQL expression for a skewed key column.

    About a third of the rows get key 0; the rest are distributed over ``num_keys`` values.
    """
    return f"if(pmod(hash(id, '{column_name}'), 3) = 0, 0, pmod(xxhash64(id, '{column_name}'), {num_keys})) {column_name}"


def make_synthetic_df(
    spark: SparkSession, *column_exprs: str, rows: int = NUM_ROWS
) -> DataFrame:
    return spark.range(0, rows, 1, 8).selectExpr(*column_exprs)


def hourly_kpis(spark: SparkSession) -> DataFrame:
    plays = make_synthetic_df(
        spark,
        skewed_key_expr(900, "user_id"),
        skewed_key_expr(900, "track_id"),
        f"{TIMESTAMP_EXPR} listen_time",
    )
    songs = make_synthetic_df(spark, "id track_id", "string(id) artists", rows=900)
    return music.compute_hourly_kpis(
        plays, songs, make_synthetic_df(spark, "id user_id", "30 user_age", rows=900)
    )


def viewing_fact(spark: SparkSession) -> DataFrame:
    viewing_exprs = (
        "id user_id",
        f"{TIMESTAMP_EXPR} viewed_at",
        "'Y' is_wishlisted",
        "'' call_to_action",
    )
    listings = make_synthetic_df(
        spark, "id", "1.0 price", "1.0 fee", "'EUR' currency", rows=900
    )
    return star.rebuild_fact(
        make_synthetic_df(spark, skewed_key_expr(900, "apartment_id"), *viewing_exprs),
        listings,
        listings,
    )


def fleet_utilization(spark: SparkSession) -> DataFrame:
    time_exprs = (
        f"{TIMESTAMP_EXPR} rental_start_time",
        f"{TIMESTAMP_EXPR} + INTERVAL 1 HOUR rental_end_time",
    )
    rentals = make_synthetic_df(
        spark,
        "string(id) transaction_id",
        skewed_key_expr(900, "vehicle_id"),
        *time_exprs,
    )
    return metrics.fleet_utilization(
        rentals, make_synthetic_df(spark, "id vehicle_id", rows=900)
    )


def daily_orders(spark: SparkSession) -> DataFrame:
    order_exprs = (
        "DATE '2024-06-01' order_date",
        "0 user_id",
        "'Sent' status",
        "1 num_of_item",
    )
    orders = make_synthetic_df(spark, "id order_id", *order_exprs, rows=9000)
    items = make_synthetic_df(
        spark,
        skewed_key_expr(9000, "order_id"),
        skewed_key_expr(900, "product_id"),
        "1D sale_price",
    )
    products = make_synthetic_df(spark, "id", "string(id % 5) category", rows=900)
    return shop.daily_order_summary(shop.aggregate_sales(orders, items, products))


def replayed_trips(spark: SparkSession) -> DataFrame:
    stream_name_expr = "if(id % 2 = 0, 'trip_start', 'trip_end') stream_name"
    payload_expr = (
        "to_json(map('trip_id', string(trip), 'estimated_fare_amount', '9')) payload"
    )
    return trips.replay(
        make_synthetic_df(
            spark,
            "id sequence_no",
            stream_name_expr,
            skewed_key_expr(9000, "trip"),
            payload_expr,
        )
    )


@pytest.mark.parametrize(
    "build",
    [hourly_kpis, viewing_fact, fleet_utilization, daily_orders, replayed_trips],
)
def test_no_task_receives_all_hot_key_rows(spark, build):
    spark_conf = LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "24"}
    with settings(spark, spark_conf), recorded(spark) as events:
        build(spark).toArrow()
    assert 0 < max(events.shuffled_rows_per_task()) < NUM_ROWS / 3 * 0.75


def test_shuffle_metrics_detect_skewed_partition(spark):
    with recorded(spark) as events:
        make_synthetic_df(spark, skewed_key_expr(900, "key")).repartition(
            "key"
        ).toArrow()
    assert max(events.shuffled_rows_per_task()) > NUM_ROWS / 3 * 0.95
