"""Sales KPIs.

An order line (a "match" in column names) is an item joined to an order and a product by ID. Records
are not deduplicated, so duplicates fan out in the joins. An order's ``num_of_item`` is counted once
per order line, as downstream consumers expect: an order with three items contributes nine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.times import strict_time
from lakeloom.operators.aggregates import distinct_rate
from lakeloom.operators.joins import (
    count_by_key,
    join_with_suffixes,
    lookup_join,
    materialize_lookup,
)
from lakeloom.operators.projections import with_columns_evaluated_once

RETURNED = "Returned"

CATEGORY_KEY = ("order_date", "category")
CATEGORY_SCHEMA = (
    "order_date date, category string, daily_revenue double, avg_order_value double, "
    "avg_return_rate double"
)
DAY_KEY = ("order_date",)
DAY_SCHEMA = (
    "order_date date, total_orders bigint, total_revenue double, total_items_sold bigint, "
    "return_rate double, unique_customers bigint"
)


def order_lines(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Join items to orders and products. ``order_date`` is null if strict parsing fails."""
    dated_orders = orders.withColumn("order_date", strict_time(F.col("created_at")))
    items_with_orders = join_with_suffixes(
        items, dated_orders, ["order_id"], ("_item", "_order")
    )
    return lookup_join(
        items_with_orders,
        materialize_lookup(_select_product_categories(products)),
        ["product_id"],
    ).select(
        F.col("id").alias("item_id"),
        "order_id",
        "product_id",
        "user_id_order",
        "user_id_item",
        F.col("status_order").alias("order_status"),
        "status_item",
        "order_date",
        "num_of_item",
        "sale_price",
        "category",
    )


def with_order_date(orders: DataFrame) -> DataFrame:
    """Add ``order_date``, which is null if the order timestamp fails strict parsing."""
    return with_columns_evaluated_once(
        orders, order_date=F.to_date(strict_time(F.col("created_at")))
    )


def aggregate_sales(
    dated_orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate order lines by order, order date, customer, return status and category.

    Each side is pre-aggregated before the join and the totals are multiplied, so the cost scales
    with the input size rather than the join fan-out.
    """
    copies = F.col("copies")
    price = F.col("sale_price")
    categories = materialize_lookup(
        count_by_key(_select_product_categories(products), ["product_id", "category"])
    )
    item_totals = (
        lookup_join(items, categories, ["product_id"])
        .groupBy("order_id", "category")
        .agg(
            F.sum(copies).alias("lines"),
            F.sum(F.when(price.isNotNull(), copies)).alias("priced_lines"),
            F.sum(price * copies).alias("prices"),
        )
    )
    is_returned = (F.col("status") == RETURNED).alias("returned")
    order_totals = dated_orders.groupBy(
        "order_id", "order_date", "user_id", is_returned
    ).agg(F.count("*").alias("copies"), F.sum("num_of_item").alias("quantity"))
    return lookup_join(item_totals, order_totals, ["order_id"]).select(
        "order_date",
        "category",
        "order_id",
        "user_id",
        "returned",
        (F.col("lines") * copies).alias("matches"),
        (F.col("priced_lines") * copies).alias("priced_matches"),
        (F.col("prices") * copies).alias("prices"),
        (F.col("prices") * F.col("quantity")).alias("revenue"),
        (F.col("lines") * F.col("quantity")).alias("items_sold"),
    )


def category_wise_summary(sales: DataFrame) -> DataFrame:
    """Compute revenue, average item price and order return rate per day and product category."""
    return (
        _filter_dated_sales(sales)
        .where(F.col("category").isNotNull())
        .groupBy(*CATEGORY_KEY)
        .agg(
            F.zeroifnull(F.sum("revenue")).alias("daily_revenue"),
            (F.sum("prices") / F.sum("priced_matches")).alias("avg_order_value"),
            _return_rate().alias("avg_return_rate"),
        )
    )


def daily_order_summary(sales: DataFrame) -> DataFrame:
    """Compute order count, revenue, items sold, return rate and unique customers per day."""
    return (
        _filter_dated_sales(sales)
        # Each distinct count duplicates its input rows, so pre-aggregate across categories first.
        .groupBy(*DAY_KEY, "order_id", "user_id", "returned")
        .agg(F.sum("revenue").alias("revenue"), F.sum("items_sold").alias("items_sold"))
        .groupBy(*DAY_KEY)
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.zeroifnull(F.sum("revenue")).alias("total_revenue"),
            F.sum("items_sold").alias("total_items_sold"),
            _return_rate().alias("return_rate"),
            F.count_distinct("user_id").alias("unique_customers"),
        )
    )


def return_rate_alerts(sales: DataFrame) -> DataFrame:
    """Find the categories whose return rate exceeds the overall rate for the same day."""
    rates = (
        _filter_dated_sales(sales)
        .groupingSets([CATEGORY_KEY, DAY_KEY], *CATEGORY_KEY)
        .agg(
            (F.grouping("category") == 1).alias("whole_day"),
            F.count_distinct("order_id").alias("category_orders"),
            _return_rate().alias("category_return_rate"),
        )
    )
    rate = F.col("category_return_rate")
    day_rate = F.max(F.when(F.col("whole_day"), rate)).over(
        Window.partitionBy(*DAY_KEY)
    )
    return (
        rates.withColumn("day_return_rate", day_rate)
        .where(F.col("category").isNotNull() & (rate > F.col("day_return_rate")))
        .drop("whole_day")
    )


def count_undated_order_lines(sales: DataFrame) -> int:
    """Count the order lines excluded from the summaries due to an unparseable order timestamp."""
    undated_sales = sales.where(F.col("order_date").isNull())
    return undated_sales.agg(F.zeroifnull(F.sum("matches"))).first()[0]


def _select_product_categories(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), "category")


def _filter_dated_sales(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("order_date").isNotNull())


def _return_rate() -> Column:
    return distinct_rate(F.col("order_id"), F.col("returned"))
