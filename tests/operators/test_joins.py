import pytest
from pyspark.sql import functions as F

from lakeloom.operators.joins import (
    BROADCAST_LIMIT_KEY,
    count_by_key,
    join_with_suffixes,
    lookup_join,
    materialize_lookup,
    many_to_many_join,
)
from lakeloom.plans.inspection import get_plan_text
from tests.support import LARGE_TABLE_CONF, collect_rows, settings, table


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skewed_key_is_split_across_tasks_with_aggregated_lookup(spark, how):
    df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 500)")
    )
    lookup_df = count_by_key(spark.range(500).withColumnRenamed("id", "key"), ["key"])
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = lookup_join(df, lookup_df, ["key"], how).withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = joined_df.toPandas().task.value_counts()
    assert partition_sizes.sum() == 60_000
    assert partition_sizes.max() < 10_000


def test_null_keys_never_match(spark):
    df = table(spark, "key int", (1,), (None,))
    lookup_df = table(spark, "key int, name string", (1, "a"), (1, "b"), (None, "c"))
    joined_df = lookup_join(df, lookup_df, ["key"], "left")
    assert collect_rows(joined_df) == [(None, None), (1, "a"), (1, "b")]


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (1000, False)])
def test_materialized_lookup_is_broadcast_only_within_size_limit(
    spark, width, is_broadcast
):
    lookup_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), width))
    with settings(spark, LARGE_TABLE_CONF | {BROADCAST_LIMIT_KEY: "50000"}):
        joined_df = lookup_join(spark.range(200), materialize_lookup(lookup_df), ["id"])
        assert ("BroadcastHashJoin" in get_plan_text(joined_df)) == is_broadcast
        assert joined_df.count() == 100


def test_materialize_lookup_handles_empty_input(spark):
    empty_df = count_by_key(spark.range(10).where("id < 0"), ["id"])
    assert (
        lookup_join(
            spark.range(3), materialize_lookup(empty_df), ["id"], "left_anti"
        ).count()
        == 3
    )


def test_only_colliding_columns_get_a_suffix(spark):
    items_df = table(
        spark, "id int, status string, price int", (1, "sent", 5), (2, "lost", 6)
    )
    orders_df = table(spark, "id int, status string, day int", (1, "paid", 9))
    joined_df = join_with_suffixes(items_df, orders_df, ["id"], ("_item", "_order"))
    assert joined_df.columns == ["id", "status_item", "price", "status_order", "day"]
    assert collect_rows(joined_df) == [(1, "sent", 5, "paid", 9)]


def test_many_to_many_join_splits_key_skewed_on_both_sides_across_tasks(spark):
    left_df = spark.range(0, 900, 1, 1).selectExpr(
        "if(id < 600, 0, id) AS key", "id AS item"
    )
    right_df = spark.range(0, 700, 1, 1).selectExpr(
        "if(id < 200, 0, id) AS key", "id AS copy"
    )
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert collect_rows(joined_df) == collect_rows(left_df.join(right_df, "key"))
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(count for _, count in partition_sizes) < 600 * 200 / 2
