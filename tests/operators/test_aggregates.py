from pyspark.sql import functions as F

from lakeloom.operators.aggregates import (
    MeasureSummary,
    approx_distinct,
    distinct_rate,
    most_frequent,
    share_of_total,
)
from tests.support import collect_rows, table


def test_weighted_summary_matches_repeated_rows(spark):
    df = table(
        spark, "copies int, amount double", (1, 10.0), (1, None), (3, 2.0), (3, -6.0)
    )
    summary = MeasureSummary("amount")
    weight = F.col("copies")
    partial_df = df.groupBy("copies").agg(*summary.of("amount"))
    final_aggs = (
        summary.total(weight),
        summary.mean(weight),
        summary.least(),
        summary.greatest(),
    )
    assert collect_rows(partial_df.agg(*final_aggs)) == [(-2.0, -2 / 7, -6.0, 10.0)]


def test_summary_of_all_null_column_is_null(spark):
    summary = MeasureSummary("amount")
    partial_df = table(spark, "amount double", (None,)).agg(*summary.of("amount"))
    assert collect_rows(
        partial_df.agg(summary.total(), summary.mean(), summary.least())
    ) == [(None,) * 3]


def test_most_frequent_skips_null_and_breaks_ties_by_code_point(spark):
    counts = table(
        spark,
        "day int, track string, plays bigint",
        (1, "9", 4),
        (1, "10", 4),
        (1, "0", 3),
        (1, None, 99),
        (2, None, 1),
    )
    top_tracks = counts.groupBy("day").agg(
        most_frequent(F.col("track"), F.col("plays"))
    )
    assert collect_rows(top_tracks) == [(1, "10"), (2, None)]


def test_distinct_rate_counts_each_identifier_once(spark):
    df = table(
        spark, "id int, hit boolean", (1, True), (1, True), (1, False), (2, None)
    )
    assert collect_rows(df.agg(distinct_rate(F.col("id"), F.col("hit")))) == [(0.5,)]


def test_share_of_total_is_computed_within_parent_group(spark):
    df = table(spark, "day int, plays int", (1, 1), (1, 3), (2, 0))
    shares = df.select("day", share_of_total("plays", ["day"]))
    assert collect_rows(shares) == [(1, 0.25), (1, 0.75), (2, None)]


def test_approx_distinct_matches_spark_builtin(spark):
    df = spark.range(0, 20_000, 1, 4).selectExpr(
        "int(log2(id)) key", "nullif(id % 3000, 0) user"
    )
    groups = df.groupBy("key")
    expected = collect_rows(groups.agg(F.approx_count_distinct("user")))
    assert collect_rows(groups.agg(approx_distinct("user"))) == expected
