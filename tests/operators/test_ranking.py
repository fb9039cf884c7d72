from pyspark.sql import functions as F

from lakeloom.operators.ranking import get_latest_per_key, top_k, filter_top_ranks
from lakeloom.plans.inspection import get_plan_text
from tests.support import collect_rows, table, collect_values


def test_top_k_ranks_rows_without_global_sort(spark):
    top_df = top_k(spark.range(0, 1000, 1, 4), [F.desc("id")], 3)
    assert "TakeOrderedAndProject" in get_plan_text(top_df)
    assert collect_rows(top_df) == [(1, 999), (2, 998), (3, 997)]


def test_filter_top_ranks_keeps_ties_and_limits_before_shuffle(spark):
    counts_df = table(
        spark, "genre string, plays int", *((None, n) for n in (5, 4, 3, 3, 2))
    )
    top_df = filter_top_ranks(counts_df, ["genre"], "plays", 3)
    assert "rank(plays" in get_plan_text(top_df) and ", 3, Partial" in get_plan_text(
        top_df
    )
    assert collect_values(top_df, "rank") == [1, 2, 3, 3]


def test_get_latest_per_key_returns_entire_row_and_sorts_nulls_lowest(spark):
    df = table(
        spark,
        "flag string, key int, action string",
        ("N", 1, "call"),
        ("Y", 1, None),
        (None, 1, "visit"),
        (None, 2, None),
    )
    latest_df = get_latest_per_key(df, ["key"], ["flag", "action"])
    assert collect_rows(latest_df) == [(None, 2, None), ("Y", 1, None)]
