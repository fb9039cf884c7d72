import random
from itertools import accumulate

from pyspark.sql import functions as F

from lakeloom.operators.sequences import (
    SECONDS_PER_SLICE,
    sum_covered_seconds,
    with_preceding_max,
    with_row_number,
    with_quantile_slice,
)
from tests.support import LARGE_TABLE_CONF, collect_rows, settings, table


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(1).sample(range(10**9), 5000)
    df = table(spark, "value bigint", *((value,) for value in values))
    with settings(spark, LARGE_TABLE_CONF):
        numbered_df = with_row_number(df, [F.desc("value")], "number", start=11)
        assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
        assert collect_rows(numbered_df) == list(
            enumerate(sorted(values, reverse=True), start=11)
        )


def test_with_row_number_handles_empty_input(spark):
    assert (
        collect_rows(with_row_number(table(spark, "value int"), ["value"], "number"))
        == []
    )


def test_preceding_max_matches_running_maximum(spark):
    rng = random.Random(2)
    sort_keys = sorted(rng.sample(range(-(2**61), 2**61), 400))
    values = [None, *(rng.choice([None, n + rng.randrange(90)]) for n in range(399))]
    df = table(spark, "place bigint, value int", *zip(sort_keys, values))
    result_df = with_preceding_max(
        with_quantile_slice(df, "place"), "value", "place", "seen"
    )

    def max_ignoring_nulls(left, right):
        return max(
            (value for value in (left, right) if value is not None), default=None
        )

    expected = accumulate([None, *values], max_ignoring_nulls)
    assert collect_rows(result_df) == list(zip(sort_keys, values, expected))


def test_sum_covered_seconds_matches_brute_force_count(spark):
    rng = random.Random(3)
    step = SECONDS_PER_SLICE // 10
    intervals = [
        (n % 3, rng.randrange(-50, 400), rng.choice([1, 2, 45])) for n in range(60)
    ] * 2
    intervals_df = table(
        spark,
        "key int, start bigint, end bigint",
        *(
            (key, start * step, (start + length) * step)
            for key, start, length in intervals
        ),
    )
    covered_steps = {
        (key, start + n) for key, start, length in intervals for n in range(length)
    }
    expected = [
        (key, step * sum(step_key == key for step_key, _ in covered_steps))
        for key in range(3)
    ]
    assert (
        collect_rows(
            sum_covered_seconds(intervals_df, ["key"], "start", "end", "seconds")
        )
        == expected
    )
