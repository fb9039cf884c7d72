"""Ordered computations over a whole table, or over a group too large for one task.

A window over such an ordering would run in a single task. These operators range-partition the rows
into slices, process the slices in parallel, and propagate one aggregate per slice to later slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.plans.lineage import materialize

SLICE_COLUMN = "_slice"
# About twelve days. A slice holds at most one interval per key and start second.
SECONDS_PER_SLICE = 2**20

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a bigint column of consecutive row numbers, sorted by ``order``, from ``start``.

    Spark determines range partition boundaries by sampling, so the partitioned rows are
    materialized: the row counts and the row numbers must be based on the same partitions.
    """
    sliced_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                SLICE_COLUMN: F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    slice_stats = sliced_df.groupBy(SLICE_COLUMN).agg(
        F.count("*").alias("rows"), F.min("_place").alias("first")
    )
    rows_before = F.sum("rows").over(Window.orderBy(SLICE_COLUMN)) - F.col("rows")
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    offsets = slice_stats.select(
        SLICE_COLUMN, (rows_before - F.col("first") + start).alias("_shift")
    )
    row_number = F.col("_place") + F.col("_shift")
    return sliced_df.join(F.broadcast(offsets), SLICE_COLUMN).select(
        row_number.alias(output_col), *df.columns
    )


def with_quantile_slice(df: DataFrame, order: str) -> DataFrame:
    """Add :data:`SLICE_COLUMN` by bucketing a non-null numeric column into approximate quantiles.

    Computing the quantiles scans that column, so call this before any expensive transformation.
    """
    # Slices are hash-partitioned across tasks, so many are needed to balance the load.
    num_slices = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4, 256
    )
    quantiles = df.approxQuantile(
        order, [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
    )
    splits = [float("-inf"), *sorted(set(quantiles) or {0.0}), float("inf")]
    return Bucketizer(splits=splits, inputCol=order, outputCol=SLICE_COLUMN).transform(
        df
    )


def with_preceding_max(
    sliced_df: DataFrame,
    value_col: str,
    order: str,
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the maximum ``value_col`` over preceding rows with the same key, or null if none.

    ``order`` must be unique per key, and the input needs a :data:`SLICE_COLUMN` that is
    non-decreasing in ``order``.
    """
    slice_keys = [*keys, SLICE_COLUMN]
    # A non-nullable slice ID lets both branches below reuse the same shuffle.
    slice_id = F.coalesce(F.col(SLICE_COLUMN).cast("bigint"), F.lit(0))
    sliced_df = sliced_df.withColumn(SLICE_COLUMN, slice_id).repartition(*slice_keys)

    slice_stats = sliced_df.groupBy(*slice_keys).agg(
        F.max(value_col).alias(value_col), F.min(order).alias(order)
    )
    cross_slice_window = (
        Window.partitionBy(*keys).orderBy(order).rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    prior_slices_max = slice_stats.select(
        *slice_keys, F.max(value_col).over(cross_slice_window).alias("_carried")
    )

    within_slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(order)
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    return (
        sliced_df.withColumn(output_col, F.max(value_col).over(within_slice_window))
        .join(prior_slices_max, slice_keys, "left")
        .withColumn(output_col, F.greatest(output_col, "_carried"))
        .drop(SLICE_COLUMN, "_carried")
    )


def sum_covered_seconds(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, output_col: str
) -> DataFrame:
    """Sum the seconds covered by at least one interval, per key. Bounds are epoch seconds.

    Sorted by start time, each interval contributes only the part after the latest preceding end.
    """
    longest_per_start = intervals.groupBy(*keys, start).agg(F.max(end).alias(end))
    sliced_df = longest_per_start.withColumn(
        SLICE_COLUMN, F.floor(F.col(start) / SECONDS_PER_SLICE)
    )
    with_prior_end = with_preceding_max(sliced_df, end, start, "_reached", keys)
    added_seconds = F.greatest(F.col(end) - F.greatest(start, "_reached"), F.lit(0))
    return with_prior_end.groupBy(*keys).agg(F.sum(added_seconds).alias(output_col))
