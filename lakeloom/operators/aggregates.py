"""Aggregate functions that have no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MeasureSummary:
    """Two-stage aggregation of a measure's sum, count, mean, minimum and maximum.

    Pre-aggregate with :meth:`of` at a fine grain, join the reduced rows, then compute the final
    aggregates with the other methods. ``weight`` multiplies each partial sum and count. Nulls are
    ignored, and an all-null group has a null sum, mean, minimum and maximum.
    """

    name: str

    def of(self, column: Column | str) -> list[Column]:
        """Return the partial aggregate expressions for ``column``."""
        agg_funcs = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
        return [
            func(column).alias(f"{self.name}_{suffix}")
            for suffix, func in agg_funcs.items()
        ]

    def total(self, weight: Column | int = 1) -> Column:
        return F.sum(F.col(f"{self.name}_sum") * weight)

    def count(self, weight: Column | int = 1) -> Column:
        return F.sum(F.col(f"{self.name}_count") * weight)

    def mean(self, weight: Column | int = 1) -> Column:
        return F.try_divide(self.total(weight), self.count(weight))

    def least(self) -> Column:
        return F.min(f"{self.name}_min")

    def greatest(self) -> Column:
        return F.max(f"{self.name}_max")


def most_frequent(value: Column, frequency: Column) -> Column:
    """Return the non-null value with the highest precomputed frequency, or the smallest if tied."""
    return F.min_by(value, F.when(value.isNotNull(), F.struct(-frequency, value)))


def approx_distinct(column: Column | str) -> Column:
    """Compute ``approx_count_distinct`` for more groups than fit in a task's memory.

    A sketch takes over 400 bytes regardless of cardinality, and a hash aggregate keeps one per
    group. Adding a no-op string aggregate forces sort-based aggregation, which builds one sketch at
    a time. Each task still emits one row per group.
    """
    return F.approx_count_distinct(column) + F.zeroifnull(F.length(F.max(F.lit(""))))


def distinct_rate(identifier: Column, condition: Column) -> Column:
    """Return the fraction of distinct identifiers with at least one row matching ``condition``."""
    matching_count = F.count_distinct(F.when(condition, identifier))
    return F.try_divide(matching_count, F.count_distinct(identifier))


def share_of_total(measure: str, partition_by: Sequence[str]) -> Column:
    """Return each pre-aggregated row's share of the ``measure`` total for its window partition."""
    return F.try_divide(
        F.col(measure), F.sum(measure).over(Window.partitionBy(*partition_by))
    )
