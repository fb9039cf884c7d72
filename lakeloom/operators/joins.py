"""Equi-joins that handle data skew and duplicate lookup keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.plans.lineage import materialize
from lakeloom.plans.metrics import observe_metrics

# Session config key for the maximum measured size, in bytes, of a broadcast lookup.
BROADCAST_LIMIT_KEY = "spark.lakeloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table of any size.

    Spark broadcasts the lookup if it is small at runtime, and otherwise splits skewed partitions
    across tasks. This skew handling requires both sides to be shuffled for the join itself, but
    Spark skips that shuffle for a lookup that was just grouped by the join key. Wrapping the
    lookup's key in an identity expression hides its partitioning and keeps skew handling available.
    """
    wrapped_lookup = lookup.withColumns(
        {key: F.greatest(key, F.lit(None)) for key in on}
    )
    return df.join(wrapped_lookup, list(on), how)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Eagerly materialize a lookup and add a broadcast hint if its measured size is small enough.

    This helps with a small subset or aggregate of a large table. Spark estimates those at the full
    table size, and would shuffle the other side of the join before runtime statistics are known.
    Lookups over the limit set by :data:`BROADCAST_LIMIT_KEY` fall back to the shuffle in
    :func:`lookup_join`.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    observed_df, observation = observe_metrics(df, bytes=F.zeroifnull(F.sum(row_bytes)))
    lookup = materialize(observed_df)
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )
    return F.broadcast(lookup) if observation.get["bytes"] <= limit else lookup


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other`` at call time.

    A small key set is broadcast to avoid shuffling ``df``.
    """
    return lookup_join(
        df, materialize_lookup(other.select(*keys).distinct()), keys, "left_semi"
    )


def count_by_key(
    df: DataFrame, keys: Sequence[str], count_col: str = "copies"
) -> DataFrame:
    """Count the rows for each distinct combination of ``keys``.

    Joining to the result and weighting by the count gives the same totals as joining on duplicate
    keys, without the fan-out.
    """
    return df.groupBy(*keys).agg(F.count("*").alias(count_col))


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], skew_threshold: int = 16
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed on the same key.

    Spark detects skew from input size, which is a poor predictor of an m * n row output. Keys with
    more than ``skew_threshold`` rows in ``right`` are therefore salted: ``left`` rows are hashed
    into buckets and ``right`` rows are replicated to each bucket. A key gets one bucket per
    ``skew_threshold`` rows in ``right``, capped at the number of shuffle partitions.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = F.least(
        F.ceil(F.count("*") / skew_threshold), F.lit(num_partitions)
    ).alias("_lanes")
    skewed_keys = materialize_lookup(
        right.groupBy(*on).agg(buckets).where(F.col("_lanes") > 1)
    )
    if skewed_keys.isEmpty():
        return lookup_join(left, right, on)

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            lookup_join(df, skewed_keys, on).withColumn("_lane", salt).drop("_lanes")
        )
        return salted.repartition(num_partitions, *on, "_lane")

    salted_left = salt_and_repartition(
        left, F.pmod(F.xxhash64(*left.columns), F.col("_lanes"))
    )
    salted_right = salt_and_repartition(
        right, F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    )
    non_skewed = lookup_join(left, lookup_join(right, skewed_keys, on, "left_anti"), on)
    return non_skewed.unionByName(
        salted_left.join(salted_right, [*on, "_lane"]).drop("_lane")
    )


def join_with_suffixes(
    left: DataFrame, right: DataFrame, on: Sequence[str], suffixes: tuple[str, str]
) -> DataFrame:
    """Inner join two DataFrames, appending each side's suffix to overlapping non-key columns."""
    overlapping_cols = (set(left.columns) & set(right.columns)) - set(on)
    left, right = (
        df.withColumnsRenamed({name: name + suffix for name in overlapping_cols})
        for df, suffix in zip((left, right), suffixes)
    )
    return many_to_many_join(left, right, on)
