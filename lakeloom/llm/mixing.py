"""Mix sources to target weights with hash-based sampling, without sorting documents.

Each source is repeated in full as many times as its target allows. The remaining budget is filled
by sampling: documents whose hash of id and text is below the source's threshold get one more copy.
The threshold is computed from a histogram of sizes bucketed by hash prefix, refining only the
bucket where the budget runs out. Thresholds increase with the budget, so a smaller mix is always a
subset of a larger one with the same seed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.documents import make_unique_column_name, text_or_empty, word_count
from lakeloom.operators.joins import lookup_join, materialize_lookup
from lakeloom.operators.sequences import with_row_number
from lakeloom.plans.lineage import materialize

SAMPLE_HASH_BITS = 60
BITS_PER_LEVEL = 10
# Relative tolerance for floating-point sums of weights, which vary with summation order.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``sizes`` has one row per document and ``quotas`` has one per source."""

    sizes: DataFrame
    quotas: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return each document's ``size`` and ``copies``, with its source's size and ``target``."""
        return lookup_join(self.sizes, self.quotas, ["key"]).select(
            "doc_id",
            "key.source",
            "size",
            "quota.source_size",
            "quota.target",
            _repeat_count(F.col("draw"), F.col("quota")).alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of the planned documents, unchanged, as often as the plan specifies."""
        key_col, quota_col, copy_col = (
            make_unique_column_name(docs, name) for name in ("key", "quota", "copy")
        )
        keyed = docs.withColumn(key_col, _null_safe_source_key())
        joined = lookup_join(keyed, self.quotas.toDF(key_col, quota_col), [key_col])
        repeats = F.array_repeat(
            F.lit(0),
            _repeat_count(_sample_hash(self.seed), F.col(quota_col)).cast("int"),
        )
        return joined.withColumn(copy_col, F.explode(repeats)).drop(
            key_col, quota_col, copy_col
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> MixPlan:
    """Allocate ``share`` times the corpus size in proportion to the ``weight`` of each ``source``.

    Document size defaults to the word count of the full text (0 for null or empty text) and can be
    overridden with ``size``. Targets are capped at ``max_repeats`` times the source size, and the
    excess is redistributed to the other sources by weight. A source misses its target by at most
    half the size of the document at its threshold. Null is treated as a regular source, and sources
    without a positive weight are excluded. Rows with the same id (including null) and text have the
    same hash, so they are sampled together. Other columns are ignored. Empty input produces an
    empty mix.
    """
    if share < 0 or max_repeats < 1:
        raise ValueError(
            "The share must not be negative, and at least one pass must be allowed."
        )
    sizes = materialize(
        docs.select(
            "doc_id",
            _null_safe_source_key().alias("key"),
            F.zeroifnull(word_count() if size is None else size)
            .cast("bigint")
            .alias("size"),
            _sample_hash(seed).alias("draw"),
        )
    )
    full_passes = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    targets = (
        _compute_target_sizes(sizes, weights, share, max_repeats)
        .withColumn("passes", full_passes)
        .withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size"))
    )
    thresholds = _compute_sampling_thresholds(sizes, targets.select("key", "budget"))
    threshold = F.zeroifnull("threshold").alias("threshold")
    quota = F.struct("source_size", "target", "passes", threshold)
    quotas = targets.join(thresholds, "key", "left").select("key", quota.alias("quota"))
    return MixPlan(sizes, materialize_lookup(quotas), seed)


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    numbered = with_row_number(sources, [F.asc_nulls_last("source")], "place", start=0)
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("place") % len(weight_cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def _compute_target_sizes(
    sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's size and ``target``: its weight times a common rate, up to its cap.

    The rate is increased until the uncapped sources absorb all of the remaining budget.
    """
    source_weights = weights.groupBy(_null_safe_source_key().alias("key")).agg(
        F.max("weight").alias("weight")
    )
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize(sources.join(source_weights, "key", "left"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_repeats

    def compute_next_rate(rate: float) -> float:
        is_capped = weight * rate >= cap
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        budget_per_weight = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, weight))
        )
        return sources.agg(F.zeroifnull(budget_per_weight)).first()[0]

    rate = 0.0
    while (next_rate := compute_next_rate(rate)) > rate * (1 + _ROUNDING_TOLERANCE):
        rate = next_rate
    return sources.select(
        "key", "source_size", F.least(cap, weight * rate).alias("target")
    )


def _compute_sampling_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's hash threshold whose sample size is closest to its positive ``budget``."""
    sizes = sizes.where(F.col("size") > 0)
    full_hash_range = {"low": F.lit(0), "high": F.lit(2**SAMPLE_HASH_BITS)}
    boundaries = materialize_lookup(
        budgets.where(F.col("budget") > 0).withColumns(full_hash_range)
    )
    for shift in range(SAMPLE_HASH_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        boundaries = materialize_lookup(
            _refine_boundary_buckets(sizes, boundaries, shift)
        )
        if boundaries.where(F.col("low") < F.col("high")).isEmpty():
            break
    include_boundary = F.col("budget") * 2 >= F.col("mass")
    threshold = F.col("low") + include_boundary.cast("int")
    return boundaries.select("key", threshold.alias("threshold"))


def _refine_boundary_buckets(
    sizes: DataFrame, boundaries: DataFrame, shift: int
) -> DataFrame:
    """Split each source's boundary bucket and keep the sub-bucket where its budget runs out."""
    histogram = (
        lookup_join(sizes, boundaries, ["key"])
        .where(F.col("draw").between(F.col("low"), F.col("high")))
        .groupBy("key", "budget", F.shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("mass"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
    )
    preceding_size = F.sum("mass").over(
        Window.partitionBy("key").orderBy("bucket")
    ) - F.col("mass")
    remaining_budgets = histogram.withColumn(
        "budget", F.col("budget") - preceding_size
    ).drop("bucket")
    return remaining_budgets.where(
        (F.col("budget") > 0) & (F.col("budget") <= F.col("mass"))
    )


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct so that null sources match in joins."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _sample_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 64 - SAMPLE_HASH_BITS
    )


def _repeat_count(sample_hash: Column, quota: Column) -> Column:
    return quota["passes"] + (sample_hash < quota["threshold"]).cast("int")
