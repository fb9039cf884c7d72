"""Apply deduplication decisions to the source documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.documents import make_unique_column_name, text_or_empty
from lakeloom.operators.joins import lookup_join, materialize_lookup


def row_fingerprint() -> Column:
    """Return a key that distinguishes rows even if an id is null or shared by different texts."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the unchanged rows marked ``kept`` in ``decisions``, whose ``tag`` is the fingerprint.

    Only fingerprints with a dropped row are joined, so no text is shuffled as long as they are few
    enough to broadcast. Among rows with the same id and text, one is chosen deterministically.
    """
    key_col = make_unique_column_name(docs, "identity")
    keys_with_drops = materialize_lookup(
        decisions.groupBy(F.col("tag").alias(key_col))
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .where(~F.col("all_stay"))
    )
    keyed_docs = docs.withColumn(key_col, row_fingerprint())
    unaffected = lookup_join(
        keyed_docs, keys_with_drops.select(key_col), [key_col], "left_anti"
    ).drop(key_col)
    duplicate_keys = keys_with_drops.where("one_stays").select(key_col)
    if duplicate_keys.isEmpty():
        return unaffected

    rows = docs.select(row_fingerprint().alias(key_col), F.struct("*").alias("row"))
    canonical_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
        "row"
    )
    deduplicated = (
        lookup_join(rows, duplicate_keys, [key_col], "left_semi")
        .groupBy(key_col)
        .agg(canonical_row)
    )
    return unaffected.union(deduplicated.select("row.*"))
