"""Exact deduplication by progressive refinement, using only DataFrame operations.

Texts are grouped by length, then by a prefix hash, and only those that match on both are hashed in
full. Text is never shuffled, and every group is reduced by an aggregation, so a skewed group that
holds most of the corpus costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.copies import apply_dedup_decisions, row_fingerprint
from lakeloom.llm.documents import text_or_empty
from lakeloom.operators.joins import lookup_join
from lakeloom.plans.lineage import materialize


def find_exact_duplicates(
    docs: DataFrame,
    tag: Column | None = None,
    prefix_bytes: int = 64,
    bitmap_words: int = 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every row.

    Texts of any length are duplicates if their bytes are identical, with null treated as empty.
    Each group keeps exactly one row, the one with the largest id, even if that row is repeated.
    Null ids rank lowest. Other columns are ignored, and empty input gives an empty result. ``tag``
    is any small expression over ``docs``, passed through as a ``tag`` column to avoid a join.

    Each stage passes its candidate groups to the next as a bitmap of ``bitmap_words`` 64-bit words,
    which bounds the broadcast size. A bitmap collision only causes unnecessary work.
    """
    content = text_or_empty().cast("binary")
    rows = docs.select(
        "doc_id",
        content.alias("content"),
        F.length(content).alias("length"),
        F.xxhash64(F.substring(content, 1, prefix_bytes)).alias("prefix"),
        F.lit(tag).alias("tag"),
    )
    signatures = materialize(rows.select("length", "prefix"))
    by_length = _flag_duplicate_candidates(
        signatures, signatures, ["length"], bitmap_words
    ).where("survives")
    by_prefix = _flag_duplicate_candidates(
        rows, by_length, ["length", "prefix"], bitmap_words
    )
    hashed = materialize(
        by_prefix.select(
            F.struct("doc_id", F.monotonically_increasing_id().alias("number")).alias(
                "row"
            ),
            F.when(F.col("survives"), F.unhex(F.sha2("content", 256))).alias("digest"),
            "tag",
        )
    )

    candidates = hashed.where(F.col("digest").isNotNull())
    groups = candidates.groupBy("digest").agg(
        F.max("row").alias("keeper"), F.count("*").alias("n")
    )
    unique = hashed.where(F.col("digest").isNull()).withColumns(
        {"keeper": F.col("row"), "n": F.lit(1)}
    )
    decisions = lookup_join(candidates, groups, ["digest"]).unionByName(unique)
    return decisions.select(
        "row.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row.number") == F.col("keeper.number")).alias("kept"),
        *([] if tag is None else ["tag"]),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their columns."""
    return apply_dedup_decisions(
        docs, find_exact_duplicates(docs, tag=row_fingerprint())
    )


def _flag_duplicate_candidates(
    df: DataFrame, candidates: DataFrame, key_cols: Sequence[str], bitmap_words: int
) -> DataFrame:
    """Add a ``survives`` flag for keys duplicated in ``candidates``, allowing false positives."""
    key_hash = F.xxhash64(*key_cols)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(bitmap_words)).alias("word")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    duplicate_keys = candidates.groupBy(*key_cols).count().where(F.col("count") > 1)
    bitmap = duplicate_keys.groupBy(word_index).agg(F.bit_or(mask).alias("bits"))
    joined = df.select("*", word_index).join(F.broadcast(bitmap), "word", "left")
    return joined.select(
        *df.columns, (F.col("bits").bitwiseAND(mask) != 0).alias("survives")
    )
