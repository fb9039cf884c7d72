"""Strategies for merging source rows into a target table.

Each strategy takes the target rows, the source rows and the key columns, and returns the merged
table. As in SQL, a key that contains a null never matches. Merges are idempotent for non-null keys,
so a failed run is safe to retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.joins import lookup_join
from lakeloom.operators.projections import all_not_null
from lakeloom.operators.ranking import get_latest_per_key
from lakeloom.operators.sequences import with_row_number


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    existing_keys = other.select(*keys).where(all_not_null(keys)).distinct()
    return lookup_join(df, existing_keys, keys, "left_anti").select(*df.columns)


def replace_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete the target rows whose key is in the source, then insert every source row.

    With unique source keys, this is an upsert that overwrites every column, even with nulls.
    """
    return anti_join(target, source, keys).unionByName(source)


def insert_missing(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert distinct source rows whose key is not in the target. Existing rows are unchanged."""
    return target.unionByName(anti_join(source.distinct(), target, keys))


def upsert_columns(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert only the columns present in the source. Source keys must be unique.

    Target-only columns are preserved in matched rows and null in inserted rows.
    """
    target_only_cols = [name for name in target.columns if name not in source.columns]
    if target_only_cols:
        source = lookup_join(
            source, target.select(*keys, *target_only_cols), keys, "left"
        )
    return replace_by_key(target, source, keys)


def put_latest(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the latest row by ``order`` for each key across the target and the source.

    Sources can be merged in any order. Keys must be non-null.
    """
    return get_latest_per_key(target.unionByName(source), keys, order)


def merge_with_ids(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    id_column: str,
    next_id: int,
) -> DataFrame:
    """Upsert rows with unique keys, maintaining a surrogate ID.

    Updated rows keep their ID. Inserted rows are numbered from ``next_id`` in key order.
    """
    joined = lookup_join(source, target.select(*keys, id_column), keys, "left")
    unmatched = joined.where(F.col(id_column).isNull()).drop(id_column)
    source_with_ids = joined.where(F.col(id_column).isNotNull()).unionByName(
        with_row_number(unmatched, keys, id_column, start=next_id)
    )
    return anti_join(target, source, keys).unionByName(source_with_ids)
