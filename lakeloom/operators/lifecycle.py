"""Reconstruct entity state from create and partial update records.

A create record replaces the whole entity. An update record sets only the fields it contains,
including nulls, and applies only to an existing entity. Replaying records sequentially would need
all records for a key in one task. Since a create record sets every field, the final value of a
field is simply that of the last record to set it. This is an aggregation, so Spark can partially
aggregate before the shuffle no matter how many records share a key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_lifecycle(
    records: DataFrame,
    key: str,
    order: Column,
    is_create: Column,
    updates: Mapping[str, Column],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return the final state of each created entity: its key and the columns in ``updates``.

    Records are applied in ``order``, and ``is_create`` identifies the create records. ``updates``
    maps each column to the condition under which an update record sets it. ``extra_aggs`` are
    additional aggregates over all of an entity's records.
    """
    # Precompute which columns each record sets to keep its raw fields out of the aggregate's sort.
    write_flags = {
        f"_sets_{col}": is_create | is_set for col, is_set in updates.items()
    }
    flagged = records.withColumns({"_order": order, "_opens": is_create, **write_flags})
    latest = (
        F.expr(f"max_by({col}, if(_sets_{col}, _order, NULL)) AS {col}")
        for col in updates
    )
    states = flagged.groupBy(key).agg(
        F.bool_or("_opens").alias("_opened"), *latest, *extra_aggs
    )
    return states.where("_opened").drop("_opened")
