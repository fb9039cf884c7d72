"""Helpers for snapshot archives, where ``snapshot_date`` identifies the load a row is visible to."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.projections import union_by_name
from lakeloom.operators.ranking import get_latest_per_key


def iter_snapshot_loads(
    archives: Mapping[str, DataFrame],
) -> Iterator[tuple[datetime, dict[str, DataFrame]]]:
    """Yield the load time (midnight UTC) and source tables for each snapshot, in date order."""
    snapshot_dates = union_by_name(
        archive.select("snapshot_date") for archive in archives.values()
    )
    for (snapshot_date,) in sorted(snapshot_dates.distinct().collect()):
        tables = {
            name: archive.where(F.col("snapshot_date") == snapshot_date).drop(
                "snapshot_date"
            )
            for name, archive in archives.items()
        }
        yield datetime.combine(snapshot_date, time(), UTC), tables


def get_latest_records(archive: DataFrame) -> DataFrame:
    """Return the latest archived row for each ``id``, even if it is absent from later snapshots."""
    return get_latest_per_key(archive, ["id"], ["snapshot_date"]).drop("snapshot_date")
