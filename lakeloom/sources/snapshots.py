"""Publish a recurring report as timestamped JSON snapshots."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lakeloom.clock import utc_or_now
from lakeloom.sources.datasets import empty_table
from lakeloom.sources.filesystem import SUCCESS_MARKER_OPTIONS, Location, escape_glob
from lakeloom.sources.markers import Marker

SNAPSHOT_TIMESTAMP_FORMAT = "%Y%m%d%H%M%S"


@dataclass(frozen=True)
class Snapshots:
    """Immutable JSON Lines snapshots, stored in ``<path>/<yyyyMMddHHmmss>`` directories.

    A marker tracks the last started and last completed snapshots to avoid listing the directory.
    """

    spark: SparkSession
    path: str
    schema: str

    def publish(self, df: DataFrame, now: datetime | None = None) -> str:
        """Write a snapshot and return its timestamp: the UTC time, or the next unused second."""
        snapshot_time = utc_or_now(now)
        state = self._marker().read() or {}
        if state:
            previous_time = datetime.strptime(
                state["begun"], SNAPSHOT_TIMESTAMP_FORMAT
            ).replace(tzinfo=UTC)
            snapshot_time = max(snapshot_time, previous_time + timedelta(seconds=1))
        timestamp = snapshot_time.strftime(SNAPSHOT_TIMESTAMP_FORMAT)
        self._marker().write(state | {"begun": timestamp})
        df.write.options(**SUCCESS_MARKER_OPTIONS, ignoreNullFields=False).json(
            f"{self.path}/{timestamp}"
        )
        self._marker().write({"begun": timestamp, "complete": timestamp})
        return timestamp

    def stamps(self) -> Iterator[str]:
        """Return the timestamps of all snapshots, including incomplete ones, latest first."""
        return Location(self.spark, self.path).names("[0-9]" * 14)

    def read(self, timestamp: str) -> DataFrame:
        return self.spark.read.schema(self.schema).json(
            escape_glob(f"{self.path}/{timestamp}")
        )

    def latest(self) -> DataFrame:
        """Read the latest complete snapshot, or return an empty DataFrame if there is none."""
        timestamp = (self._marker().read() or {}).get("complete")
        return (
            self.read(timestamp) if timestamp else empty_table(self.spark, self.schema)
        )

    def _marker(self) -> Marker:
        return Marker(Location(self.spark, self.path), "_latest")
