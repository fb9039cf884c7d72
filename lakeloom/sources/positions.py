"""Track the load position (high-water mark) of each source table."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.sources.datasets import read_parquet, create_small_dataframe
from lakeloom.sources.filesystem import Location

_ENTRY_SCHEMA = (
    "id string, load_column string, load_time timestamp, position_before timestamp, "
    "rows_extracted bigint, position_after timestamp"
)
_SCHEMA = f"table_name string, {_ENTRY_SCHEMA}"


@dataclass(frozen=True)
class LoadPosition:
    """A table's state after its latest load. ``load_time`` is ``None`` before the first load."""

    table_name: str
    id: str
    load_column: str | None
    load_time: datetime | None = None
    position_before: datetime | None = None
    rows_extracted: int = 0
    position_after: datetime | None = None

    def covers(self, load_time: datetime) -> bool:
        """Return whether a load at or after ``load_time`` has already completed."""
        return self.load_time is not None and self.load_time >= load_time

    def advanced(
        self, load_time: datetime, row_count: int, max_value: datetime | None
    ) -> LoadPosition:
        """Return the state after loading rows up to ``max_value``. The position never decreases."""
        high_water_mark = max(
            (value for value in (self.position_after, max_value) if value), default=None
        )
        return replace(
            self,
            load_time=load_time,
            position_before=self.position_after,
            rows_extracted=row_count,
            position_after=high_water_mark,
        )


@dataclass(frozen=True)
class LoadPositionTable:
    """A log with one row per table and completed load. A table's latest row is its position.

    The log is append-only and partitioned by table, so a write cannot corrupt an earlier position
    and tables can be loaded concurrently.
    """

    spark: SparkSession
    path: str

    def start(self, load_columns: Mapping[str, str | None]) -> None:
        """Register any untracked tables with their load columns and generated IDs."""
        new_entries = [
            asdict(LoadPosition(name, str(uuid.uuid4()), column))
            for name, column in load_columns.items()
            if not any(Location(self.spark, self._folder(name)).names("*.parquet"))
        ]
        if new_entries:
            writer = create_small_dataframe(
                self.spark, new_entries, _SCHEMA
            ).write.partitionBy("table_name")
            writer.mode("append").parquet(self.path)

    def get(self, table_name: str) -> LoadPosition:
        entries_df = read_parquet(self.spark, self._folder(table_name), _ENTRY_SCHEMA)
        latest = (
            entries_df.orderBy(F.desc_nulls_last("load_time"))
            .limit(1)
            .toArrow()
            .to_pylist()
        )
        if not latest:
            raise KeyError(f"{self.path} has no position for table {table_name}")
        return LoadPosition(table_name, **latest[0])

    def save(self, position: LoadPosition) -> None:
        entry_df = create_small_dataframe(self.spark, [asdict(position)], _ENTRY_SCHEMA)
        entry_df.write.mode("append").parquet(self._folder(position.table_name))

    def history(self) -> DataFrame:
        """Return the completed loads of all tables."""
        return read_parquet(self.spark, self.path, _SCHEMA).where(
            F.col("load_time").isNotNull()
        )

    def _folder(self, table_name: str) -> str:
        return f"{self.path}/table_name={table_name}"
