"""An index for looking up a micro-batch's keys in all earlier batches without a full scan."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.joins import semi_join
from lakeloom.operators.ranking import get_latest_per_key
from lakeloom.plans.lineage import materialize
from lakeloom.sources.datasets import empty_table, parse_schema, read_folders
from lakeloom.sources.filesystem import Location
from lakeloom.sources.markers import Marker

ROWS_PER_GROUP = 10_000
# Key limit for predicate pushdown. More keys would match most row groups, so a join is used.
MAX_PUSHED_KEYS = 5_000


@dataclass(frozen=True)
class KeyIndex:
    """A narrow index of the latest entry per key, stored as sorted Parquet with Bloom filters.

    Entries are stored in a few part directories, each more than twice the size of the next. Each
    batch is compacted with the parts that are not much larger than it, so the number of parts grows
    logarithmically. A batch never overwrites a part that is needed to replay it.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str

    def add(self, batch_id: int, entries_df: DataFrame) -> None:
        """Upsert a batch's entries, one per key. Replaying the last batch replaces its entries."""
        batch_id_col = F.lit(batch_id).cast("bigint")
        df = entries_df.to(parse_schema(self.schema)).withColumn(
            "batch_id", batch_id_col
        )
        previous_parts = self._parts(batch_id)
        row_count = df.count()
        retained_parts = dict(previous_parts)
        for part in sorted(previous_parts, key=previous_parts.get):
            if previous_parts[part] <= 2 * row_count:
                row_count += retained_parts.pop(part)
        if retained_parts != previous_parts:
            df = self._latest(
                df.unionByName(self._read(previous_parts.keys() - retained_parts))
            )

        options = {
            "parquet.block.row.count.limit": ROWS_PER_GROUP,
            f"parquet.bloom.filter.enabled#{self.key}": True,
            f"parquet.bloom.filter.expected.ndv#{self.key}": ROWS_PER_GROUP,
            # A row group is read if any of the pushed-down keys is a false positive.
            f"parquet.bloom.filter.fpp#{self.key}": 0.01 / MAX_PUSHED_KEYS,
        }
        new_part = next(
            part for part in map(str, count()) if part not in previous_parts
        )
        sorted_df = df.hint("rebalance", self.key).sortWithinPartitions(self.key)
        sorted_df.write.options(**options).parquet(
            f"{self.path}/part={new_part}", "overwrite"
        )
        self._marker().write(
            {
                "batch_id": batch_id,
                "before": previous_parts,
                "after": retained_parts | {new_part: row_count},
            }
        )

    def find(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the latest entry for each key in ``keys_df`` prior to batch ``before``."""
        if not (parts := self._parts(before)):
            return empty_table(self.spark, self.schema)
        keys = [
            key
            for (key,) in keys_df.select(self.key).distinct().take(MAX_PUSHED_KEYS + 1)
        ]
        if len(keys) > MAX_PUSHED_KEYS:
            matched_df = semi_join(self._read(parts), keys_df, [self.key])
        else:
            matched_df = self._read(parts).where(
                F.col(self.key).isin(*set(keys) - {None})
            )
        return materialize(self._latest(matched_df).drop("batch_id"))

    def _parts(self, before: int) -> dict[str, int]:
        """Map each part active prior to batch ``before`` to its row count before deduplication."""
        state = self._marker().read()
        return (
            state["after" if state["batch_id"] < before else "before"] if state else {}
        )

    def _read(self, parts: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/part={part}" for part in parts]
        return read_folders(self.spark, paths, f"{self.schema}, batch_id bigint")

    def _latest(self, entries_df: DataFrame) -> DataFrame:
        return get_latest_per_key(entries_df, [self.key], ["batch_id"])

    def _marker(self) -> Marker:
        return Marker(Location(self.spark, self.path), "_parts")
