"""Parquet tables that jobs maintain across runs. Each supports a single writer at a time."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import astuple, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.errors import InvalidInput
from lakeloom.operators.merges import replace_by_key
from lakeloom.operators.projections import quoted_name
from lakeloom.plans.lineage import materialize
from lakeloom.plans.metrics import observe_metrics
from lakeloom.sources.catalog import (
    register_external_table,
    declare_view,
    backing_table_name,
    get_view_comment,
)
from lakeloom.sources.datasets import parse_schema, read_folders, read_parquet
from lakeloom.sources.filesystem import SUCCESS_MARKER_OPTIONS, Location
from lakeloom.sources.markers import Marker
from lakeloom.sources.partitions import NULL_PARTITION, Partitioning

_MARKER, _SLOT = "_current", "partition_slot"


@dataclass(frozen=True)
class KeyedTable:
    """A partitioned table that is updated by merging rows on a key.

    A merge reads and rewrites only the affected partitions. Each partition has two slots, and a
    marker records which one is active. A merge writes to the inactive slots and commits by updating
    the marker last, so even after a failure readers see either the old or the new table in full.

    If ``name`` is set, the table is exposed to SQL as a view that is also updated atomically. The
    marker stores the high-water mark (all-time maximum) of the integer column ``tracked``.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partitioning: Partitioning
    name: str | None = None
    tracked: str | None = None

    @classmethod
    def found_at(
        cls, spark: SparkSession, path: str, name: str | None = None
    ) -> KeyedTable | None:
        """Open the keyed table at ``path`` for reading, or return None if there is none."""
        state = Marker(Location(spark, path), _MARKER).read()
        return state and cls(
            spark, path, state["schema"], (), Partitioning(*state["layout"]), name
        )

    def partitions(self) -> set[str]:
        """Return the labels of the stored partitions."""
        return set(self._state()["slots"])

    def is_blank(self) -> bool:
        """Return whether the table is empty."""
        return not self.partitions()

    def greatest(self) -> int | None:
        """Return the high-water mark of the ``tracked`` column without scanning the table."""
        return self._state()["greatest"]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing the files of the others.

        The result stays readable during the next merge, but not the one after it.
        """
        partition_paths = [
            f"{self.path}/{self.partitioning.folder(label)}/{_SLOT}={slot}"
            for label, slot in sorted(self._state()["slots"].items())
            if partitions is None or label in partitions
        ]
        return read_folders(self.spark, partition_paths, self.schema)

    def changes_in(self, source: DataFrame) -> DataFrame:
        """Return the new or changed rows of ``source``, whose keys must be unique.

        Merging only these rows rewrites less data.
        """
        if self.is_blank():
            return source
        source, affected = self._stage(source)
        return source.subtract(self.read(affected).select(*source.columns))

    def merge(
        self,
        source: DataFrame,
        merge_fn: Callable[..., DataFrame] = replace_by_key,
        **options: Any,
    ) -> None:
        """Merge ``source`` using a function such as those in :mod:`lakeloom.operators.merges`.

        A row's key must determine its partition; if the partition can change, use :meth:`move`.
        """
        affected: set[str] = set()
        if not self.is_blank():
            source, affected = self._stage(source)
            if not affected:
                return
        self.overwrite_partitions(
            merge_fn(self.read(affected), source, self.keys, **options), affected
        )

    def move(self, source: DataFrame, old_partitions: Collection[str]) -> set[str]:
        """Upsert rows by key, moving them out of ``old_partitions`` if their partition changed.

        Returns the partitions that were rewritten.
        """
        affected = set(old_partitions)
        if not self.is_blank():
            source, new_partitions = self._stage(source)
            affected |= new_partitions
        merged = replace_by_key(self.read(affected), source, self.keys)
        return self.overwrite_partitions(merged, affected)

    def overwrite_partitions(
        self, rows: DataFrame, extra_partitions: Collection[str] = ()
    ) -> set[str]:
        """Overwrite the partitions present in ``rows`` and clear any other ``extra_partitions``.

        Returns the labels of all overwritten or cleared partitions.
        """
        # After an earlier failure, a stale view may still point at the slots about to be written.
        self.declare()
        state = self._state()
        label_col = self.partitioning.label()
        slot_0_labels = [label for label, slot in state["slots"].items() if slot == 0]
        observed, observation = observe_metrics(
            self.partitioning.arrange(rows.to(parse_schema(self.schema))),
            labels=F.collect_set(label_col),
            greatest=F.greatest(
                F.max(self.tracked or F.lit(0)), F.lit(state["greatest"])
            ),
        )
        writer = observed.withColumn(
            _SLOT, label_col.isin(slot_0_labels).cast("int")
        ).write
        writer = writer.partitionBy(self.partitioning.name, _SLOT)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite"
        )

        retained_slots = {
            label: slot
            for label, slot in state["slots"].items()
            if label not in extra_partitions
        }
        written_slots = {
            label: int(label in slot_0_labels) for label in observation.get["labels"]
        }
        self._marker().write(
            state
            | {
                "slots": retained_slots | written_slots,
                "greatest": observation.get["greatest"],
            }
        )
        self.declare()
        return {*written_slots, *extra_partitions}

    def declare(self) -> None:
        """Sync the catalog view with the table's marker. Does nothing if the table has no name."""
        if not self.name:
            return
        state = self._state()
        version = (
            f"Version {state['version']} of {Location(self.spark, self.path).uri()}"
        )
        if get_view_comment(self.spark, self.name) == version:
            return
        partitioning = self.partitioning
        backing_table = backing_table_name(self.name)
        schema = (
            f"{self.schema}, {partitioning.name} {partitioning.data_type}, {_SLOT} int"
        )
        register_external_table(
            self.spark, backing_table, self.path, schema, [partitioning.name, _SLOT]
        )
        if state["slots"]:
            self.spark.catalog.recoverPartitions(backing_table)
        slot_expr = f"concat(coalesce(string({partitioning.name}), '{NULL_PARTITION}'), '/', {_SLOT})"
        active_slots = ", ".join(
            f"'{label}/{slot}'" for label, slot in state["slots"].items()
        )
        columns = ", ".join(
            [*map(quoted_name, parse_schema(self.schema).names), partitioning.name]
        )
        query = f"SELECT {columns} FROM {backing_table} WHERE {slot_expr} IN ({active_slots or 'NULL'})"
        declare_view(self.spark, self.name, query, version)

    def _stage(self, source: DataFrame) -> tuple[DataFrame, set[str]]:
        """Materialize the merge source and return it with the labels of the affected partitions.

        If the source were recomputed, a newly arrived row could overwrite an entire partition that
        the merge had not read.
        """
        observed, observation = observe_metrics(
            source, labels=F.collect_set(self.partitioning.label())
        )
        return materialize(observed), set(observation.get["labels"])

    def _state(self) -> dict[str, Any]:
        layout = list(astuple(self.partitioning))
        if not (state := self._marker().read()):
            if any(
                Location(self.spark, self.path).names(
                    f"{self.partitioning.folder()}/part-*"
                )
            ):
                raise InvalidInput(
                    f"{self.path} holds a table that was not written with slots"
                )
            return dict(
                version=0, schema=self.schema, layout=layout, slots={}, greatest=None
            )
        if state["layout"] != layout:
            raise InvalidInput(f"{self.path} is partitioned by {state['layout'][-1]}")
        return state

    def _marker(self) -> Marker:
        return Marker(Location(self.spark, self.path), _MARKER)


@dataclass(frozen=True)
class BatchTable:
    """A table that is appended to in numbered batches, with one directory per batch.

    Writes are idempotent: a replayed or retried batch overwrites its directory instead of adding
    duplicates. A partitioned table with an ``order`` is written as sorted files without a shuffle,
    which suits large batches that span few partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    partitioning: Partitioning | None = None
    order: Sequence[str] = ()

    def write(self, batch_id: int, rows: DataFrame) -> None:
        rows = rows.to(parse_schema(self.schema))
        if self.partitioning and self.order:
            writer = self.partitioning.sorted_writer(rows, self.order)
        else:
            writer = self.partitioning.writer(rows) if self.partitioning else rows.write
        writer = writer.options(
            **SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
        )
        writer.parquet(self.folder(batch_id).path, "overwrite")

    def read(
        self,
        since: int = 0,
        before: int | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a range of batches (all by default), optionally filtered to ``partitions``."""
        read_schema = f"{self.schema}, batch_id bigint"
        predicate = F.col("batch_id") >= since
        if before is not None:
            predicate &= F.col("batch_id") < before
        if partitions is not None:
            read_schema += f", {self.partitioning.name} string"
            predicate &= F.coalesce(self.partitioning.name, F.lit(NULL_PARTITION)).isin(
                *partitions
            )
        rows = read_parquet(self.spark, self.path, read_schema).where(predicate)
        return rows.to(parse_schema(self.schema))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch without listing the files of the others."""
        return read_parquet(self.spark, self.folder(batch_id).path, self.schema)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch was written completely."""
        return self.folder(batch_id).is_complete()

    def is_blank(self) -> bool:
        """Return whether the table has no batches, complete or partial."""
        return not any(Location(self.spark, self.path).names("batch_id=*"))

    def next_batch_id(self) -> int:
        """Return the ID following the last complete batch, or 0 if there is none."""
        batch_dirs = Location(self.spark, self.path).names("batch_id=*")
        batch_ids = sorted(
            (int(name.removeprefix("batch_id=")) for name in batch_dirs), reverse=True
        )
        return next((batch_id + 1 for batch_id in batch_ids if self.has(batch_id)), 0)

    def folder(self, batch_id: int) -> Location:
        return Location(self.spark, f"{self.path}/batch_id={batch_id}")
