"""Streaming jobs over the trip start and end streams.

Records are applied in sequence number order, regardless of their order in a batch's files. A batch
is rejected if it contains a record at or before the last sequence number of an earlier batch.
"""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.errors import InvalidInput, OutOfOrder
from lakeloom.operators.joins import semi_join
from lakeloom.operators.merges import anti_join
from lakeloom.operators.payloads import JSON_COLUMNS
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.plans.lineage import cached, materialize
from lakeloom.plans.metrics import observe_metrics
from lakeloom.session import configure
from lakeloom.sources.filesystem import Location
from lakeloom.sources.key_index import KeyIndex
from lakeloom.sources.markers import Marker
from lakeloom.sources.partitions import Partitioning
from lakeloom.sources.snapshots import Snapshots
from lakeloom.sources.tables import BatchTable, KeyedTable
from lakeloom.streaming.records import StreamSource, open_lines, open_stream
from lakeloom.streaming.runs import require_checkpoint, run_append, run_batches
from lakeloom.taxi import records, reports, trips
from lakeloom.taxi.records import END, RECORDS, START

log = logging.getLogger(__name__)

# Trips with an invalid or implausible pickup date go to the null partition.
BY_PICKUP_DAY = Partitioning(
    "partition_day",
    "date",
    "try_cast(regexp_substr(pickup_date, '[12][0-9]{3}-[0-9]{2}-[0-9]{2}') AS date)",
)
_FIRST_START_SCHEMA = "trip_id string, first_start_no bigint"


class TripStore:
    """The trip table under ``root`` and the related tables maintained with it.

    Trips never expire, so they are stored in a table rather than in streaming state. The table is
    partitioned by pickup day: a batch rewrites only the affected days, and the fare report
    recomputes only those. An index maps each trip to its pickup day for partition pruning.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.trips = KeyedTable(
            spark,
            f"{root}/trip_details",
            trips.TRIP_SCHEMA,
            ["trip_id"],
            BY_PICKUP_DAY,
            tracked="sequence_no",
        )
        self.fare_reports = Snapshots(
            spark, f"{root}/fare_reports", reports.FARES_SCHEMA
        )
        self.set_aside = BatchTable(
            spark, f"{root}/set_aside", records.QUARANTINE_SCHEMA
        )
        self.counts = batch_counts_table(spark, root)
        index_schema = f"{_FIRST_START_SCHEMA}, pickup_date string"
        self._index = KeyIndex(spark, f"{root}/trip_index", index_schema, "trip_id")

    def details(self) -> DataFrame:
        """Return the current record for each trip."""
        return self.trips.read().select(*trips.DETAIL_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch of records. Its counts are written last and act as the commit marker."""
        if self.counts.has(batch_id):
            return
        with cached(records.parse(batch)) as parsed:
            index_entries = self._index.find(parsed, before=batch_id)
            classified = records.with_outcomes(
                parsed, records.find_early_ends(parsed, index_entries)
            )
            counts, totals = _count_and_check_order(classified, batch_id, self.root)
            tasks = [
                lambda: self.set_aside.write(batch_id, records.set_aside(classified))
            ]
            if totals["applied"]:
                tasks.append(
                    lambda: self._update(
                        index_entries, parsed, batch_id, totals["first_no"]
                    )
                )
            run_concurrently(self.spark, *tasks)
        self.counts.write(batch_id, counts)
        log.info("Taxi batch %d: %s", batch_id, totals)

    def refresh_fare_report(self, partitions: Collection[str] | None = None) -> str:
        """Publish a full fare report snapshot and return its version stamp.

        The given partitions of the trip table (all by default) are recomputed. Rows for the other
        partitions are carried over from the previous report.
        """
        fares = reports.daily_fares(self.trips.read(partitions))
        if partitions is not None:
            unchanged = self.fare_reports.latest().where(
                ~BY_PICKUP_DAY.label().isin(*partitions)
            )
            fares = fares.unionByName(unchanged)
        return self.fare_reports.publish(fares.hint("rebalance"))

    def _update(
        self,
        index_entries: DataFrame,
        parsed: DataFrame,
        batch_id: int,
        min_sequence_no: int,
    ) -> None:
        old_partitions = set()
        existing_trips = self.trips.read([])
        if not self.trips.is_blank():
            if self.trips.greatest() >= min_sequence_no:
                # A failed attempt already committed the trips; only the report may be stale.
                self.refresh_fare_report()
                return
            old_partitions = BY_PICKUP_DAY.labels_in(index_entries)
            existing_trips = semi_join(
                self.trips.read(old_partitions), index_entries, ["trip_id"]
            )
        changed_trips = materialize(trips.apply_batch(existing_trips, parsed))
        self._index.add(batch_id, changed_trips)
        self.refresh_fare_report(self.trips.move(changed_trips, old_partitions))


def run_trip_job(
    spark: SparkSession,
    source: StreamSource,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> TripStore:
    """Maintain one current record per trip and publish daily fares whenever trips change.

    Invalid records and orphan end events are quarantined, and counts are recorded for every batch.
    """
    return _upsert_trip_stream(
        open_stream(spark, source, RECORDS), output, checkpoint, interval
    )


def run_two_stream_job(
    spark: SparkSession,
    starts: str,
    ends: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> TripStore:
    """Run the trip job on raw records from two directories of JSON Lines files.

    Each line contains ``sequence_no`` and base64 ``data``. Undecodable lines are quarantined as is.
    """
    start_events = records.decode_envelopes(open_lines(spark, starts), START)
    end_events = records.decode_envelopes(open_lines(spark, ends), END)
    return _upsert_trip_stream(
        start_events.unionByName(end_events), output, checkpoint, interval
    )


def run_fare_report_job(spark: SparkSession, output: str) -> str:
    """Publish a snapshot of daily fares, fully recomputed from the stored trip table.

    The trip job refreshes the report automatically; use this for an on-demand report while that job
    is stopped. Returns the snapshot's version stamp.
    """
    store = TripStore(configure(spark), output)
    if store.trips.is_blank():
        raise InvalidInput(f"There are no trips in {store.trips.path}")
    return store.refresh_fare_report()


def run_quarantine_job(
    spark: SparkSession,
    source: StreamSource,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Append every malformed record to ``table``, with its first validation error."""
    parsed = records.parse(
        open_stream(spark, source, RECORDS, in_any_order=True), details=False
    )
    run_append(records.get_rejected_records(parsed), table, checkpoint, interval)


def run_metrics_job(
    spark: SparkSession,
    source: StreamSource,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Count the outcomes of taxi records as the trip job does, without storing the trips."""
    start_index = KeyIndex(
        spark, f"{output}/first_starts", _FIRST_START_SCHEMA, "trip_id"
    )
    if not batch_counts_table(spark, output).is_blank():
        require_checkpoint(spark, checkpoint, output)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            records.parse(batch, details=False).drop("payload", *JSON_COLUMNS)
        ) as parsed:
            index_entries = start_index.find(parsed, before=batch_id)
            classified = records.with_outcomes(
                parsed, records.find_early_ends(parsed, index_entries)
            )
            counts, totals = _count_and_check_order(classified, batch_id, output)
            new_starts = anti_join(
                records.get_first_starts(parsed), index_entries, ["trip_id"]
            )
            run_concurrently(
                spark,
                lambda: start_index.add(batch_id, new_starts),
                lambda: batch_counts_table(spark, output).write(batch_id, counts),
            )
        log.info("Taxi batch %d: %s", batch_id, totals)

    run_batches(open_stream(spark, source, RECORDS), count_batch, checkpoint, interval)


def batch_counts_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the table of per-batch hourly counts written by the trip job or the metrics job."""
    return BatchTable(spark, f"{output}/batch_counts", records.COUNTS_SCHEMA)


def read_stream_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Return record and outcome counts per stream and arrival hour, summed over all batches."""
    totals = (F.sum(name).alias(name) for name in ("records", *records.OUTCOMES))
    return (
        batch_counts_table(spark, output)
        .read()
        .groupBy("stream_name", "arrival_hour")
        .agg(*totals)
    )


def _upsert_trip_stream(
    stream: DataFrame, output: str, checkpoint: str, interval: str | None
) -> TripStore:
    store = TripStore(stream.sparkSession, output)
    if not store.counts.is_blank():
        require_checkpoint(store.spark, checkpoint, output)
    run_batches(stream, store.apply, checkpoint, interval)
    return store


def _count_and_check_order(
    classified: DataFrame, batch_id: int, output: str
) -> tuple[DataFrame, dict[str, int]]:
    """Return a batch's hourly counts and totals, and advance the sequence number high-water mark.

    Raises :class:`OutOfOrder` if a new batch starts at or below the high-water mark.
    """
    outcome_aggs = {name: F.zeroifnull(F.sum(name)) for name in records.OUTCOMES}
    range_aggs = {"first_no": F.min("first_no"), "last_no": F.max("last_no")}
    counts, observation = observe_metrics(
        records.hourly_counts(classified), **outcome_aggs, **range_aggs
    )
    counts = materialize(counts)
    totals = observation.get

    marker = Marker(Location(classified.sparkSession, output), "_sequence")
    progress = marker.read()
    if totals["last_no"] is not None and not (
        progress and progress["batch_id"] == batch_id
    ):
        if progress and totals["first_no"] <= progress["sequence_no"]:
            raise OutOfOrder(totals["first_no"], progress["sequence_no"])
        marker.write({"batch_id": batch_id, "sequence_no": totals["last_no"]})
    return counts, totals
