"""Streaming jobs for web clickstream records."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.plans.concurrency import run_concurrently
from lakeloom.plans.lineage import cached
from lakeloom.sources.csv_files import load_csv, write_csv
from lakeloom.sources.datasets import create_small_dataframe
from lakeloom.sources.tables import BatchTable
from lakeloom.streaming.records import StreamSource, open_stream
from lakeloom.streaming.runs import require_checkpoint, run_append, run_batches
from lakeloom.web import events

log = logging.getLogger(__name__)

TRANSFORM_RESULT_SCHEMA = "record_id string, result string, data string"
_COUNTS_SCHEMA = "delivered bigint, failed bigint"


@dataclass(frozen=True)
class EventSink:
    """Output tables and staging path for the delivery job's micro-batches."""

    events: BatchTable
    errors: BatchTable
    counts: BatchTable
    staging: str

    @classmethod
    def at(
        cls, spark: SparkSession, table: str, errors: str, checkpoint: str
    ) -> EventSink:
        return cls(
            BatchTable(spark, table, events.EVENT_SCHEMA),
            BatchTable(spark, errors, events.DEAD_LETTER_SCHEMA),
            BatchTable(spark, f"{checkpoint}/batch_counts", _COUNTS_SCHEMA),
            f"{checkpoint}/staging",
        )

    def deliver(self, records: DataFrame, batch_id: int) -> None:
        """Idempotently write each record in a batch to either the events or the errors table."""
        spark = self.events.spark
        # Only failed records need their raw data. Dropping it for the rest halves the cache size.
        failed_data = F.when(F.col("reason").isNotNull(), F.col("data"))
        with cached(events.decode(records).withColumn("data", failed_data)) as decoded:
            total_count, failed_count = decoded.agg(
                F.count("*"), F.count("reason")
            ).first()
            counts = {"delivered": total_count - failed_count, "failed": failed_count}
            run_concurrently(
                spark,
                lambda: self._load(events.extract_text_events(decoded), batch_id),
                lambda: self.errors.write(batch_id, events.get_dead_letters(decoded)),
                lambda: self.counts.write(
                    batch_id, create_small_dataframe(spark, [counts], _COUNTS_SCHEMA)
                ),
            )
        log.info("Web batch %d: %s", batch_id, counts)

    def _load(self, text_events: DataFrame, batch_id: int) -> None:
        """Stage events as quoted CSV, the warehouse bulk-load format, then load those files."""
        write_csv(text_events, self.staging, quote_all=True)
        staged = load_csv(self.events.spark, self.staging, events.EVENT_TEXT_SCHEMA)
        self.events.write(batch_id, events.cast_events(staged))


def run_delivery_job(
    spark: SparkSession,
    source: StreamSource,
    table: str,
    errors: str,
    checkpoint: str,
    interval: str | None = None,
) -> EventSink:
    """Append enriched events to ``table`` and invalid records to ``errors``.

    Records are not deduplicated: each input record produces exactly one row across the two tables.
    """
    sink = EventSink.at(spark, table, errors, checkpoint)
    if not sink.events.is_blank():
        require_checkpoint(spark, f"{checkpoint}/stream", table)
    records = open_stream(spark, source, events.RECORDS, in_any_order=True)
    run_batches(records, sink.deliver, f"{checkpoint}/stream", interval)
    return sink


def run_transform_job(
    spark: SparkSession,
    source: StreamSource,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Append one result per record to ``table``: the event as a base64 CSV line, or a failure."""
    records = open_stream(spark, source, events.RECORDS, in_any_order=True)
    run_append(events.transform_records(records), table, checkpoint, interval)


def run_dead_letter_job(
    spark: SparkSession,
    source: StreamSource,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Append invalid records to ``table`` with their raw data and failure reason."""
    records = open_stream(spark, source, events.RECORDS, in_any_order=True)
    run_append(
        events.get_dead_letters(events.decode(records)), table, checkpoint, interval
    )
