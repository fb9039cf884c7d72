"""Exactly-once ingestion of files from a landing directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from lakeloom.sources.landed_files import FILE_METADATA_SCHEMA, LandedFiles
from lakeloom.sources.tables import BatchTable


@dataclass(frozen=True)
class FileBatch:
    """The files to process in a single run."""

    batch_id: int
    files: LandedFiles


class Inbox:
    """A landing directory with a ledger of processed files.

    A job writes its output under the batch's ``batch_id`` and calls :meth:`retire` last. If it
    fails before that, the next run gets the same files and batch ID and overwrites the partial
    output. Processed files are recorded in the ledger rather than moved, so several jobs can share
    a directory and a crash cannot lose a file during archiving. A file with an already processed
    name but a different size or modification time is treated as new.
    """

    def __init__(
        self, spark: SparkSession, folder: str, ledger_path: str, pattern: str = "*"
    ):
        self.spark = spark
        self.folder = folder
        self.pattern = pattern
        self.ledger = BatchTable(spark, ledger_path, FILE_METADATA_SCHEMA)

    def pending(self) -> FileBatch:
        """Return the unprocessed files as the next batch."""
        batch_id = self.ledger.next_batch_id()
        processed_df = self.ledger.read(before=batch_id) if batch_id else None
        return FileBatch(
            batch_id,
            LandedFiles.below(self.spark, self.folder, self.pattern, processed_df),
        )

    def retire(self, batch: FileBatch) -> None:
        self.ledger.write(batch.batch_id, batch.files.listing)
