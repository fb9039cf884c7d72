"""Validate landed files and stage the typed rows of the valid ones."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeloom.operators.csv_lines import get_modification_times
from lakeloom.operators.joins import semi_join
from lakeloom.operators.ranking import get_latest_per_key
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.session import configure
from lakeloom.shop.files import (
    ValidatedFiles,
    is_line_table,
    list_landed_files,
    read_landed_lines,
    read_landing,
)
from lakeloom.shop.schemas import DATASETS, VALIDATION_RESULT_SCHEMA, ShopDataset
from lakeloom.sources.datasets import read_parquet
from lakeloom.sources.landed_files import FILE_METADATA_SCHEMA
from lakeloom.sources.tables import BatchTable
from lakeloom.sources.text_files import LINES_SCHEMA

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingArea:
    """Staging tables for valid and rejected data. Each run adds one batch to every table."""

    spark: SparkSession
    root: str

    @property
    def verdicts(self) -> BatchTable:
        """Validation results. Written last, so a file is committed only once its rows are stored."""
        return BatchTable(self.spark, f"{self.root}/verdicts", VALIDATION_RESULT_SCHEMA)

    @property
    def deliveries(self) -> BatchTable:
        """Metadata of the landed files as of the batch that validated them."""
        return BatchTable(self.spark, f"{self.root}/deliveries", FILE_METADATA_SCHEMA)

    @property
    def rejected_files(self) -> BatchTable:
        schema = f"{LINES_SCHEMA}, missing_columns string, bad_columns string"
        return BatchTable(self.spark, f"{self.root}/rejected_files", schema)

    def records(self, dataset: ShopDataset) -> BatchTable:
        return BatchTable(self.spark, f"{self.root}/{dataset.name}", dataset.schema)

    def report(self) -> DataFrame:
        """Return the latest validation result for each file path."""
        schema = f"{VALIDATION_RESULT_SCHEMA}, batch_id bigint"
        validation_results = read_parquet(self.spark, self.verdicts.path, schema)
        return get_latest_per_key(validation_results, ["file_path"], ["batch_id"]).drop(
            "modified_at", "batch_id"
        )

    def store(self, batch_id: int, validated_files: ValidatedFiles) -> None:
        """Stage the rows of valid files and quarantine rejected files in full."""
        outputs = [
            (self.records(dataset), validated_files.admitted_records(dataset))
            for dataset in DATASETS
        ]
        outputs.append((self.rejected_files, validated_files.rejected_lines()))
        run_concurrently(
            self.spark, *(partial(table.write, batch_id, df) for table, df in outputs)
        )
        self.verdicts.write(batch_id, validated_files.verdicts)


def run_validation_job(spark: SparkSession, landing: str, ready: str) -> dict[str, int]:
    """Validate newly landed shop files and stage the rows of the valid ones.

    ``landing`` is the directory containing ``new/<dataset>/``, or a ``.parquet`` table of its lines.
    Each delivery is validated once; a modified file at an existing path counts as a new delivery.
    Rejected files are stored in full with their rejection reasons. Returns the number of valid
    files per dataset.
    """
    staging = StagingArea(configure(spark), ready)
    batch_id = staging.verdicts.next_batch_id()
    validated_files = ValidatedFiles.of(
        _read_unvalidated_lines(staging, landing, batch_id)
    )
    if not validated_files.verdicts.isEmpty():
        staging.store(batch_id, validated_files)
    valid_file_counts = count_valid_files(validated_files.verdicts)
    log.info("Admitted files: %s", valid_file_counts)
    return valid_file_counts


def count_valid_files(validation_results: DataFrame) -> dict[str, int]:
    """Count the valid files for each dataset."""
    counts = dict(
        validation_results.where("admitted").groupBy("dataset").count().collect()
    )
    return {dataset.name: counts.get(dataset.name, 0) for dataset in DATASETS}


def _read_unvalidated_lines(
    staging: StagingArea, landing: str, batch_id: int
) -> DataFrame:
    """Read the lines of deliveries that were not validated in any batch before ``batch_id``."""
    if not is_line_table(landing):
        files = list_landed_files(
            staging.spark, landing, staging.deliveries.read(before=batch_id)
        )
        staging.deliveries.write(batch_id, files.listing)
        return read_landed_lines(files)
    lines = read_landing(staging.spark, landing)
    if batch_id == 0:
        return lines
    previous_results = staging.verdicts.read(before=batch_id)
    new_files = get_modification_times(lines).join(
        previous_results, ["file_path", "modified_at"], "left_anti"
    )
    return semi_join(lines, new_files, ["file_path"])
