"""Read the shop's landed files as a single table of lines, then validate and profile them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.times import lenient_time, strict_time
from lakeloom.operators.csv_lines import CsvLines, get_modification_times
from lakeloom.operators.joins import lookup_join, materialize_lookup
from lakeloom.operators.ranking import get_latest_per_key
from lakeloom.shop.schemas import (
    DATASETS,
    LANDED_LINES,
    ORDERS,
    PROVENANCE_COLUMNS,
    ShopDataset,
    dataset_name,
    has_dataset,
    is_csv,
)
from lakeloom.sources.landed_files import LandedFiles
from lakeloom.sources.text_files import read_lines


def is_line_table(landing: str) -> bool:
    """Return whether the path is a ``.parquet`` table of lines rather than a landing directory."""
    return landing.rstrip("/").endswith(".parquet")


def list_landed_files(
    spark: SparkSession, landing: str, processed_files: DataFrame | None = None
) -> LandedFiles:
    """List the CSV files under ``<landing>/new``, excluding deliveries in ``processed_files``."""
    return LandedFiles.below(spark, f"{landing}/new", "*.csv", processed_files)


def read_landed_lines(files: LandedFiles) -> DataFrame:
    return read_lines(files).withColumn(
        "file_path", F.concat(F.lit("new/"), "file_path")
    )


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Read lines from the CSV files under ``<landing>/new`` or a ``.parquet`` table of lines."""
    if is_line_table(landing):
        return LANDED_LINES.read_at(spark, landing)
    return read_landed_lines(list_landed_files(spark, landing))


def select_csv_lines(lines: DataFrame, dataset: ShopDataset) -> CsvLines:
    """Select the lines of all of a dataset's CSV files, including invalid files."""
    return CsvLines.of(lines.where(dataset.owns_file() & is_csv()))


@dataclass(frozen=True)
class ValidatedFiles:
    """The datasets' CSV files and the validation result for each file.

    A file is valid (``admitted``) if it has every required column, all required integer fields
    contain integers, and all required number fields are numeric or empty. Otherwise the entire file
    is rejected.
    """

    landed: CsvLines
    verdicts: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> ValidatedFiles:
        """Validate files eagerly. Column lists in the results are sorted and comma-separated."""
        csv_lines = CsvLines.of(lines.where(has_dataset() & is_csv()))
        error_columns = {
            name: F.array_join(name, ",") for name in ("missing_columns", "bad_columns")
        }
        return cls(
            csv_lines,
            materialize_lookup(_validate_files(csv_lines).withColumns(error_columns)),
        )

    def admitted_records(self, dataset: ShopDataset) -> DataFrame:
        """Return the typed records from a dataset's valid files."""
        dataset_lines = self.landed.where(dataset.owns_file())
        raw_records = dataset_lines.records(
            list(dataset.columns), among=self.verdicts.where("admitted")
        )
        # Field formats have already been validated, so a plain cast is sufficient.
        casts = {
            name: F.col(name).try_cast(field_type.value)
            for name, field_type in dataset.numbers.items()
        }
        return raw_records.withColumns(casts).select(
            *dataset.columns, *PROVENANCE_COLUMNS
        )

    def rejected_lines(self) -> DataFrame:
        """Return every line of the rejected files, with the file's rejection reasons."""
        rejected = self.verdicts.where(~F.col("admitted"))
        reasons = rejected.select("file_path", "missing_columns", "bad_columns")
        return lookup_join(self.landed.lines, reasons, ["file_path"])


def check_readiness(lines: DataFrame) -> DataFrame:
    """Count files per day and dataset, and flag days when every dataset received a valid file."""

    def count_files(dataset: ShopDataset) -> Column:
        in_dataset = F.col("dataset") == dataset.name
        return F.struct(
            F.lit(dataset.name).alias("dataset"),
            F.count_if(in_dataset).alias("files"),
            F.count_if(in_dataset & F.col("has_text")).alias("non_empty_files"),
            F.count_if(in_dataset & is_csv() & F.col("admitted")).alias(
                "admitted_files"
            ),
        )

    validation_results = _validate_files(CsvLines.of(lines.where(has_dataset())))
    files_by_date = validation_results.groupBy(
        F.to_date("modified_at").alias("delivery_date")
    )
    daily_counts = files_by_date.agg(
        F.array(*map(count_files, DATASETS)).alias("tallies")
    )
    run_allowed = F.array_min("tallies.admitted_files") > 0
    return daily_counts.select(
        "delivery_date", F.inline("tallies"), run_allowed.alias("run_allowed")
    )


def get_latest_file_records(lines: DataFrame) -> DataFrame:
    """Return the data lines and record keys of each dataset's most recently modified file."""
    files = get_modification_times(lines.where(has_dataset())).withColumn(
        "dataset", dataset_name()
    )
    latest_files = get_latest_per_key(files, ["dataset"], ["modified_at", "file_path"])
    # Collects only one path per dataset. Filtering on them lets the scan skip other files' text.
    paths = [row.file_path for row in latest_files.collect()]
    latest_lines = CsvLines.of(lines.where(F.col("file_path").isin(paths)))
    key = F.coalesce(
        *(F.when(dataset.owns_file(), F.col(dataset.key)) for dataset in DATASETS)
    )
    return latest_lines.records(sorted({dataset.key for dataset in DATASETS})).select(
        dataset_name().alias("dataset"),
        "file_path",
        "line_no",
        key.alias("record_key"),
        "line_text",
    )


def union_raw_orders(lines: DataFrame) -> DataFrame:
    """Union all order files, including invalid ones, by column name, keeping values as strings."""
    raw_orders = select_csv_lines(lines, ORDERS).records(list(ORDERS.columns))
    return raw_orders.select("file_path", "line_no", *ORDERS.columns)


def parse_order_times(lines: DataFrame) -> DataFrame:
    """Parse order timestamps leniently and strictly. KPIs omit orders that fail strict parsing."""
    created_at = F.col("created_at")
    return union_raw_orders(lines).select(
        "file_path",
        "line_no",
        "created_at",
        lenient_time(created_at).alias("lenient_time"),
        strict_time(created_at).alias("strict_time"),
    )


def _validate_files(csv_lines: CsvLines) -> DataFrame:
    """Validate all datasets together. Relies on shared column names having the same type."""
    field_types = {
        name: field_type
        for dataset in DATASETS
        for name, field_type in dataset.required.items()
    }
    required_columns = (
        F.when(dataset.owns_file(), F.lit(list(dataset.required)))
        for dataset in DATASETS
    )
    return csv_lines.check(field_types, F.coalesce(*required_columns)).withColumn(
        "dataset", dataset_name()
    )
