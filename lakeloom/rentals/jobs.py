"""Rental jobs that read CSV files with headers, write Parquet tables and report on them.

The jobs read the ``rental_transactions``, ``users``, ``locations`` and ``vehicles`` directories
under the source path. Each run overwrites its outputs and registers them as tables named after
their directories. Malformed records go to a separate table with their file and rejection reason.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.errors import InvalidInput
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.plans.metrics import observe_metrics
from lakeloom.rentals import metrics, reports
from lakeloom.rentals.schemas import VEHICLE_SCHEMA
from lakeloom.session import configure
from lakeloom.sources.catalog import publish, qualify_table_name
from lakeloom.sources.discovery import register_output_tables
from lakeloom.sources.landed_csv import (
    CsvReadResult,
    union_rejected_records,
    read_csv_by_name,
)
from lakeloom.sources.landed_files import LandedFiles

log = logging.getLogger(__name__)

_CHARGE_SCHEMA = (
    "rental_start_time timestamp, rental_end_time timestamp, total_amount double"
)


def run_transaction_job(
    spark: SparkSession, source: str, output: str, database: str | None = None
) -> None:
    """Write the rental tables ``transaction_metrics`` and ``user_metrics``."""
    (rentals, users), rejected_df = _read(
        spark,
        source,
        rental_transactions=f"user_id bigint, {_CHARGE_SCHEMA}",
        users="user_id bigint",
    )
    tables = {
        "transaction_metrics": metrics.transaction_metrics(rentals, users),
        "user_metrics": metrics.user_metrics(rentals, users),
    }
    _publish_outputs(
        tables, rejected_df, "rejected_transaction_records", output, database
    )


def run_fleet_job(
    spark: SparkSession, source: str, output: str, database: str | None = None
) -> None:
    """Write the tables ``location_performance_metrics`` and ``vehicle_performance_metrics``."""
    (rentals, *dimensions), rejected_df = _read(
        spark,
        source,
        rental_transactions=f"vehicle_id bigint, pickup_location bigint, {_CHARGE_SCHEMA}",
        locations="location_id bigint",
        vehicles=VEHICLE_SCHEMA,
    )
    tables = {
        "location_performance_metrics": metrics.location_performance_metrics(
            rentals, *dimensions
        ),
        "vehicle_performance_metrics": metrics.vehicle_performance_metrics(
            rentals, *dimensions
        ),
    }
    _publish_outputs(tables, rejected_df, "rejected_fleet_records", output, database)


def run_report_job(
    spark: SparkSession, output: str, database: str | None = None
) -> DataFrame:
    """Return the union of the four reports, built from the stored outputs of both jobs.

    This can run in any later session. The outputs are registered as tables first, so callers can
    also query them with SQL afterwards.
    """
    registered_tables = register_output_tables(spark, output, database)
    table_names = [qualify_table_name(database, name) for name in reports.METRIC_TABLES]
    if missing := [name for name in table_names if name not in registered_tables]:
        raise InvalidInput(f"{output} lacks {', '.join(missing)}")
    return reports.union_reports(*map(spark.table, table_names))


def _read(
    spark: SparkSession, source: str, **schemas: str
) -> tuple[list[DataFrame], DataFrame]:
    """Return one DataFrame per input directory and the union of all rejected records."""

    def read_table(table_name: str) -> CsvReadResult:
        files = LandedFiles.below(spark, f"{source}/{table_name}", "*.csv")
        # Names and addresses may contain newlines. Rentals never do, so their files are splittable.
        return read_csv_by_name(
            files, schemas[table_name], multiline=table_name != "rental_transactions"
        )

    results = run_concurrently(
        configure(spark), *(partial(read_table, table_name) for table_name in schemas)
    )
    return [result.rows for result in results], union_rejected_records(
        dict(zip(schemas, results))
    )


def _publish_outputs(
    tables: Mapping[str, DataFrame],
    rejected_df: DataFrame,
    rejected_table_name: str,
    output: str,
    database: str | None,
) -> None:
    rejected_df, observation = observe_metrics(rejected_df, records=F.count("*"))
    writes = (
        partial(publish, df, qualify_table_name(database, name), f"{output}/{name}")
        for name, df in {**tables, rejected_table_name: rejected_df}.items()
    )
    run_concurrently(rejected_df.sparkSession, *writes)
    log.info("Wrote %s", " and ".join(tables))
    if observation.get["records"]:
        log.warning(
            "Set %d record(s) aside in %s",
            observation.get["records"],
            rejected_table_name,
        )
