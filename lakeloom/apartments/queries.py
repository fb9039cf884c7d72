"""Apartment queries that replay the load snapshots archived in a data directory."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeloom.apartments import reports, star
from lakeloom.apartments.schemas import (
    ATTRIBUTES,
    DETAILS_SCHEMA,
    FACT_SCHEMA,
    LISTINGS,
    WATERMARK_COLUMNS,
    VIEWINGS,
)
from lakeloom.apartments.snapshots import get_latest_records, iter_snapshot_loads
from lakeloom.apartments.warehouse import Warehouse, run_warehouse_job
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.plans.lineage import create_scratch_dir
from lakeloom.sources.csv_files import load_csv, write_csv
from lakeloom.sources.datasets import Dataset, read_parquet

_SOURCES = (LISTINGS, ATTRIBUTES, VIEWINGS)


def apartment_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse job once per snapshot and return the viewings fact table."""
    return _get_loaded_warehouse(spark, data_dir).fact.read()


def rejected_viewings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw viewings rejected from the fact table, with their rejection reasons."""
    return _get_loaded_warehouse(spark, data_dir).rejected_viewings.read()


def raw_apartments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw listings after all incremental loads, each with its load timestamp."""
    warehouse = _create_temp_warehouse(spark)
    for load_time, sources in _iter_source_loads(spark, data_dir, LISTINGS):
        warehouse.load_listings(sources[LISTINGS.name], load_time)
    return warehouse.listings.read()


def raw_apartment_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw attributes after all full loads, including rows deleted at the source."""
    warehouse = _create_temp_warehouse(spark)
    for load_time, sources in _iter_source_loads(spark, data_dir, ATTRIBUTES):
        warehouse.load_attributes(sources[ATTRIBUTES.name], load_time)
    return warehouse.attributes.read().drop("loaded_at")


def raw_apartment_viewings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw viewings after all incremental loads."""
    return _load_raw_viewings(_create_temp_warehouse(spark), data_dir)


def raw_viewings_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw viewings loaded with a two-day lookback, which recovers most late arrivals."""
    return _load_raw_viewings(_create_temp_warehouse(spark, reports.LOOKBACK), data_dir)


def dim_apartments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the apartment dimension by merging changes after each load."""
    warehouse = _create_temp_warehouse(spark)
    previous_load_time = None
    for load_time, sources in _iter_source_loads(spark, data_dir, LISTINGS, ATTRIBUTES):
        run_concurrently(
            spark,
            partial(warehouse.load_listings, sources[LISTINGS.name], load_time),
            partial(warehouse.load_attributes, sources[ATTRIBUTES.name], load_time),
        )
        warehouse.merge_dim_apartments(loaded_after=previous_load_time)
        previous_load_time = load_time
    return warehouse.dim_apartments.read()


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension by inserting new viewers after each load."""
    warehouse = _create_temp_warehouse(spark)
    previous_load_time = None
    for load_time, sources in _iter_source_loads(spark, data_dir, VIEWINGS):
        warehouse.load_viewings(sources[VIEWINGS.name], load_time)
        warehouse.merge_dim_users(loaded_after=previous_load_time)
        previous_load_time = load_time
    return warehouse.dim_users.read()


def fact_apartment_viewings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the viewings fact table from the full log in a single load, with gapless ids."""
    listings, attributes, viewings = _read_snapshots(spark, data_dir)
    fact = star.rebuild_fact(
        viewings.withColumnRenamed("id", "apartment_id").drop("snapshot_date"),
        get_latest_records(listings.select("id", "price", "currency", "snapshot_date")),
        get_latest_records(attributes.select("id", "fee", "snapshot_date")),
    )
    table_path = create_scratch_dir(spark, "fact_apartment_viewings")
    fact.write.mode("overwrite").parquet(table_path)
    return read_parquet(spark, table_path, FACT_SCHEMA)


def attributes_csv_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all listing attributes to CSV and bulk load them, mapping columns by position."""
    export_dir = create_scratch_dir(spark, "attributes_csv")
    write_csv(ATTRIBUTES.read(spark, data_dir), export_dir)
    return load_csv(
        spark, export_dir, f"apartment_id bigint, {DETAILS_SCHEMA}, snapshot_date date"
    )


def missed_late_viewings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return viewings missed by incremental extraction, flagging those a two-day lookback recovers."""
    return reports.find_missed_viewings(VIEWINGS.read(spark, data_dir))


def viewing_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate source keys that make the fact table merge ambiguous."""
    return reports.find_key_conflicts(VIEWINGS.read(spark, data_dir))


def viewing_engagement_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewings, wishlist rates and asking prices by city."""
    return reports.compute_engagement_by_city(*_read_snapshots(spark, data_dir))


def apartment_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that violate each warehouse constraint."""
    return reports.build_constraint_report(*_read_snapshots(spark, data_dir))


def _read_snapshots(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [dataset.read(spark, data_dir) for dataset in _SOURCES]


def _iter_source_loads(
    spark: SparkSession, data_dir: str, *datasets: Dataset
) -> Iterator[tuple[datetime, dict[str, DataFrame]]]:
    return iter_snapshot_loads(
        {dataset.name: dataset.read(spark, data_dir) for dataset in datasets}
    )


def _get_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    output_dir = create_scratch_dir(spark, "apartment_warehouse")
    for load_time, sources in _iter_source_loads(spark, data_dir, *_SOURCES):
        run_warehouse_job(spark, sources, output_dir, load_time)
    return Warehouse(spark, output_dir)


def _create_temp_warehouse(
    spark: SparkSession, lookback: timedelta = timedelta(0)
) -> Warehouse:
    root = create_scratch_dir(spark, "apartment_warehouse")
    return Warehouse(spark, root, lookback, land_extracts=False)


def _load_raw_viewings(warehouse: Warehouse, data_dir: str) -> DataFrame:
    archive = VIEWINGS.read(warehouse.spark, data_dir)
    for load_time, sources in _iter_source_loads(warehouse.spark, data_dir, VIEWINGS):
        # Each row is archived in only one snapshot, so a lookback needs the cumulative source log.
        source_log = archive.where(archive.snapshot_date <= load_time.date()).drop(
            "snapshot_date"
        )
        warehouse.load_viewings(
            source_log if warehouse.lookback else sources[VIEWINGS.name], load_time
        )
    return warehouse.viewings.read().drop("loaded_at")
