"""Shop queries over the landed lines in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.operators.csv_lines import infer_schemas
from lakeloom.plans.lineage import create_scratch_dir
from lakeloom.shop import files, jobs, kpis
from lakeloom.shop.schemas import DATASETS, LANDED_LINES, ORDERS, is_csv
from lakeloom.shop.validation import StagingArea, run_validation_job


def shop_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid files and return the validation result for every landed CSV file."""
    staging_dir = create_scratch_dir(spark, "shop_ready")
    run_validation_job(spark, LANDED_LINES.path(data_dir), staging_dir)
    return StagingArea(spark, staging_dir).report()


def shop_kpi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPI job end to end and return the stored category summary."""
    output = create_scratch_dir(spark, "shop_kpis")
    jobs.run_kpi_job(spark, LANDED_LINES.path(data_dir), output)
    return jobs.category_table(spark, output).read()


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order item to its order and product category."""
    return kpis.order_lines(*_read_valid_records(spark, data_dir))


def category_wise_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, average item price and return rate per day and category."""
    return kpis.category_wise_summary(_load_sales(spark, data_dir))


def daily_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, revenue, items sold, return rate and unique customers per day."""
    return kpis.daily_order_summary(_load_sales(spark, data_dir))


def return_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the categories whose return rate exceeds the overall rate for the same day."""
    return kpis.return_rate_alerts(_load_sales(spark, data_dir))


def shop_readiness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day's delivery has a valid file for every dataset."""
    return files.check_readiness(LANDED_LINES.read(spark, data_dir))


def shop_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's schema from all of its rows to expose schema drift."""
    return infer_schemas(LANDED_LINES.read(spark, data_dir).where(is_csv()))


def shop_orders_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all order files, including invalid ones, by column name, keeping values as strings."""
    return files.union_raw_orders(LANDED_LINES.read(spark, data_dir))


def shop_latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each dataset's most recently modified file."""
    return files.get_latest_file_records(LANDED_LINES.read(spark, data_dir))


def shop_timestamp_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order timestamp both leniently and strictly."""
    return files.parse_order_times(LANDED_LINES.read(spark, data_dir))


def shop_orders_put_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the orders and return each order's latest record with its source file."""
    path = create_scratch_dir(spark, "shop_orders")
    table = jobs.upsert_latest_orders(LANDED_LINES.read(spark, data_dir), path)
    return table.read().select(*ORDERS.required, "file_path")


def shop_cast_or_reject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the order items and return both the accepted and quarantined rows."""
    output = create_scratch_dir(spark, "shop_items")
    jobs.convert_items(LANDED_LINES.read(spark, data_dir), output)
    return jobs.read_converted_items(spark, output)


def _read_valid_records(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    validated_files = files.ValidatedFiles.of(LANDED_LINES.read(spark, data_dir))
    return [validated_files.admitted_records(dataset) for dataset in DATASETS]


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, items, products = _read_valid_records(spark, data_dir)
    return kpis.aggregate_sales(kpis.with_order_date(orders), items, products)
