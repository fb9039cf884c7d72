"""Jobs that update the shop's stored tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.joins import semi_join
from lakeloom.operators.merges import put_latest
from lakeloom.operators.projections import union_by_name
from lakeloom.operators.validation import cast_or_reject
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.plans.lineage import cached
from lakeloom.shop import kpis
from lakeloom.shop.files import ValidatedFiles, select_csv_lines
from lakeloom.shop.schemas import (
    DATASETS,
    ORDER_ITEMS,
    ORDERS,
    PROVENANCE_COLUMNS,
    PRODUCTS,
)
from lakeloom.shop.validation import StagingArea, count_valid_files, run_validation_job
from lakeloom.sources.datasets import read_folders
from lakeloom.sources.partitions import by_id_block, by_month
from lakeloom.sources.tables import BatchTable, KeyedTable

log = logging.getLogger(__name__)

_CONVERTED_ITEM_SCHEMA = "file_path string, line_no bigint, " + ", ".join(
    f"{name} {field_type.value}" for name, field_type in ORDER_ITEMS.numbers.items()
)


@dataclass(frozen=True)
class KpiRunResult:
    """The result of a single KPI job run."""

    admitted_files: dict[str, int]
    updated: bool = False
    # Order lines of this run's new or changed orders excluded for an unparseable order timestamp.
    undated_matches: int = 0


def category_table(spark: SparkSession, output: str) -> KeyedTable:
    path = f"{output}/category_wise_summary"
    return KeyedTable(
        spark, path, kpis.CATEGORY_SCHEMA, kpis.CATEGORY_KEY, by_month("order_date")
    )


def daily_table(spark: SparkSession, output: str) -> KeyedTable:
    path = f"{output}/daily_order_summary"
    return KeyedTable(
        spark, path, kpis.DAY_SCHEMA, kpis.DAY_KEY, by_month("order_date")
    )


def run_kpi_job(spark: SparkSession, landing: str, output: str) -> KpiRunResult:
    """Validate new shop files and update ``category_wise_summary`` and ``daily_order_summary``.

    Valid files stay pending until every dataset has received at least one. Dates affected by new
    files are then recomputed from all valid records, and the files are marked as processed only
    after both tables are written. Results therefore don't depend on how files are split across runs.
    """
    staging = StagingArea(spark, f"{output}/ready")
    valid_file_counts = run_validation_job(spark, landing, staging.root)

    # Processed files are recorded under the ID of the last validation batch included in the run.
    processed_files = BatchTable(spark, f"{output}/retired_files", "file_path string")
    first_pending_batch_id = processed_files.next_batch_id()
    next_batch_id = staging.verdicts.next_batch_id()
    if first_pending_batch_id == next_batch_id or not all(
        count_valid_files(staging.verdicts.read()).values()
    ):
        log.info("Nothing to do: no new file, or a dataset still has no admitted one")
        return KpiRunResult(valid_file_counts)

    orders, items, products = (
        staging.records(dataset).read(before=next_batch_id) for dataset in DATASETS
    )
    orders = kpis.with_order_date(orders)
    if first_pending_batch_id > 0:
        orders = _orders_to_recompute(staging, orders, first_pending_batch_id)
        items = semi_join(items, orders, ["order_id"])
    with cached(kpis.aggregate_sales(orders, items, products)) as sales:
        undated_count = kpis.count_undated_order_lines(sales)
        run_concurrently(
            spark,
            lambda: category_table(spark, output).merge(
                kpis.category_wise_summary(sales)
            ),
            lambda: daily_table(spark, output).merge(kpis.daily_order_summary(sales)),
        )
    processed_files.write(
        next_batch_id - 1,
        staging.verdicts.read(since=first_pending_batch_id).where("admitted"),
    )
    log.info(
        "Summaries updated; %d match(es) are left out for their order's time",
        undated_count,
    )
    return KpiRunResult(valid_file_counts, updated=True, undated_matches=undated_count)


def upsert_latest_orders(lines: DataFrame, path: str) -> KeyedTable:
    """Upsert the latest record for each order from the valid files into a table.

    Each record stores its provenance, so loads are idempotent and files can arrive in any order.
    """
    spark = lines.sparkSession
    table = KeyedTable(
        spark, path, ORDERS.schema, [ORDERS.key], by_id_block(ORDERS.key)
    )
    orders = ValidatedFiles.of(lines.where(ORDERS.owns_file())).admitted_records(ORDERS)
    table.merge(orders, put_latest, order=PROVENANCE_COLUMNS)
    return table


def convert_items(lines: DataFrame, output: str) -> None:
    """Cast the order items from all files, rejecting individual rows rather than entire files.

    Overwrites ``<output>/accepted`` with the typed rows and ``<output>/quarantine`` with the
    rejected rows, including their raw line and the failing column's name in ``rejected_for``.
    """
    raw_items = (
        select_csv_lines(lines, ORDER_ITEMS)
        .records(list(ORDER_ITEMS.numbers))
        .drop("modified_at")
    )
    is_rejected = F.col("rejected_for").isNotNull()
    with cached(cast_or_reject(raw_items, ORDER_ITEMS.numbers)) as validated_items:
        accepted = validated_items.where(~is_rejected).drop("line_text", "rejected_for")
        accepted.write.parquet(f"{output}/accepted", "overwrite")
        validated_items.where(is_rejected).write.parquet(
            f"{output}/quarantine", "overwrite"
        )


def read_converted_items(spark: SparkSession, output: str) -> DataFrame:
    """Read both the accepted and quarantined rows written by :func:`convert_items`."""
    folders = [f"{output}/accepted", f"{output}/quarantine"]
    return read_folders(
        spark, folders, f"{_CONVERTED_ITEM_SCHEMA}, rejected_for string"
    )


def _orders_to_recompute(
    staging: StagingArea, dated_orders: DataFrame, first_pending_batch_id: int
) -> DataFrame:
    """Return orders that are new or have a new item or product, plus all orders on those dates."""
    items = staging.records(ORDER_ITEMS)
    new_products = (
        staging.records(PRODUCTS)
        .read(since=first_pending_batch_id)
        .selectExpr("id AS product_id")
    )
    changes = [
        staging.records(ORDERS).read(since=first_pending_batch_id),
        items.read(since=first_pending_batch_id),
        semi_join(items.read(), new_products, ["product_id"]),
    ]
    changed_orders = semi_join(dated_orders, union_by_name(changes), ["order_id"])
    order_date = F.col("order_date")
    # Collects at most one value per calendar day, regardless of how many orders changed.
    affected_dates = [
        row.order_date for row in changed_orders.select(order_date).distinct().collect()
    ]
    return dated_orders.where(order_date.isin(affected_dates)).unionByName(
        changed_orders.where(order_date.isNull())
    )
