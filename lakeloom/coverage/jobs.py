"""Jobs that write coverage readings and their windowed aggregations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.coverage.measures import OUTPUTS, WindowedAggregation
from lakeloom.coverage.readings import (
    READING_SCHEMA,
    RECORDS,
    normalize_group_key,
    parse_readings,
)
from lakeloom.errors import InvalidInput
from lakeloom.operators.projections import union_by_name
from lakeloom.sources.catalog import (
    register_folder,
    discover_partitions,
    backing_table_name,
    qualify_table_name,
)
from lakeloom.sources.datasets import parse_schema
from lakeloom.sources.filesystem import Location
from lakeloom.sources.partitions import with_safe_partition_values
from lakeloom.streaming.records import StreamSource, open_lines, open_stream
from lakeloom.streaming.runs import await_all, run_append, start_append

TRIGGER_INTERVAL = "20 seconds"

ARCHIVE_SCHEMA = f"arrived_at timestamp, {READING_SCHEMA}, full_postal_code string"
ARCHIVE_PARTITIONS = ("partition_hour", "postal_code")


def run_monitor_job(
    spark: SparkSession,
    source: StreamSource,
    output: str,
    checkpoint: str,
    event_date: date | None = None,
    continuous: bool = False,
    database: str | None = None,
    json_lines: bool = False,
    outputs: Sequence[WindowedAggregation] = OUTPUTS,
) -> None:
    """Append each closed window exactly once to a partitioned Parquet directory per output.

    The job runs until all available data is processed or, if ``continuous``, until it is stopped.
    Each output has its own checkpoint and is registered in the catalog under its name. With
    ``json_lines``, the source contains text files of raw phone payloads instead of Parquet records.
    """
    records_df = (
        open_lines(spark, source) if json_lines else open_stream(spark, source, RECORDS)
    )
    with ExitStack() as stack:
        queries = []
        for agg in outputs:
            windows_df = with_safe_partition_values(
                agg.compute(records_df, event_date), agg.keys[0]
            )
            query = start_append(
                # Window state is hash-partitioned; repartition to write one file per directory.
                windows_df.repartition(*agg.partition_by),
                f"{output}/{agg.name}",
                f"{checkpoint}/{agg.name}",
                agg.partition_by,
                TRIGGER_INTERVAL if continuous else None,
            )
            stack.callback(query.stop)
            queries.append(query)
        for agg in outputs if continuous else ():
            register_window_output(spark, output, agg, database)
        await_all(queries)
    for agg in outputs:
        register_window_output(spark, output, agg, database)


def register_window_output(
    spark: SparkSession,
    output: str,
    which: WindowedAggregation,
    database: str | None = None,
) -> str:
    """Register an output in the catalog with all windows written so far; return the table name."""
    name = qualify_table_name(database, which.name)
    folder = f"{output}/{which.name}"
    if not Location(spark, folder).exists():
        raise InvalidInput(f"The coverage monitor has not written to {folder}")
    storage_schema = f"{which.schema}, full_{which.keys[0]} string"
    register_folder(spark, name, folder, storage_schema, which.partition_by)
    return name


def read_dashboard_tables(
    spark: SparkSession, output: str, database: str | None = None
) -> dict[str, DataFrame]:
    """Return the latest stored rows of each output, keyed by name. Each call picks up new data."""
    table_names = (
        register_window_output(spark, output, agg, database) for agg in OUTPUTS
    )
    return {
        agg.name: agg.latest(spark.table(name))
        for agg, name in zip(OUTPUTS, table_names)
    }


def union_outputs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all outputs, adding each one's last key as ``label``, first measure as ``measure``."""
    return union_by_name(
        tables[agg.name].withColumns(
            {
                "output_name": F.lit(agg.name),
                "label": F.col(agg.keys[-1]),
                "measure": F.col(next(iter(agg.measure_types))).cast("double"),
            }
        )
        for agg in OUTPUTS
    )


def run_parse_job(
    spark: SparkSession,
    source: StreamSource,
    table: str,
    checkpoint: str,
    event_date: date | None = None,
    interval: str | None = None,
) -> None:
    """Parse each stream record into a typed row and append it to ``table``."""
    readings_df = parse_readings(
        open_stream(spark, source, RECORDS, in_any_order=True), event_date
    )
    run_append(
        readings_df.to(parse_schema(READING_SCHEMA)), table, checkpoint, interval
    )


def archive_readings(
    records: DataFrame, folder: str, event_date: date | None = None
) -> None:
    """Append readings with an event time to ``folder``, partitioned by hour and postal code."""
    readings_df = parse_readings(records, event_date).where(
        F.col("event_time").isNotNull()
    )
    normalized_df = readings_df.withColumn(
        "postal_code", normalize_group_key("postal_code")
    )
    rebalanced_df = with_safe_partition_values(normalized_df, "postal_code").hint(
        "rebalance", *ARCHIVE_PARTITIONS
    )
    rebalanced_df.write.mode("append").partitionBy(*ARCHIVE_PARTITIONS).parquet(folder)


def register_archive(spark: SparkSession, name: str, folder: str) -> None:
    """Register an archive directory as the table ``name``."""
    register_folder(spark, name, folder, ARCHIVE_SCHEMA, ARCHIVE_PARTITIONS)


def summarize_archive_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Return the reading count and arrival time range per partition of a registered archive.

    Partitions added since registration are discovered first.
    """
    discover_partitions(spark, backing_table_name(name))
    return (
        spark.table(name)
        .groupBy(*ARCHIVE_PARTITIONS)
        .agg(
            F.count("*").alias("readings"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
