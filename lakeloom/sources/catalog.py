"""Register Parquet directories in the catalog so they can be queried by name in SQL."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from lakeloom.operators.projections import quoted_name
from lakeloom.sources.datasets import empty_table, parse_schema
from lakeloom.sources.filesystem import STREAM_METADATA_DIR, Location
from lakeloom.sources.partitions import original_values_sql


def qualify_table_name(database: str | None, table: str) -> str:
    """Qualify the table name with ``database``, or leave it unqualified for the current database."""
    for part in (table, database) if database else (table,):
        if not re.fullmatch(r"\w+", part):
            raise ValueError(f"{part!r} is not a name for a table or database")
    return f"{database}.{table}" if database else table


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Register ``path`` as the external table ``name``, unless a matching definition exists.

    Creates the directory and database if missing. An existing table with a different definition is
    replaced only if it is also external, since dropping a managed table would delete its files.
    """
    database, _, table = name.rpartition(".")
    database = database or spark.catalog.currentDatabase()
    name = qualify_table_name(database, table)
    location = Location(spark, path)
    location.create_folder()

    if spark.catalog.tableExists(name):
        existing = json.loads(
            spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
        )
        if existing["type"] != "EXTERNAL":
            raise ValueError(f"{name} already exists and is not an external table")
        if (
            location.uri() in (existing["location"], unquote(existing["location"]))
            and existing.get("partition_columns", []) == list(partition_by)
            and dict(spark.table(name).dtypes)
            == dict(empty_table(spark, schema).dtypes)
        ):
            return
        spark.sql(f"DROP TABLE {name}")

    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    create_sql = (
        f"CREATE TABLE {name} ({schema}) USING parquet {partition_clause} LOCATION"
    )
    if (location / STREAM_METADATA_DIR).exists():
        # Creating the table directly on streaming output would override the declared partition
        # column types with inferred ones.
        spark.sql(
            f"{create_sql} {_quote_sql_literal((location / STREAM_METADATA_DIR).uri())}"
        )
        spark.sql(
            f"ALTER TABLE {name} SET LOCATION {_quote_sql_literal(location.uri())}"
        )
    else:
        spark.sql(f"{create_sql} {_quote_sql_literal(location.uri())}")


def discover_partitions(spark: SparkSession, name: str) -> None:
    """Discover the partitions and files added to a partitioned table's directory."""
    spark.catalog.recoverPartitions(name)


def register_folder(
    spark: SparkSession,
    name: str,
    path: str,
    schema: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Register a directory as ``name`` and refresh it to reflect the current contents.

    If a partition column was encoded by ``with_safe_partition_values``, ``name`` is a view that
    restores the original values.
    """
    columns = parse_schema(schema).names
    encoded_key = next((key for key in partition_by if f"full_{key}" in columns), None)
    table = backing_table_name(name) if encoded_key else name
    # A stream's metadata log lists its files and partitions, so the catalog need not track them.
    catalog_partition_by = (
        ()
        if Location(spark, f"{path}/{STREAM_METADATA_DIR}").exists()
        else partition_by
    )
    register_external_table(spark, table, path, schema, catalog_partition_by)
    if catalog_partition_by:
        discover_partitions(spark, table)
    spark.catalog.refreshTable(table)
    if encoded_key:
        view_columns = [column for column in columns if column != f"full_{encoded_key}"]
        declare_view(spark, name, original_values_sql(table, view_columns, encoded_key))


def publish(rows: DataFrame, name: str, path: str) -> None:
    """Overwrite a Parquet directory with ``rows`` and register it as the table ``name``."""
    rows.write.parquet(path, "overwrite")
    register_folder(rows.sparkSession, name, path, get_schema_ddl(rows))


def backing_table_name(name: str) -> str:
    """Return the backing table name for a view that hides the physical file layout."""
    return f"{name}_files"


def declare_view(spark: SparkSession, name: str, query: str, comment: str = "") -> None:
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT {_quote_sql_literal(comment)} AS {query}"
    )


def get_view_comment(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).description
        if spark.catalog.tableExists(name)
        else None
    )


def get_schema_ddl(rows: DataFrame) -> str:
    return ", ".join(
        f"{quoted_name(column)} {data_type}" for column, data_type in rows.dtypes
    )


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
