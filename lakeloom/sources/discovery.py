"""Discover existing output tables and register them in a new session's catalog."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from lakeloom.errors import InvalidInput
from lakeloom.session import configure
from lakeloom.sources.catalog import register_folder, qualify_table_name, get_schema_ddl
from lakeloom.sources.filesystem import Location, escape_glob
from lakeloom.sources.tables import KeyedTable


def register_output_tables(
    spark: SparkSession, output: str, database: str | None = None
) -> list[str]:
    """Register each table directory directly under ``output`` by name, and return the table names.

    Schemas are inferred from the files. No data is copied or modified. Registering the tables again
    picks up any data written since.
    """
    root = Location(configure(spark), output)
    entries = sorted(
        entry for entry in root.names() if re.fullmatch(r"\w+", entry, re.ASCII)
    )
    locations = {qualify_table_name(database, entry): root / entry for entry in entries}
    registered = [
        name
        for name, location in locations.items()
        if _register_if_table(name, location)
    ]
    if not registered:
        raise InvalidInput(f"There is no table in {output}")
    return registered


def _register_if_table(table_name: str, location: Location) -> bool:
    """Register a directory if it contains a table, and return whether it was registered."""
    if keyed_table := KeyedTable.found_at(location.spark, location.path, table_name):
        keyed_table.declare()
        return True
    leaf_dir, partition_keys = location, []
    while partition := next(leaf_dir.names("*=*"), None):
        leaf_dir, partition_keys = leaf_dir / partition, [
            *partition_keys,
            partition.partition("=")[0],
        ]
    if not (file_name := next(leaf_dir.names("part-*.parquet"), None)):
        return False
    # Read partition values as strings to preserve leading zeros in codes such as 07.
    partition_fields = (
        f"{key} {'bigint' if key == 'batch_id' else 'string'}" for key in partition_keys
    )
    data_schema = get_schema_ddl(
        location.spark.read.parquet(escape_glob((leaf_dir / file_name).path))
    )
    register_folder(
        location.spark,
        table_name,
        location.path,
        ", ".join([data_schema, *partition_fields]),
        partition_keys,
    )
    return True
