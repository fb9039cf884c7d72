"""Job that imports a directory of CSV files with headers as a SQL table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lakeloom.session import configure
from lakeloom.sources.catalog import publish, qualify_table_name
from lakeloom.sources.landed_csv import read_csv_by_name
from lakeloom.sources.landed_files import LandedFiles


def run_import_job(
    spark: SparkSession,
    source: str,
    output: str,
    table_name: str,
    schema: str | None = None,
    latest: bool = False,
    multiline: bool = False,
    database: str | None = None,
) -> None:
    """Import a directory of CSV files with headers as a Parquet table registered in the catalog.

    Columns are matched by name across files. Without a ``schema``, types are inferred from all
    rows. With ``latest``, only the most recently modified file is read, which suits sources that
    deliver full snapshots. The table overwrites ``<output>/<table_name>``, and malformed records
    overwrite ``<output>/rejected_<table_name>``.
    """
    files = LandedFiles.below(configure(spark), source, "*.csv")
    result = read_csv_by_name(files.latest() if latest else files, schema, multiline)
    for name, df in {
        table_name: result.rows,
        f"rejected_{table_name}": result.rejected,
    }.items():
        publish(df, qualify_table_name(database, name), f"{output}/{name}")
