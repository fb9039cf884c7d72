"""Command-line interface with one subcommand per job.

Each command is a function whose first parameter is the SparkSession. Its remaining parameters
become CLI options, required unless they have a default, and its docstring becomes the help text.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from lakeloom.apartments import extraction, warehouse
from lakeloom.apartments.schemas import WATERMARK_COLUMNS
from lakeloom.coverage import jobs as coverage
from lakeloom.errors import InvalidInput
from lakeloom.music import jobs as music
from lakeloom.music import streams as music_streams
from lakeloom.plans.inspection import get_plan_text, scale_hazards
from lakeloom.rentals import jobs as rentals
from lakeloom.results import QUERIES
from lakeloom.session import build_session
from lakeloom.shop import jobs as shop
from lakeloom.shop.files import read_landing
from lakeloom.shop.validation import run_validation_job
from lakeloom.sources.database import Database
from lakeloom.sources.discovery import register_output_tables
from lakeloom.sources.imports import run_import_job
from lakeloom.sources.landed_csv import read_csv_by_name
from lakeloom.sources.landed_files import LandedFiles
from lakeloom.sources.partitions import ID_PARTITIONS, IDS_PER_BLOCK, by_id_block
from lakeloom.taxi import jobs as taxi
from lakeloom.web import jobs as web

log = logging.getLogger(__name__)

# argparse settings by parameter name. Unlisted parameters are not exposed and use their defaults.
OPTIONS = {
    "source": {"help": "the folder that the input arrives in"},
    "landing": {
        "help": "the folder that holds new/<dataset>/, or a .parquet table of its lines"
    },
    "songs": {"help": "the folder with the song catalogue as CSV"},
    "ready": {"help": "the folder for the rows of admitted files"},
    "output": {"help": "the folder to write to"},
    "table": {"help": "the folder of the table to keep up to date"},
    "errors": {"help": "the folder for records that cannot be processed"},
    "checkpoint": {
        "help": "the folder in which the stream remembers how far it has come"
    },
    "interval": {"help": "keep running, with a batch this often, such as '20 seconds'"},
    "continuous": {
        "action": "store_true",
        "help": "keep running, with a batch every 20 seconds",
    },
    "database": {
        "help": "the catalog database to declare tables in (default: the current one)"
    },
    "event_date": {
        "type": date.fromisoformat,
        "help": "the readings' day (default: by arrival)",
    },
    "load_time": {
        "type": datetime.fromisoformat,
        "help": "the time of the load (default: now)",
    },
    "load_type": {
        "choices": extraction.LOAD_TYPES,
        "help": "all rows, or only the new ones",
    },
    "lookback_hours": {
        "type": float,
        "help": "how far behind its positions a load starts again",
    },
    "ids_per_block": {
        "type": int,
        "help": "how many neighbouring ids share a partition",
    },
    "id_partitions": {
        "type": int,
        "help": "the most partitions of a table that is keyed by an id",
    },
    "starts": {"help": "the folder that the records of trip starts arrive in"},
    "ends": {"help": "the folder that the records of trip ends arrive in"},
    "json_lines": {
        "action": "store_true",
        "help": "read text files with one payload per line",
    },
    "multiline": {"action": "store_true", "help": "let quoted fields span lines"},
    "statement": {"help": "a SQL query (default: list the tables)"},
    "rows": {"type": int, "help": "how many rows to print"},
    "play_files": {"help": "the pattern of the play files' names, such as *.csv.gz"},
    "jdbc_url": {"help": "the address of the source database"},
    "jdbc_properties": {
        "type": Path,
        "help": "a JSON file with the user, password and the like",
    },
    "table_name": {"help": "the name of the table"},
    "schema": {
        "help": "the columns to take, such as 'id bigint, name string' (default: inferred)"
    },
    "latest": {
        "action": "store_true",
        "help": "take only the most recently modified file",
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "the folder with the input tables, each as <name>.parquet"},
}


def track_genre_listeners(
    spark: SparkSession,
    source: str,
    songs: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Update daily listen counts and approximate listener counts per genre from the play stream."""
    song_files = LandedFiles.below(spark, songs, "*.csv")
    catalogue = read_csv_by_name(
        song_files, "track_id string, track_genre string", multiline=True
    )
    if rejected_row := catalogue.rejected.first():
        raise InvalidInput(
            f"A song in {rejected_row.file_path} has {rejected_row.reason}"
        )
    music_streams.stream_genre_listeners(
        spark, source, catalogue.rows, table, checkpoint, interval
    )


def extract_apartments(
    spark: SparkSession,
    jdbc_url: str,
    table_name: str,
    load_type: str,
    output: str,
    jdbc_properties: Path | None = None,
    load_time: datetime | None = None,
) -> None:
    """Write a full or incremental extract of one apartment database table as CSV."""
    source = extraction.source_table(
        _configure_database(spark, jdbc_url, jdbc_properties), table_name
    )
    extraction.run_extract_job(source, table_name, load_type, output, load_time)


def load_apartments(
    spark: SparkSession,
    jdbc_url: str,
    output: str,
    jdbc_properties: Path | None = None,
    load_time: datetime | None = None,
    lookback_hours: float = 0,
    ids_per_block: int = IDS_PER_BLOCK,
    id_partitions: int = ID_PARTITIONS,
) -> None:
    """Load the apartment database into the warehouse's raw zone and star schema."""
    database = _configure_database(spark, jdbc_url, jdbc_properties)
    sources = {
        name: extraction.source_table(database, name) for name in WATERMARK_COLUMNS
    }
    partition_by_id = partial(
        by_id_block, ids_per_block=ids_per_block, partitions=id_partitions
    )
    lookback = timedelta(hours=lookback_hours)
    warehouse.run_warehouse_job(
        spark, sources, output, load_time, lookback, partition_by_id
    )


def keep_current_orders(spark: SparkSession, landing: str, table: str) -> None:
    """Upsert the latest record for each shop order, taken from its last line in the valid files."""
    shop.upsert_latest_orders(read_landing(spark, landing), table)


def convert_items(spark: SparkSession, landing: str, output: str) -> None:
    """Convert all order items row by row and quarantine failed rows with the failure reason."""
    shop.convert_items(read_landing(spark, landing), output)


def show_dashboard(spark: SparkSession, output: str) -> None:
    """Print the latest rows of each coverage monitor output."""
    for name, report_df in coverage.read_dashboard_tables(spark, output).items():
        print(name)
        report_df.show(truncate=False)


def show_rental_reports(spark: SparkSession, output: str, rows: int = 30) -> None:
    """Print the top rows of the four reports built from the stored rental job outputs."""
    top_rows_df = rentals.run_report_job(spark, output).where(f"row_no <= {rows}")
    top_rows_df.orderBy("report", "row_no").show(4 * rows, truncate=False)


def run_sql(
    spark: SparkSession, output: str, statement: str | None = None, rows: int = 30
) -> None:
    """Register the tables in a job output directory and print the result of a SQL query on them."""
    table_names = register_output_tables(spark, output)
    if statement:
        spark.sql(statement).show(rows, truncate=False)
    else:
        print(*table_names, sep="\n")


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query and write the result to a new Parquet directory, or preview it."""
    result_df = QUERIES[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def explain_query(spark: SparkSession, name: str, data_dir: str) -> None:
    """Print a named query's final plan and scalability warnings. Executes any upstream steps."""
    result_df = QUERIES[name](spark, data_dir)
    print(get_plan_text(result_df, "formatted"))
    for hazard in scale_hazards(result_df):
        log.warning("This plan %s", hazard)


COMMANDS: dict[str, Callable[..., object]] = {
    "music-kpis": music.run_kpi_job,
    "track-reports": music.run_track_report_job,
    "ingest-plays": music_streams.ingest_plays,
    "genre-listeners": track_genre_listeners,
    "apartment-extract": extract_apartments,
    "apartment-warehouse": load_apartments,
    "rental-transactions": rentals.run_transaction_job,
    "rental-fleet": rentals.run_fleet_job,
    "rental-reports": show_rental_reports,
    "shop-validation": run_validation_job,
    "shop-kpis": shop.run_kpi_job,
    "shop-orders": keep_current_orders,
    "shop-items": convert_items,
    "taxi-trips": taxi.run_trip_job,
    "taxi-two-streams": taxi.run_two_stream_job,
    "taxi-fare-report": taxi.run_fare_report_job,
    "taxi-metrics": taxi.run_metrics_job,
    "taxi-quarantine": taxi.run_quarantine_job,
    "coverage-monitor": coverage.run_monitor_job,
    "coverage-readings": coverage.run_parse_job,
    "coverage-dashboard": show_dashboard,
    "web-delivery": web.run_delivery_job,
    "web-transform": web.run_transform_job,
    "web-dead-letters": web.run_dead_letter_job,
    "import-csv": run_import_job,
    "sql": run_sql,
    "query": run_query,
    "explain": explain_query,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakeloom", description="Run a data pipeline on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in COMMANDS.items():
        doc = inspect.getdoc(handler).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in inspect.signature(handler).parameters.values():
            if parameter.name in OPTIONS:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **OPTIONS[parameter.name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 on invalid input."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakeloom").setLevel(logging.INFO)
    try:
        COMMANDS[command](build_session(f"lakeloom {command}", master), **options)
    except InvalidInput as error:
        log.error("%s", error)
        return 1
    return 0


def _configure_database(
    spark: SparkSession, url: str, properties_path: Path | None
) -> Database:
    """Configure JDBC access. Passwords come from a file, as any local user can see CLI args."""
    return Database(
        spark, url, json.loads(properties_path.read_text()) if properties_path else {}
    )
