"""Daily music jobs for listening KPIs and track reports.

Both read CSV files with headers from the ``plays``, ``songs`` and ``users`` folders of an input
location. They keep the full history of ingested plays and recompute a day whenever new plays arrive
for it, so a late-arriving file updates only the days it covers. Malformed records are quarantined
in ``rejected_records`` under the job's state folder, with their source file and rejection reason.
``play_files`` is the glob pattern for play files, such as ``*.csv.gz`` for compressed ones.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.accounts import USERS
from lakeloom.errors import InvalidInput
from lakeloom.music import kpis, rankings
from lakeloom.music.schemas import PLAY_SCHEMA, SONGS
from lakeloom.operators.merges import upsert_columns
from lakeloom.operators.validation import first_null_column
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.plans.lineage import cached
from lakeloom.plans.metrics import observe_metrics
from lakeloom.session import configure
from lakeloom.sources.csv_files import write_csv
from lakeloom.sources.inbox import FileBatch, Inbox
from lakeloom.sources.landed_csv import (
    REJECTED_SCHEMA,
    CsvReadResult,
    union_rejected_records,
    read_csv_by_name,
)
from lakeloom.sources.landed_files import LandedFiles
from lakeloom.sources.partitions import NULL_PARTITION, by_day, by_month
from lakeloom.sources.tables import BatchTable, KeyedTable

log = logging.getLogger(__name__)

_BY_LISTEN_DAY = by_day("listen_time")
# Sorting by track makes repeated track ids compress well, both in files and in shuffles by track.
_PLAY_SORT_COLUMNS = ("track_id", "listen_time")
_SCHEMAS = {"plays": PLAY_SCHEMA, "songs": SONGS.schema, "users": USERS.schema}


def genre_kpi_table(spark: SparkSession, output: str) -> KeyedTable:
    path = f"{output}/genre_level_kpis"
    return KeyedTable(
        spark, path, kpis.GENRE_SCHEMA, kpis.GENRE_KEY, by_month("listen_date")
    )


def hourly_kpi_table(spark: SparkSession, output: str) -> KeyedTable:
    path = f"{output}/hourly_kpis"
    return KeyedTable(
        spark, path, kpis.HOUR_SCHEMA, kpis.HOUR_KEY, by_month("listen_date")
    )


def track_report_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output}/track_level_reports",
        rankings.TRACK_DAY_SCHEMA,
        rankings.TRACK_DAY_KEY,
        by_month("report_date"),
    )


def run_kpi_job(
    spark: SparkSession, source: str, output: str, play_files: str = "*.csv"
) -> bool:
    """Incrementally update ``genre_level_kpis`` and ``hourly_kpis`` from new play files.

    Returns whether there were any new files. Raises :class:`InvalidInput` before writing anything
    if an input has no files or a file is missing a required column.
    """
    configure(spark)
    state = f"{output}/state/kpi_job"
    inbox = Inbox(spark, f"{source}/plays", f"{state}/retired_files", play_files)
    delivery, files = _list_inputs(inbox, source)
    if not delivery.files.count:
        if delivery.batch_id == 0:
            raise InvalidInput(f"There is no CSV file in {inbox.folder}")
        log.info("No new play files in %s", inbox.folder)
        return False

    inputs = _read_inputs(spark, files, refuse_empty=True)
    songs = inputs["songs"].rows
    users = inputs["users"].rows
    with _ingest_delivery(inbox, delivery, inputs, state) as plays:
        run_concurrently(
            spark,
            lambda: genre_kpi_table(spark, output).merge(
                kpis.compute_genre_kpis(plays, songs)
            ),
            lambda: hourly_kpi_table(spark, output).merge(
                kpis.compute_hourly_kpis(plays, songs, users)
            ),
        )
    return True


def run_track_report_job(
    spark: SparkSession, source: str, output: str, play_files: str = "*.csv"
) -> bool:
    """Rank each day's tracks, export them to ``song_kpis`` and upsert ``track_level_reports``.

    Returns whether the job ran, which requires a new play file and a non-empty file in each input.
    Report rows are never deleted, so a track that drops out of the chart due to late-arriving plays
    keeps its last values. Plays with a null timestamp are ranked as a separate day, and the
    resulting report rows are quarantined.
    """
    configure(spark)
    state = f"{output}/state/track_report_job"
    inbox = Inbox(spark, f"{source}/plays", f"{state}/retired_files", play_files)
    delivery, files = _list_inputs(inbox, source)
    for name, landed_files in files.items():
        if not landed_files.has_content():
            log.info("Skipping the run: nothing to take in %s/%s", source, name)
            return False

    inputs = _read_inputs(spark, {name: files[name] for name in ("plays", "songs")})
    daily_kpi_table = KeyedTable(
        spark,
        f"{state}/track_days",
        rankings.TRACK_DAY_SCHEMA,
        rankings.TRACK_DAY_KEY,
        by_day("report_date"),
    )
    with _ingest_delivery(inbox, delivery, inputs, state) as plays:
        daily_kpi_table.overwrite_partitions(rankings.track_daily_kpis(plays))
        with cached(
            rankings.song_kpis(daily_kpi_table.read(), inputs["songs"].rows)
        ) as ranked_tracks:
            write_csv(ranked_tracks, f"{output}/song_kpis")
            upsert_track_reports(ranked_tracks, output, delivery.batch_id)
    return True


def upsert_track_reports(
    ranked_tracks: DataFrame, output: str, batch_id: int = 0
) -> None:
    """Upsert a chart's measures. Rows lacking a key or measure go to ``rejected_track_reports``."""
    spark = ranked_tracks.sparkSession
    columns = [*rankings.TRACK_DAY_KEY, *rankings.MEASURES]
    reason = F.concat(F.lit("no "), first_null_column(columns))
    # Deduplicate: a track ranked under two catalog entries has the same measures in both rows.
    reports = ranked_tracks.select(*columns).distinct().withColumn("reason", reason)
    valid_reports = reports.where(F.col("reason").isNull()).drop("reason")
    rejected_table = BatchTable(
        spark,
        f"{output}/rejected_track_reports",
        f"{rankings.TRACK_DAY_SCHEMA}, reason string",
    )
    run_concurrently(
        spark,
        lambda: track_report_table(spark, output).merge(valid_reports, upsert_columns),
        lambda: rejected_table.write(
            batch_id, reports.where(F.col("reason").isNotNull())
        ),
    )


def _list_inputs(inbox: Inbox, source: str) -> tuple[FileBatch, dict[str, LandedFiles]]:
    """Return the pending batch of plays, and the play and lookup files keyed by folder name."""
    delivery, songs, users = run_concurrently(
        inbox.spark,
        inbox.pending,
        lambda: LandedFiles.below(inbox.spark, f"{source}/songs", "*.csv"),
        lambda: LandedFiles.below(inbox.spark, f"{source}/users", "*.csv"),
    )
    return delivery, {"plays": delivery.files, "songs": songs, "users": users}


def _read_inputs(
    spark: SparkSession, files: Mapping[str, LandedFiles], refuse_empty: bool = False
) -> dict[str, CsvReadResult]:
    """Read the CSV inputs concurrently.

    Songs and users are read in multiline mode because titles and names may contain line breaks.
    Plays never do, so their files stay splittable.
    """
    read_tasks = (
        partial(
            read_csv_by_name,
            landed_files,
            _SCHEMAS[name],
            name != "plays",
            refuse_empty,
        )
        for name, landed_files in files.items()
    )
    return dict(zip(files, run_concurrently(spark, *read_tasks)))


@contextmanager
def _ingest_delivery(
    inbox: Inbox, delivery: FileBatch, inputs: Mapping[str, CsvReadResult], state: str
) -> Iterator[DataFrame]:
    """Ingest a batch, yield all plays for the affected days, and mark it processed on success."""
    history_table = BatchTable(
        inbox.spark, f"{state}/plays", PLAY_SCHEMA, _BY_LISTEN_DAY, _PLAY_SORT_COLUMNS
    )
    rejected_table = BatchTable(
        inbox.spark, f"{state}/rejected_records", REJECTED_SCHEMA
    )
    rejected_records, observation = observe_metrics(
        union_rejected_records(inputs), records=F.count("*")
    )
    run_concurrently(
        inbox.spark,
        lambda: history_table.write(delivery.batch_id, inputs["plays"].rows),
        lambda: rejected_table.write(delivery.batch_id, rejected_records),
    )
    if observation.get["records"]:
        log.warning(
            "Set %d record(s) aside in %s",
            observation.get["records"],
            rejected_table.path,
        )
    affected_days = _BY_LISTEN_DAY.labels_below(history_table.folder(delivery.batch_id))
    if NULL_PARTITION in affected_days:
        null_time_count = (
            history_table.read_batch(delivery.batch_id)
            .where(F.isnull("listen_time"))
            .count()
        )
        log.info("%d new play(s) have no time", null_time_count)
    yield history_table.read(partitions=affected_days)
    inbox.retire(delivery)
    log.info(
        "Retired %d play file(s) that touched %d day(s)",
        delivery.files.count,
        len(affected_days),
    )
