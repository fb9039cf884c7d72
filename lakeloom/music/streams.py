"""Streaming jobs for incoming play events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.music.kpis import GENRE_KEY, with_listen_date
from lakeloom.music.schemas import PLAYS
from lakeloom.operators.joins import count_by_key, lookup_join, materialize_lookup
from lakeloom.operators.merges import anti_join
from lakeloom.operators.projections import all_not_null
from lakeloom.sources.datasets import read_parquet
from lakeloom.sources.partitions import by_month
from lakeloom.sources.tables import KeyedTable
from lakeloom.streaming.records import StreamSource, open_stream
from lakeloom.streaming.runs import require_checkpoint, run_append, run_batches

LATENESS_THRESHOLD = timedelta(hours=24)

_GENRE_LISTENERS_SCHEMA = (
    "listen_date date, track_genre string, listen_count bigint, unique_listeners bigint, "
    "listener_sketch binary, last_batch_id bigint"
)


def ingest_plays(
    spark: SparkSession,
    source: StreamSource,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Append incoming play files to a raw table, processing each file exactly once."""
    run_append(
        open_stream(spark, source, PLAYS, in_any_order=True),
        table,
        checkpoint,
        interval,
    )


def summarize_ingestion_batches(spark: SparkSession, table: str) -> DataFrame:
    """Return total, incomplete and late play counts and the event-time range per ingested batch."""
    is_late = F.col("landed_at") > F.col("listen_time") + LATENESS_THRESHOLD
    is_incomplete = ~all_not_null(["user_id", "track_id", "listen_time"])
    return (
        read_parquet(spark, table, PLAYS.schema)
        .groupBy("landed_at")
        .agg(
            F.count("*").alias("plays"),
            F.count_if(is_incomplete).alias("incomplete_plays"),
            F.count_if(is_late).alias("late_plays"),
            F.min("listen_time").alias("first_listen"),
            F.max("listen_time").alias("last_listen"),
        )
    )


def stream_genre_listeners(
    spark: SparkSession,
    source: StreamSource,
    songs: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Incrementally update a table of daily listens and approximate unique listeners per genre.

    Late plays are always accepted, so a day is never finalized. Its totals and a mergeable HLL
    sketch of its listeners are therefore stored in the table rather than in streaming state.
    The table records batch IDs, so it must always be used with the same checkpoint.
    """
    target = _genre_listeners_table(spark, table)
    if not target.is_blank():
        require_checkpoint(spark, checkpoint, table)
    with_genre = songs.where(F.col("track_genre").isNotNull())
    listings = materialize_lookup(
        count_by_key(with_genre, ["track_id", "track_genre"], "listings")
    )

    def process_batch(plays: DataFrame, batch_id: int) -> None:
        totals = (
            lookup_join(with_listen_date(plays), listings, ["track_id"])
            .groupBy(*GENRE_KEY)
            .agg(
                F.sum("listings").alias("listen_count"),
                F.hll_sketch_agg("user_id").alias("listener_sketch"),
            )
        )
        target.merge(totals, _merge_batch_totals, batch_id=batch_id)

    play_stream = open_stream(spark, source, PLAYS, in_any_order=True)
    run_batches(play_stream, process_batch, checkpoint, interval)


def read_genre_listeners(spark: SparkSession, table: str) -> DataFrame:
    """Read the current output of :func:`stream_genre_listeners`."""
    stored = _genre_listeners_table(spark, table).read()
    return stored.select(*GENRE_KEY, "listen_count", "unique_listeners")


def _genre_listeners_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, _GENRE_LISTENERS_SCHEMA, GENRE_KEY, by_month("listen_date")
    )


def _merge_batch_totals(
    stored: DataFrame, totals: DataFrame, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Merge a batch's totals idempotently, skipping stored rows that already include the batch."""
    unapplied = anti_join(
        totals, stored.where(F.col("last_batch_id") >= batch_id), keys
    )
    return (
        stored.drop("unique_listeners")
        .unionByName(unapplied.withColumn("last_batch_id", F.lit(batch_id)))
        .groupBy(*keys)
        .agg(
            F.sum("listen_count").alias("listen_count"),
            F.hll_union_agg("listener_sketch").alias("listener_sketch"),
            F.max("last_batch_id").alias("last_batch_id"),
        )
        .withColumn("unique_listeners", F.hll_sketch_estimate("listener_sketch"))
    )
