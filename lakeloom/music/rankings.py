"""Daily track metrics and the song and genre rankings derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.aggregates import approx_distinct
from lakeloom.operators.joins import count_by_key, lookup_join
from lakeloom.operators.ranking import filter_top_ranks

SONGS_PER_GENRE = 3
TOP_RANKS_PER_DAY = 5

TRACK_DAY_KEY = ("track_id", "report_date")
MEASURES = (
    "total_listens",
    "unique_users",
    "total_listening_time",
    "avg_listening_time_per_user",
)
_MEASURES_SCHEMA = (
    "total_listens bigint, unique_users bigint, total_listening_time bigint, "
    "avg_listening_time_per_user double"
)
TRACK_DAY_SCHEMA = f"track_id string, report_date date, {_MEASURES_SCHEMA}"
SONG_KPIS_SCHEMA = (
    "report_date date, track_id string, track_name string, artists string, track_genre string, "
    f"{_MEASURES_SCHEMA}"
)


def track_daily_kpis(plays: DataFrame) -> DataFrame:
    """Compute daily listens and approximate unique listeners per track.

    Plays without a timestamp are grouped under a null date. Plays have no duration: as downstream
    consumers expect, the two listening-time columns hold the sum and the per-play mean of
    ``listen_time`` in epoch seconds. The query fails if the sum overflows bigint.
    """
    seconds = F.unix_seconds("listen_time")
    error_msg = F.concat(
        F.lit("total_listening_time exceeds bigint for track "), "track_id"
    )
    total = F.coalesce(
        F.try_sum(seconds), F.when(F.count(seconds) > 0, F.raise_error(error_msg))
    )
    return (
        plays.where(F.col("track_id").isNotNull())
        .groupBy("track_id", F.to_date("listen_time").alias("report_date"))
        .agg(
            F.count("*").alias("total_listens"),
            approx_distinct("user_id").alias("unique_users"),
            total.alias("total_listening_time"),
            F.avg(seconds).alias("avg_listening_time_per_user"),
        )
    )


def top_songs_per_genre(daily_kpis: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the most played listings per genre and day with their ``rank``, including ties."""
    listings = songs.select(
        F.col("id").alias("song_id"), "track_id", "track_name", "artists", "track_genre"
    )
    joined = lookup_join(daily_kpis, listings, ["track_id"])
    return filter_top_ranks(
        joined, ["report_date", "track_genre"], "total_listens", SONGS_PER_GENRE
    )


def song_kpis(daily_kpis: DataFrame, songs: DataFrame) -> DataFrame:
    """Return KPIs for each day's top songs, selected from the top songs of each genre."""
    top_songs = top_songs_per_genre(daily_kpis, songs)
    return filter_top_ranks(
        top_songs, ["report_date"], "total_listens", TOP_RANKS_PER_DAY
    ).select(
        "report_date", "track_id", "track_name", "artists", "track_genre", *MEASURES
    )


def top_genres(daily_kpis: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the most played genres per day, including ties."""
    songs_with_genre = songs.where(F.col("track_genre").isNotNull())
    listings = count_by_key(songs_with_genre, ["track_id", "track_genre"], "listings")
    genre_totals = (
        lookup_join(
            daily_kpis.where(F.col("report_date").isNotNull()), listings, ["track_id"]
        )
        .groupBy("report_date", "track_genre")
        .agg(F.sum(F.col("total_listens") * F.col("listings")).alias("total_listens"))
    )
    return filter_top_ranks(
        genre_totals, ["report_date"], "total_listens", TOP_RANKS_PER_DAY, "genre_rank"
    )
