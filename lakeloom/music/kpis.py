"""Daily and hourly listening KPIs.

A play counts once for every listing of its track (a row in the songs table). Plays and listings are
pre-aggregated and their counts multiplied, so neither popular tracks nor tracks with many listings
cause join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.labels import bucketize
from lakeloom.operators.aggregates import MeasureSummary, most_frequent, share_of_total
from lakeloom.operators.joins import count_by_key, lookup_join
from lakeloom.operators.projections import all_not_null
from lakeloom.plans.lineage import materialize

# Age bounds as (exclusive lower, inclusive upper). The labels sort from youngest to oldest.
AGE_GROUPS = {
    "18-25": (0, 25),
    "26-35": (25, 35),
    "36-45": (35, 45),
    "46-55": (45, 55),
    "56-65": (55, 65),
    "66+": (65, 100),
}

GENRE_KEY = ("listen_date", "track_genre")
GENRE_SCHEMA = (
    "listen_date date, track_genre string, listen_count bigint, popularity_index double, "
    "average_duration double, most_popular_track_id string"
)
HOUR_KEY = ("listen_date", "listen_hour")
HOUR_SCHEMA = (
    "listen_date date, listen_hour int, unique_listeners bigint, listen_counts bigint, "
    "top_artist string, avg_sessions_per_user double, diversity_index double, "
    "most_engaged_age_group string"
)


def with_listen_date(plays: DataFrame) -> DataFrame:
    """Drop plays with a null ``listen_time`` and add a ``listen_date`` column."""
    valid_plays = plays.where(F.col("listen_time").isNotNull())
    return valid_plays.withColumn("listen_date", F.to_date("listen_time"))


def age_group() -> Column:
    return bucketize(F.col("user_age"), AGE_GROUPS).alias("age_group")


def compute_genre_kpis(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute daily listens, listen share, mean track duration in seconds and top track per genre.

    Daily totals include plays of unknown tracks and genres, so shares can sum to less than 1.
    """
    duration = MeasureSummary("duration")
    listing_stats = songs.groupBy("track_id", "track_genre").agg(
        F.count("*").alias("listings"),
        *duration.of(F.col("duration_ms").cast("double")),
    )
    daily_plays = count_by_key(
        with_listen_date(plays), ["listen_date", "track_id"], "plays"
    )
    listens = F.col("plays") * F.coalesce("listings", F.lit(1))
    daily_genre_stats = (
        lookup_join(daily_plays, listing_stats, ["track_id"], "left")
        .groupBy(*GENRE_KEY)
        .agg(
            F.sum(listens).alias("listen_count"),
            (duration.mean(weight=F.col("plays")) / 1000).alias("average_duration"),
            most_frequent(F.col("track_id"), listens).alias("most_popular_track_id"),
        )
    )
    return daily_genre_stats.select(
        *GENRE_KEY,
        "listen_count",
        share_of_total("listen_count", ["listen_date"]).alias("popularity_index"),
        "average_duration",
        "most_popular_track_id",
    ).where(F.col("track_genre").isNotNull())


def compute_hourly_kpis(
    plays: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute hourly listener and track KPIs from plays that match a known user and track.

    ``listen_counts`` is the top artist's count, not the hourly total. A session is a distinct
    ``(user_id, listen_time)`` pair, and ``diversity_index`` is distinct tracks per listen.
    """
    plays = plays.where(all_not_null(["user_id", "track_id", "listen_time"]))
    tracks = _build_ordinal_lookup(songs, "track_id", "track_no")
    artists = _build_ordinal_lookup(songs, "artists", "artist_no").drop("listings")
    listings = lookup_join(songs.select("track_id", "artists"), tracks, ["track_id"])
    track_artists = lookup_join(listings, artists, ["artists"], "left")
    track_plays = lookup_join(plays, tracks, ["track_id"])

    # Both branches read the same play columns, so Spark reuses the shuffles by track and user.
    user_stats = _hourly_listener_metrics(track_plays, users)
    track_stats = _hourly_track_metrics(track_plays, track_artists, users)
    hourly = lookup_join(
        user_stats.join(track_stats, "epoch_hour"), artists, ["artist_no"], "left"
    )
    hour_start = F.timestamp_seconds(F.col("epoch_hour") * 3600)
    return hourly.select(
        F.to_date(hour_start).alias("listen_date"),
        F.hour(hour_start).alias("listen_hour"),
        "unique_listeners",
        "listen_counts",
        F.col("artists").alias("top_artist"),
        (F.col("sessions") / F.col("unique_listeners")).alias("avg_sessions_per_user"),
        (F.col("tracks") / F.col("listens")).alias("diversity_index"),
        "most_engaged_age_group",
    )


def _epoch_hour() -> Column:
    """Return the play's epoch hour, which is cheaper to group and shuffle than date and hour."""
    return F.floor(F.unix_seconds("listen_time") / 3600).alias("epoch_hour")


def _build_ordinal_lookup(songs: DataFrame, column: str, id_col: str) -> DataFrame:
    """Map each distinct non-null value to its ``listings`` count and an order-preserving ID.

    These numeric IDs are much smaller to shuffle than the original string IDs and names.
    """
    counts = count_by_key(songs.where(F.col(column).isNotNull()), [column], "listings")
    return materialize(
        counts.orderBy(column).withColumn(id_col, F.monotonically_increasing_id())
    )


def _hourly_listener_metrics(plays: DataFrame, users: DataFrame) -> DataFrame:
    user_keys = ["user_id", "age_group"]
    user_counts = count_by_key(users.select("user_id", age_group()), user_keys)
    # The join partitions plays by user, so the window only reshuffles if a user key is skewed.
    window = Window.partitionBy(*user_keys, "epoch_hour").orderBy(
        "listen_time", "track_no"
    )
    weight = F.col("copies")
    is_new_session = ~F.equal_null("previous", "listen_time")
    per_age_group = (
        lookup_join(plays, user_counts, ["user_id"])
        .select("*", _epoch_hour())
        .withColumn("previous", F.lag("listen_time").over(window))
        .groupBy("epoch_hour", "age_group")
        .agg(
            F.sum(F.when(F.isnull("previous"), weight)).alias("listeners"),
            F.sum(F.col("listings") * weight).alias("listens"),
            F.sum(F.when(is_new_session, weight)).alias("sessions"),
        )
    )
    return per_age_group.groupBy("epoch_hour").agg(
        F.sum("listeners").alias("unique_listeners"),
        F.sum("listens").alias("listens"),
        F.sum("sessions").alias("sessions"),
        most_frequent(F.col("age_group"), F.col("listens")).alias(
            "most_engaged_age_group"
        ),
    )


def _hourly_track_metrics(
    plays: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    # Avoid a semi join: Spark would push it below the track join and shuffle the string track IDs.
    matched = lookup_join(plays, users.select("user_id").distinct(), ["user_id"])
    per_track = matched.groupBy(_epoch_hour(), "track_no").agg(
        F.sum("listings").alias("listens")
    )
    # Emit one row per track and artist, plus a subtotal row per track to count distinct tracks.
    grouped = songs.groupingSets(
        [["track_no", "artist_no"], ["track_no"]], "track_no", "artist_no"
    )
    artist_credits = grouped.agg(
        F.count("*").alias("credits"),
        F.max("listings").alias("listings"),
        F.grouping("artist_no").alias("tracks"),
    )
    play_count = F.expr("listens div listings")
    per_artist = (
        lookup_join(per_track, artist_credits, ["track_no"])
        .groupBy("epoch_hour", "artist_no")
        .agg(
            F.sum(play_count * F.col("credits")).alias("listens"),
            F.sum("tracks").alias("tracks"),
        )
    )
    artist = F.col("artist_no")
    listens = F.col("listens")
    return per_artist.groupBy("epoch_hour").agg(
        F.sum("tracks").alias("tracks"),
        most_frequent(artist, listens).alias("artist_no"),
        F.max(F.when(artist.isNotNull(), listens)).alias("listen_counts"),
    )


def listens_by_age_group(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Compute daily listens, listeners and listen share per age group.

    Missing or out-of-range ages fall into a null group.
    """
    daily_plays = count_by_key(
        with_listen_date(plays), ["listen_date", "user_id"], "plays"
    )
    return (
        lookup_join(daily_plays, users.select("user_id", age_group()), ["user_id"])
        .groupBy("listen_date", "age_group")
        .agg(F.sum("plays").alias("listens"), F.count("*").alias("listeners"))
        .withColumn("listen_share", share_of_total("listens", ["listen_date"]))
    )
