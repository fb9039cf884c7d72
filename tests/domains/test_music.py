from datetime import date

import pytest
from lakeloom.music import jobs, kpis, rankings, streams
from tests.events import recorded
from tests.support import (
    LARGE_TABLE_CONF,
    at,
    collect_rows,
    settings,
    table,
    write_text,
)

MONDAY = date(2024, 6, 3)
TUESDAY = date(2024, 6, 4)
TEN = at("2024-06-03 10:00:00")
TEN_THIRTY = at("2024-06-03 10:30:00")
PLAY_HEADER = "user_id,track_id,listen_time"


def test_hourly_kpis_shuffle_track_id_only_once_per_play(spark):
    num_plays, track_id_bytes = 80_000, 128
    plays = spark.range(0, num_plays, 1, 4).selectExpr(
        "id % 997 AS user_id",
        "sha2(string(id % 4000), 512) AS track_id",
        "timestamp_seconds(id div 4000 * 3600) AS listen_time",
    )
    songs = spark.range(4000).selectExpr(
        "sha2(string(id), 512) track_id", "string(id + 2) artists"
    )
    users = spark.range(997).selectExpr("id AS user_id", "30 AS user_age")
    with settings(spark, LARGE_TABLE_CONF), recorded(spark) as event_log:
        kpi_rows = collect_rows(
            kpis.compute_hourly_kpis(plays, songs, users).drop(*kpis.HOUR_KEY)
        )
    assert kpi_rows == [(997, 1, "10", 1.0, 1.0, "26-35")] * 20
    assert 0 < event_log.shuffled_bytes() < 2 * num_plays * track_id_bytes


def test_age_groups_cover_1_to_100(spark):
    expected = {
        0: None,
        1: "18-25",
        25: "18-25",
        26: "26-35",
        65: "56-65",
        100: "66+",
        101: None,
    }
    users = table(spark, "user_age int", *((age,) for age in expected))
    assert dict(collect_rows(users.select("user_age", kpis.age_group()))) == expected


def test_listening_time_overflow_raises_instead_of_dropping_track(spark):
    plays = spark.range(37_000_000).selectExpr(
        "1L AS user_id", "'hit' AS track_id", "TIMESTAMP '9999-12-31' AS listen_time"
    )
    with pytest.raises(Exception, match="exceeds bigint for track hit"):
        rankings.track_daily_kpis(plays).select("total_listening_time").collect()


def test_peak_task_memory_stays_below_one_listener_sketch_per_track(spark):
    num_tracks, sketch_bytes = 500_000, 416
    plays = spark.range(0, num_tracks, 1, 1).selectExpr(
        "id AS user_id",
        "string(id) AS track_id",
        "timestamp_seconds(id) AS listen_time",
    )
    with recorded(spark) as event_log:
        assert rankings.track_daily_kpis(plays).toArrow().num_rows == num_tracks
    assert 0 < max(event_log.peak_memory_per_task()) < num_tracks * sketch_bytes


def test_report_with_null_key_is_rejected_with_reason(spark, tmp_path):
    valid_row = ("a", MONDAY, 1, 1, 5, 5.0)
    null_date_row = ("b", None, 1, 1)
    track_reports = table(
        spark, rankings.TRACK_DAY_SCHEMA, valid_row, valid_row, null_date_row
    )
    jobs.upsert_track_reports(track_reports, str(tmp_path))
    assert collect_rows(jobs.track_report_table(spark, str(tmp_path)).read()) == [
        valid_row
    ]
    rejected = spark.read.parquet(f"{tmp_path}/rejected_track_reports")
    assert collect_rows(rejected, "track_id", "reason") == [("b", "no report_date")]
