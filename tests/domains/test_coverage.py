import json
import os
from datetime import date, datetime

from pyspark.sql.streaming import DataStreamWriter

from lakeloom.coverage import jobs, measures
from lakeloom.coverage.measures import GPS_PRECISION, SIGNAL_STRENGTH, STATUS_COUNT
from lakeloom.coverage.readings import RECORDS, parse_readings
from lakeloom.sources.discovery import register_output_tables
from lakeloom.streaming.records import MAX_BATCH_BYTES_KEY
from tests.support import (
    at,
    collect_rows,
    settings,
    table,
    collect_values,
    write_rows,
    write_text,
)

DAY = date(2024, 6, 1)
ARRIVAL = datetime(2024, 6, 1, 8)


def make_readings(*readings, first=0):
    payloads = (
        json.dumps({"hour": event_time, **fields}) for event_time, fields in readings
    )
    return [
        (sequence_no, ARRIVAL, payload)
        for sequence_no, payload in enumerate(payloads, first)
    ]


def test_malformed_field_does_not_affect_other_fields(spark):
    records = make_readings(
        ("07:01:16", {"lat": "n/a", "long": "-0.5", "signal": ""}), ("25:00:00", {})
    )
    parsed = parse_readings(
        table(spark, RECORDS.schema, *records, (2, ARRIVAL, "[]")), DAY
    )
    columns = (
        "sequence_no",
        "is_object",
        "event_time",
        "partition_hour",
        "lat",
        "long",
        "signal",
    )
    assert collect_rows(parsed, *columns) == [
        (0, True, at("2024-06-01 07:01:16"), "07", None, -0.5, ""),
        (1, True, None, None, None, None, None),
        (2, False, None, None, None, None, None),
    ]


def test_monitor_resumes_drops_late_readings_and_registers_tables(spark, tmp_path):
    def run_monitor(file_name, records):
        write_rows(tmp_path / f"in/{file_name}.parquet", RECORDS.schema, records)
        paths = f"{tmp_path}/in", output_dir, f"{tmp_path}/state"
        jobs.run_monitor_job(spark, *paths, DAY, database="net")

    output_dir = f"{tmp_path}/out"
    base_fields = {"postal_code": "071003.0", "provider": "gps", "status": "0"}
    readings = [
        ("07:01:59", base_fields | {"precission": value, "signal": value})
        for value in ("51.0", "", "50.0")
    ]
    run_monitor("first", make_readings(*readings, ("07:04:00", base_fields)))
    run_monitor(
        "second",
        make_readings(
            ("07:00:30", base_fields),
            ("07:04:10", base_fields),
            ("08:00:00", base_fields),
            first=9,
        ),
    )

    counts = spark.table("net.status_count")
    assert collect_rows(counts, "postal_code", "window_start", "status_count") == [
        ("071003.0", at("2024-06-01 07:00:00"), 3),
        ("071003.0", at("2024-06-01 07:04:00"), 2),
    ]
    precision = spark.table("net.gps_precision_by_provider").where(
        "partition_hour = '07'"
    )
    assert collect_values(precision, "average_precision") == [None, 50.5]
    assert len(register_output_tables(spark, output_dir, "later")) == 3
    assert collect_rows(
        spark.table("later.status_count"), *counts.columns
    ) == collect_rows(counts)
    latest_signal = jobs.read_dashboard_tables(spark, output_dir)[SIGNAL_STRENGTH.name]
    assert collect_rows(latest_signal, "row_no", "average_signal") == [
        (1, None),
        (2, 51.0),
    ]
    assert (
        tmp_path / "out/status_count/partition_hour=07/postal_code=071003.0"
    ).is_dir()
    assert (
        tmp_path / f"out/{GPS_PRECISION.name}/partition_hour=07/provider=gps"
    ).is_dir()


def test_continuous_monitor_triggers_every_20_seconds_until_stopped(
    spark, tmp_path, monkeypatch
):
    triggers = []
    queries = []
    original_trigger = DataStreamWriter.trigger

    def capture_trigger(writer, **trigger_options):
        triggers.append(trigger_options)
        return original_trigger(writer, **trigger_options)

    monkeypatch.setattr(DataStreamWriter, "trigger", capture_trigger)
    monkeypatch.setattr(
        jobs, "await_all", lambda _: queries.extend(spark.streams.active)
    )
    (tmp_path / "in").mkdir()
    paths = f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state"
    jobs.run_monitor_job(spark, *paths, continuous=True)

    assert triggers == [{"processingTime": "20 seconds"}] * 3
    assert [query.isActive for query in queries] == [False] * 3


# Synthetic, deliberately malformed postal codes.
EDGE_CASE_POSTAL_CODES = [
    " 07 ",
    "07",
    "7",
    "a/b=c%41",
    "..",
    "Ørvånd",
    "x" * 65,
    "x" * 243,
    "%" * 81,
]
PARTITION_UNSAFE_POSTAL_CODES = [
    "x" * 244,
    "x" * 300,
    "%" * 82,
    "\0",
    "__HIVE_DEFAULT_PARTITION__",
    "~sha256-",
]
EDGE_CASE_POSTAL_CODES += PARTITION_UNSAFE_POSTAL_CODES


def make_edge_case_readings():
    codes = [*EDGE_CASE_POSTAL_CODES, "", None]
    return make_readings(
        *(("07:00:00", {"postal_code": code}) for code in codes), ("09:00:00", {})
    )


def test_postal_codes_round_trip_through_partitioned_stream_output(spark, tmp_path):
    write_rows(tmp_path / "in/odd.parquet", RECORDS.schema, make_edge_case_readings())
    paths = f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state"
    jobs.run_monitor_job(spark, *paths, DAY, outputs=[STATUS_COUNT])
    counts = spark.table("status_count")
    expected = dict.fromkeys(EDGE_CASE_POSTAL_CODES, 1) | {None: 2}
    assert dict(collect_rows(counts, "postal_code", "status_count")) == expected
    assert counts.columns == [
        *(
            "window_start",
            "window_end",
            "postal_code",
            "status",
            "partition_hour",
            "status_count",
        )
    ]
    partition_dirs = [
        path.name for path in tmp_path.glob("out/status_count/*/postal_code=*")
    ]
    assert len(partition_dirs) == len(expected)
    assert sum("~" in name for name in partition_dirs) == len(
        PARTITION_UNSAFE_POSTAL_CODES
    )


def test_batch_size_limit_does_not_drop_readings_from_interleaved_files(
    spark, tmp_path
):
    records = make_readings(*((f"07:{minute:02}:00", {}) for minute in range(25)))
    for shard in range(3):
        write_rows(tmp_path / f"in/{shard}.parquet", RECORDS.schema, records[shard::3])
    paths = f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state"
    with settings(spark, {MAX_BATCH_BYTES_KEY: "1"}):
        jobs.run_monitor_job(spark, *paths, DAY, outputs=[STATUS_COUNT])
    assert collect_values(spark.table("status_count"), "status_count") == [2] * 11


def test_json_lines_without_date_are_not_dropped_across_midnight(spark, tmp_path):
    def run_monitor(arrival_time, *event_times):
        path = tmp_path / f"in/{arrival_time[3:5]}.json"
        mtime = at(f"2024-06-02 {arrival_time}").timestamp()
        write_text(
            path,
            "{broken",
            *(json.dumps({"hour": event_time}) for event_time in event_times),
        )
        os.utime(path, (mtime, mtime))
        paths = f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state"
        jobs.run_monitor_job(spark, *paths, json_lines=True, outputs=[STATUS_COUNT])

    run_monitor("00:00:05", "23:59:30")
    run_monitor("00:10:00", "23:59:50", "00:00:20", "00:09:00")
    assert collect_rows(
        spark.table("status_count"), "window_start", "status_count"
    ) == [
        (at("2024-06-01 23:58:00"), 2),
        (at("2024-06-02 00:00:00"), 1),
    ]


def test_archive_lists_partitions_added_after_registration(spark, tmp_path):
    records = make_edge_case_readings()
    jobs.archive_readings(
        table(spark, RECORDS.schema, *records[:2]), str(tmp_path), DAY
    )
    jobs.register_archive(spark, "archive", str(tmp_path))
    assert spark.table("archive").count() == 2

    jobs.archive_readings(
        table(spark, RECORDS.schema, *records[1:]), str(tmp_path), DAY
    )
    partition_summary = jobs.summarize_archive_partitions(spark, "archive").where(
        "partition_hour = '07'"
    )
    expected = dict.fromkeys(EDGE_CASE_POSTAL_CODES, 1) | {
        EDGE_CASE_POSTAL_CODES[1]: 2,
        None: 2,
    }
    assert dict(collect_rows(partition_summary, "postal_code", "readings")) == expected


def test_reading_is_late_once_watermark_reaches_window_end(spark):
    event_times = "07:03:59", "07:01:00", "07:04:00", "99:00:00", "07:01:30", "07:02:00"
    records = table(
        spark,
        RECORDS.schema,
        *make_readings(*((event_time, {}) for event_time in event_times)),
    )
    assert collect_rows(
        measures.find_late_records(records, DAY), "sequence_no", "seconds_behind"
    ) == [(4, 30)]
