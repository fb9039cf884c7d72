import base64
import json
import random
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeloom.errors import MissingCheckpoint, OutOfOrder
from lakeloom.sources import key_index
from lakeloom.sources.snapshots import Snapshots
from lakeloom.streaming.records import MAX_BATCH_BYTES_KEY
from lakeloom.taxi import jobs, records, reports, trips
from lakeloom.taxi.records import END, RECORDS, START
from tests.events import recorded
from tests.support import (
    LARGE_TABLE_CONF,
    crashing,
    delete_last_commit,
    collect_rows,
    settings,
    table,
    write_rows,
    write_text,
)

ARRIVAL_TIME = datetime(2024, 6, 3, 10)


def start(trip_id, day="2024-06-03", **fields):
    payload = {"trip_id": trip_id, "pickup_datetime": day and f"{day} 10:00:00"}
    return START, json.dumps(payload | {"estimated_fare_amount": "9"} | fields)


def end(trip_id, **fields):
    return END, json.dumps({"trip_id": trip_id, **fields})


def make_stream_records(messages, first=0):
    return [
        (n, stream, ARRIVAL_TIME, payload)
        for n, (stream, payload) in enumerate(messages, first)
    ]


def generate_random_records(count):
    """Yield synthetic records for few trip IDs to mix duplicate, out-of-order and invalid events."""
    rng = random.Random(7)
    amounts = ["1.5", "20", "-3", "8.25", None, "n/a"]
    for _ in range(count):
        trip_id = rng.choice(
            ["busy", "", *(f"trip {rng.randrange(60)}" for _ in range(4))]
        )
        values = {"fare_amount": amounts, "rate_code": ["1", "", None]}
        fields = {
            name: rng.choice(values[name]) for name in values if rng.random() < 0.6
        }
        day = rng.choice(["2024-06-03", "2024-06-04", "2024-06-05", "not a date", None])
        start_message = start(trip_id, day, estimated_fare_amount=rng.choice(amounts))
        yield rng.choices(
            [start_message, end(trip_id, **fields), (END, '{"trip_id')], [8, 10, 1]
        )[0]


def apply_sequentially(messages):
    """Return the expected trip state and outcome counts by applying messages in a Python loop."""
    state, outcomes = {}, Counter()
    for stream, payload in messages:
        fields = json.loads(payload) if payload.endswith("}") else {}
        trip_id = fields.get("trip_id")
        amount = fields.get(
            "estimated_fare_amount" if stream == START else "fare_amount", "0"
        )
        if trip_id and stream == END and trip_id not in state:
            outcomes["skipped"] += 1
        elif not trip_id or not re.fullmatch(r"-?[0-9.]+", amount or ""):
            outcomes["failed"] += 1
        else:
            outcomes["applied"] += 1
            previous = state[trip_id] if stream == END else {}
            state[trip_id] = (
                previous | fields | {"status": "COMPLETED" if previous else "STARTED"}
            )
    return state, outcomes


def test_jobs_match_sequential_reference_across_batch_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_index, "MAX_PUSHED_KEYS", 30)
    messages = list(generate_random_records(400))
    for first, last in ((0, 30), (30, 250), (250, 270), (270, 380), (380, 400)):
        write_rows(
            tmp_path / f"in/{first}.parquet",
            RECORDS.schema,
            make_stream_records(messages)[first:last],
        )
        store = jobs.run_trip_job(
            spark, f"{tmp_path}/in", f"{tmp_path}/trips", f"{tmp_path}/one"
        )
        jobs.run_metrics_job(
            spark, f"{tmp_path}/in", f"{tmp_path}/metrics", f"{tmp_path}/two"
        )
    delete_last_commit(tmp_path / "two")
    jobs.run_metrics_job(
        spark, f"{tmp_path}/in", f"{tmp_path}/metrics", f"{tmp_path}/two"
    )

    state, outcomes = apply_sequentially(messages)
    expected = sorted(
        (key, trip["status"], trip.get("rate_code")) for key, trip in state.items()
    )
    for result in (
        store.details(),
        trips.replay(table(spark, RECORDS.schema, *make_stream_records(messages))),
    ):
        assert collect_rows(result, "trip_id", "status", "rate_code") == expected

    fares = defaultdict(list)
    for trip in state.values():
        day = trip["pickup_datetime"] and trip["pickup_datetime"][:10]
        fares[day].append(float(trip.get("fare_amount", 0)))
    report = store.fare_reports.latest().drop("average_fare")
    assert set(collect_rows(report)) == {
        (d, sum(f), len(f), max(f), min(f)) for d, f in fares.items()
    }

    for output in ("trips", "metrics"):
        counts = jobs.read_stream_metrics(spark, f"{tmp_path}/{output}")
        totals = counts.agg(*(F.sum(name).alias(name) for name in records.OUTCOMES))
        assert totals.first().asDict() == outcomes
    assert store.set_aside.read().count() == outcomes["skipped"] + outcomes["failed"]


def test_batch_replay_recomputes_previous_pickup_date_of_restarted_trip(
    spark, tmp_path
):
    def run_job(checkpoint="checkpoint"):
        paths = f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/{checkpoint}"
        return jobs.run_trip_job(spark, *paths)

    first_batch = [
        start("moves"),
        end("moves", fare_amount="10"),
        start("stays", "2024-06-01"),
    ]
    write_rows(
        tmp_path / "in/1.parquet", RECORDS.schema, make_stream_records(first_batch)
    )
    run_job()
    second_batch = [
        start("moves", "2024-06-04"),
        end("new"),
        start("new", "2024-06-04"),
    ]
    write_rows(
        tmp_path / "in/2.parquet",
        RECORDS.schema,
        make_stream_records(second_batch, first=10),
    )
    with crashing(Snapshots, "publish"):
        run_job()
    run_job()
    write_rows(
        tmp_path / "in/3.parquet",
        RECORDS.schema,
        make_stream_records([end("unknown")], first=20),
    )
    store = run_job()
    with pytest.raises(MissingCheckpoint, match="another checkpoint"):
        run_job("another checkpoint")

    snapshots = map(store.fare_reports.read, store.fare_reports.stamps())
    assert [
        collect_rows(report, "pickup_date", "count_trips") for report in snapshots
    ] == [
        [("2024-06-01", 1), ("2024-06-04", 2)],
        [("2024-06-01", 1), ("2024-06-03", 1)],
    ]
    incremental_rows = collect_rows(store.fare_reports.latest())
    snapshot_id = jobs.run_fare_report_job(spark, f"{tmp_path}/out")
    assert collect_rows(store.fare_reports.read(snapshot_id)) == incremental_rows
    dead_letters = collect_rows(store.set_aside.read(), "sequence_no", "reason")
    assert dead_letters == [(11, "no_trip"), (20, "no_trip")]


@pytest.mark.parametrize("job", [jobs.run_trip_job, jobs.run_metrics_job])
def test_interleaved_files_apply_in_order_and_late_record_raises(spark, tmp_path, job):
    messages = list(generate_random_records(90))
    paths = [f"{tmp_path}/{n}" for n in ("in", "out", "state")]
    for shard in range(3):
        write_rows(
            tmp_path / f"in/{shard}.parquet",
            RECORDS.schema,
            make_stream_records(messages, 1)[shard::3],
        )
    with settings(spark, {MAX_BATCH_BYTES_KEY: "1"}):
        job(spark, *paths)
    write_rows(
        tmp_path / "in/straggler.parquet",
        RECORDS.schema,
        make_stream_records([start("busy")]),
    )
    with pytest.raises(OutOfOrder, match="Record 0 has arrived after record 90"):
        job(spark, *paths)
    sum_exprs = (F.sum(name).alias(name) for name in records.OUTCOMES)
    totals = jobs.read_stream_metrics(spark, paths[1]).agg(*sum_exprs).first()
    assert totals.asDict() == apply_sequentially(messages)[1]


@pytest.mark.parametrize("job", [jobs.run_trip_job, jobs.run_metrics_job])
def test_rows_read_per_batch_do_not_scale_with_history_size(
    spark, tmp_path, monkeypatch, job
):
    def measure_rows_read(days):
        work_dir = tmp_path / str(days)
        dates = enumerate(f"2024-06-{day + 1:02}" for day in range(days))
        history = [start(f"{n}/{day}", date) for day, date in dates for n in range(600)]
        write_rows(
            work_dir / "in/history.parquet",
            RECORDS.schema,
            make_stream_records(history),
        )
        job(spark, f"{work_dir}/in", f"{work_dir}/out", f"{work_dir}/state")
        batch = [end("7/0"), end("300/0"), start("new", "2024-06-01")]
        write_rows(
            work_dir / "in/batch.parquet",
            RECORDS.schema,
            make_stream_records(batch, len(history)),
        )
        with recorded(spark) as event_log:
            job(spark, f"{work_dir}/in", f"{work_dir}/out", f"{work_dir}/state")
        assert (
            jobs.read_stream_metrics(spark, f"{work_dir}/out")
            .where("applied < records")
            .isEmpty()
        )
        return event_log.rows_read()

    monkeypatch.setattr(key_index, "ROWS_PER_GROUP", 100)
    assert measure_rows_read(days=20) < 1.5 * measure_rows_read(days=2)


def test_two_base64_streams_apply_in_global_sequence_order(spark, tmp_path):
    def encode_line(sequence_no, payload):
        return json.dumps(
            {"sequence_no": sequence_no, "data": base64.b64encode(payload).decode()}
        )

    start_payload = start("a")[1].encode()
    end_payload = end("a", fare_amount="12")[1].encode()
    # Synthetic records, deliberately corrupted for this test.
    undecodable = [
        "{",
        '{"sequence_no": 4, "data": "?"}',
        encode_line(5, b"\xff"),
        encode_line(None, end_payload),
    ]
    write_text(tmp_path / "starts/1.json", encode_line(2, start_payload), "")
    paths = [f"{tmp_path}/{name}" for name in ("starts", "ends", "out", "state")]
    for name, end_lines in {
        "1": [*undecodable, encode_line(1, end_payload)],
        "2": [encode_line(3, end_payload)],
    }.items():
        write_text(tmp_path / f"ends/{name}.json", *end_lines)
        store = jobs.run_two_stream_job(spark, *paths)

    assert collect_rows(store.fare_reports.latest(), "count_trips", "total_fare") == [
        (1, 12.0)
    ]
    assert collect_rows(store.set_aside.read(), "reason", "payload") == [
        ("no_trip", end_payload.decode()),
        *(("undecodable", text) for text in sorted(undecodable)),
    ]


@pytest.fixture
def muddled(spark):
    messages = [
        *(end("early", fare_amount="1"), start("early")),
        *(start("erased"), end("erased", fare_amount="2"), start("erased")),
        *(start("open"), end("open", tip_amount=None)),
        *(start("done"), end("done", fare_amount="8.005"), end("done", tip_amount="1")),
        *(start("never", estimated_fare_amount=""), end("never", fare_amount="n/a")),
    ]
    return table(spark, RECORDS.schema, *make_stream_records(messages))


def test_rebuild_recovers_out_of_order_and_overwritten_end_events(muddled):
    assert collect_rows(trips.rebuild(muddled), "trip_id", "status", "fare_amount") == [
        ("done", "COMPLETED", Decimal("8.01")),
        ("early", "COMPLETED", 1),
        ("erased", "COMPLETED", 2),
        ("open", "STARTED", None),
    ]


def test_open_trips_count_as_zero_fare_and_include_reason(muddled):
    fares = reports.daily_fares(trips.replay(muddled))
    assert collect_rows(fares) == [("2024-06-03", 8.005, 4, 8.005, 0.0, 8.005 / 4)]
    assert collect_rows(trips.open_trips(muddled), "trip_id", "starts", "reason") == [
        ("early", 1, "end_too_early"),
        ("erased", 2, "end_erased"),
        ("open", 1, "no_end"),
    ]


@pytest.mark.parametrize(
    "tuning", [{}, LARGE_TABLE_CONF], ids=["few orphans", "very many"]
)
def test_finds_orphan_end_events_even_with_invalid_amounts(spark, muddled, tuning):
    with settings(spark, tuning):
        orphans = collect_rows(records.find_orphan_ends(muddled), "trip_id", "reason")
    assert orphans == [("early", "start_later"), ("never", "never_started")]


def test_parse_reports_first_validation_error(spark):
    expected_errors = {
        (START, "[]"): "not_an_object",
        start("", estimated_fare_amount=None): "trip_id",
        (START, '{"trip_id": "a"}'): "estimated_fare_amount",
        end("a", total_amount="", tip_amount=None): "tip_amount",
        end("a"): None,
        start("a", fare_amount="n/a"): None,
    }
    parsed = records.parse(
        table(spark, RECORDS.schema, *make_stream_records(expected_errors))
    )
    assert collect_rows(parsed, "sequence_no", "fault") == list(
        enumerate(expected_errors.values())
    )
