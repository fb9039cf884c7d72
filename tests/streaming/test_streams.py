import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakeloom.errors import MissingCheckpoint
from lakeloom.sources.datasets import Dataset
from lakeloom.streaming.records import MAX_BATCH_BYTES_KEY, open_stream, to_records
from lakeloom.streaming.runs import await_all, run_append, run_batches, start_append
from lakeloom.streaming.windows import aggregate_closed_windows
from tests.support import (
    delete_last_commit,
    collect_rows,
    settings,
    table,
    collect_values,
    write_rows,
)

IDS = Dataset("ids", "id int")
TIMES = Dataset("times", "time timestamp")


def test_files_are_appended_exactly_once_across_crashes_regardless_of_age(
    spark, tmp_path
):
    def run_stream(checkpoint="checkpoint"):
        stream_df = open_stream(spark, f"{tmp_path}/in", IDS)
        run_append(stream_df, f"{tmp_path}/out", f"{tmp_path}/{checkpoint}")

    write_rows(tmp_path / "in/a.parquet", IDS.schema, [(1,), (1,), (None,)])
    run_stream()
    delete_last_commit(tmp_path / "checkpoint")
    write_rows(tmp_path / "in/restored.parquet", IDS.schema, [(2,)])
    os.utime(tmp_path / "in/restored.parquet", (1000, 1000))
    with pytest.raises(MissingCheckpoint, match="another checkpoint"):
        run_stream("another checkpoint")
    run_stream()
    run_stream()
    assert collect_values(spark.read.parquet(f"{tmp_path}/out"), "id") == [
        None,
        1,
        1,
        2,
    ]


@pytest.mark.parametrize(
    "in_any_order, expected", [(True, {0: [1], 1: [2]}), (False, {0: [1, 2]})]
)
def test_backlog_is_split_into_micro_batches_only_if_order_does_not_matter(
    spark, tmp_path, in_any_order, expected
):
    for name, file_index in (("b", 1), ("a", 2)):
        write_rows(tmp_path / f"in/{name}.parquet", IDS.schema, [(file_index,)])
        os.utime(tmp_path / f"in/{name}.parquet", (file_index, file_index))
    batches = {}

    def record_batch(batch_df, batch_id):
        batches[batch_id] = collect_values(batch_df, "id")

    with settings(spark, {MAX_BATCH_BYTES_KEY: "1"}):
        stream_df = open_stream(spark, f"{tmp_path}/in", IDS, in_any_order)
        run_batches(stream_df, record_batch, f"{tmp_path}/checkpoint")
    assert batches == expected


def test_open_stream_accepts_streaming_dataframe_as_source(spark):
    rate_df = (
        spark.readStream.format("rate").load().withColumnRenamed("timestamp", "time")
    )
    stream_df = open_stream(spark, rate_df, TIMES)
    assert stream_df.isStreaming and stream_df.dtypes == [("time", "timestamp")]


def test_window_is_emitted_once_on_close_and_late_events_are_dropped(spark, tmp_path):
    def ingest_and_get_counts(name, *event_times):
        rows = [
            (datetime.fromisoformat(f"2024-06-01 00:{mm_ss}"),) for mm_ss in event_times
        ]
        write_rows(tmp_path / f"in/{name}.parquet", TIMES.schema, [*rows, (None,)])
        events_df = open_stream(spark, f"{tmp_path}/in", TIMES)
        duration = timedelta(minutes=2)
        windows_df = aggregate_closed_windows(
            events_df, "time", duration, duration, [], [F.count("*").alias("events")]
        )
        run_append(windows_df, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        output_df = spark.read.parquet(f"{tmp_path}/out")
        return collect_rows(output_df.select(F.minute("window_start"), "events"))

    assert ingest_and_get_counts("first", "00:10", "01:00", "03:00", "04:00") == [
        (0, 2)
    ]
    assert ingest_and_get_counts("second", "01:30", "02:10", "20:00") == [
        (0, 2),
        (2, 2),
        (4, 1),
    ]


def test_one_failing_query_stops_the_others(spark, tmp_path):
    write_rows(tmp_path / "in/a.parquet", IDS.schema, [(1,)])
    stream_df = open_stream(spark, f"{tmp_path}/in", IDS)
    failing_df = stream_df.where(
        F.raise_error(F.lit("made-up failure")).cast("boolean")
    )
    queries = [
        start_append(
            df, f"{tmp_path}/{name}", f"{tmp_path}/{name}_state", interval="1 second"
        )
        for name, df in (("healthy", stream_df), ("broken", failing_df))
    ]
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        await_all(queries)
    assert not any(query.isActive for query in queries)


def test_rows_are_serialized_to_keyed_json_records(spark):
    records_df = to_records(table(spark, "id int, note string", (7, None)), "id")
    assert collect_rows(records_df) == [
        ("7", '{"id":"7","note":""}', "eyJpZCI6IjciLCJub3RlIjoiIn0=")
    ]
