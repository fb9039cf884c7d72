import base64
import json
from datetime import datetime

import pytest

from lakeloom.errors import MissingCheckpoint
from lakeloom.sources.tables import BatchTable
from lakeloom.web import events, jobs, reports
from lakeloom.web.events import RECORDS
from tests.support import (
    crashing,
    delete_last_commit,
    collect_rows,
    table,
    collect_values,
    write_rows,
)


def encode_base64(payload):
    return base64.b64encode(payload).decode()


def encode_event(**fields):
    return encode_base64(json.dumps(fields).encode())


def make_stream_records(*payloads, first=0):
    return [
        (f"r{n:02}", datetime(2024, 6, 3), payload)
        for n, payload in enumerate(payloads, first)
    ]


def test_dead_letters_report_first_matching_reason(spark):
    # Synthetic records, deliberately corrupted for this test.
    reasons = {
        "e30": "bad_base64",
        encode_base64(b'{"city": "\xff"}'): "bad_utf8",
        "": "not_an_object",
        encode_base64(b"null"): "not_an_object",
        encode_event(browser=None): "null_field",
        encode_event(traffic_source=None): "null_field",
    }
    records = table(
        spark,
        RECORDS.schema,
        *make_stream_records(*reasons, encode_event(), encode_event(id="x", city=None)),
    )
    assert (
        dict(
            collect_rows(
                events.get_dead_letters(events.decode(records)), "data", "reason"
            )
        )
        == reasons
    )


def test_classifies_devices_and_traffic_by_case_sensitive_substrings(spark):
    expected = [
        ("", "", "No", "Direct"),
        ("Mobile Reader", "Email via Google", "Yes", "Search Engine"),
        ("android", "facebook", "No", "Direct"),
        ("on Android", "Weekly Email", "Yes", "Email"),
        ("on an iPad", "Email from YouTube", "Yes", "Social Media"),
    ]
    payloads = (
        encode_event(browser=browser, traffic_source=source)
        for browser, source, *_ in expected
    )
    enriched = events.extract_enriched_events(
        table(spark, RECORDS.schema, *make_stream_records(*payloads))
    )
    assert (
        collect_rows(enriched, "browser", "traffic_source", *events.DERIVED_COLUMNS)
        == expected
    )


def test_transform_records_returns_csv_line_or_original_payload_on_failure(spark):
    records = table(
        spark,
        RECORDS.schema,
        *make_stream_records(encode_event(id="x", city=' "Ä",\n', uri=None), "?"),
    )
    expected_line = '"x","","",""," ""Ä"",\n","","","No","","Direct","",""\n'
    assert collect_rows(events.transform_records(records)) == [
        ("r00", "Ok", encode_base64(expected_line.encode())),
        ("r01", "ProcessingFailed", "?"),
    ]


def test_ids_are_compared_as_numbers(spark):
    payloads = (
        encode_event(id=text, user_id=text)
        for text in ("9", "010", "10", "guest", "41.0")
    )
    enriched = events.extract_enriched_events(
        table(spark, RECORDS.schema, *make_stream_records(*payloads))
    )
    assert collect_rows(reports.get_recent_clicks(enriched, 4), "row_no", "id") == [
        (1, 10),
        (2, 10),
        (3, 9),
        (4, None),
    ]
    assert collect_rows(reports.traffic_attribution(enriched)) == [("Direct", 2)]


def test_delivers_records_exactly_once_across_crashes_and_replays(spark, tmp_path):
    def run_job(checkpoint="checkpoint"):
        paths = (
            f"{tmp_path}/{name}" for name in ("in", "events", "errors", checkpoint)
        )
        return jobs.run_delivery_job(spark, *paths)

    city = ' a,"b"\r\n\0\\'
    write_rows(
        tmp_path / "in/1.parquet",
        RECORDS.schema,
        make_stream_records(*[encode_event(city=city)] * 2, "?"),
    )
    with crashing(BatchTable, "write", lambda table, *_: table.path.endswith("errors")):
        run_job()
    run_job()
    write_rows(
        tmp_path / "in/2.parquet", RECORDS.schema, make_stream_records("!", first=3)
    )
    run_job()
    delete_last_commit(tmp_path / "checkpoint/stream")
    delivery = run_job()
    with pytest.raises(MissingCheckpoint, match="another checkpoint"):
        run_job("another checkpoint")

    assert (
        collect_rows(delivery.events.read(), "id", "city", "state")
        == [(None, city, "")] * 2
    )
    assert collect_values(delivery.errors.read(), "data") == ["!", "?"]
    assert collect_rows(delivery.counts.read()) == [(0, 1), (2, 1)]
