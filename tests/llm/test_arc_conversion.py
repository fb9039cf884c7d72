"""All crawl data in this file, including the corrupt records, is synthetic."""

import base64
import gzip
import hashlib
import uuid
import zlib

import pytest
from pyspark.sql import functions as F

from lakeloom.llm import arc, warc
from lakeloom.llm.arc_conversion import convert_arc
from lakeloom.llm.archive_files import read_files, write_files
from tests.support import (
    LARGE_TABLE_CONF,
    apply_column_function,
    at,
    collect_rows,
    settings,
    table,
)

FILE_SCHEMA = "path string, content binary, payload string"
HTTP_OK_HEADER = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
# Embeds a fake ARC header line; only the declared record length identifies it as payload.
BINARY_PAYLOAD = (
    bytes(range(256))
    + b"\nhttp://in.test/ 1.1.1.1 19990101000000 text/html 3\nWARC/1.0\r\n"
)


def make_arc_record(url, block, date="19961104142103", more=""):
    return (
        f"{url} 192.0.2.7 {date} text/html{more} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def description(version, more=""):
    return make_arc_record(
        "filedesc://crawl.arc", f"{version} 0 Test\nURL and so on\n".encode(), more=more
    )


def parse_warc_records(folder):
    """Parse WARC files independently of lakeloom, asserting one valid record per gzip member."""
    for path in sorted(folder.glob("*.warc.gz")):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (
                version == "WARC/1.1"
                and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            assert fields["WARC-Block-Digest"] == sha1_digest(block[:-4])
            yield fields | {"block": block[:-4]}
            remaining = decompressor.unused_data


def sha1_digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_warc_folder(spark, folder):
    return warc.read_warc(read_files(spark, str(folder), warc.FILE_PATTERN))


def test_read_arc_parses_v1_and_v2_headers(spark, tmp_path):
    v2_fields = " 302 abc123 http://moved.test/ 120 crawl.arc"
    (tmp_path / "one.arc").write_bytes(
        description(1)
        + make_arc_record("http://a.test/x y", HTTP_OK_HEADER + BINARY_PAYLOAD)
    )
    members = description(2, " 200 - - 0 crawl.arc"), make_arc_record(
        "ftp://b.test/", b"", "20010203", v2_fields
    )
    (tmp_path / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    (tmp_path / "notes.txt").write_text("no archive")

    records = arc.read_arc(read_files(spark, str(tmp_path), arc.FILE_PATTERN)).where(
        "offset > 0"
    )
    assert collect_rows(
        records, "version", "url", "date", "ip_address", "result_code", "location"
    ) == [
        ("1", "http://a.test/x y", at("1996-11-04 14:21:03"), "192.0.2.7", None, None),
        (
            "2",
            "ftp://b.test/",
            at("2001-02-03 00:00:00"),
            "192.0.2.7",
            302,
            "http://moved.test/",
        ),
    ]
    assert collect_rows(records, "http_headers", "payload") == [
        (None, b""),
        (HTTP_OK_HEADER, BINARY_PAYLOAD),
    ]


def test_conversion_sets_warc_types_dates_and_digests(spark, tmp_path):
    blocks = {
        "http://a.test/x y": HTTP_OK_HEADER + BINARY_PAYLOAD,
        "dns:a.test": b"A 192.0.2.7",
        "ftp://a.test/": b"",
    }
    crawl = description(1) + b"".join(make_arc_record(*item) for item in blocks.items())
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        errors_df = convert_arc(
            table(spark, FILE_SCHEMA, ("a.arc", crawl)), f"{tmp_path}/out"
        )
    warcinfo, http_record, dns_record, ftp_record = records = list(
        parse_warc_records(tmp_path / "out")
    )

    assert collect_rows(errors_df) == []
    types = [record["WARC-Type"] for record in records]
    assert types == ["warcinfo", "response", "response", "resource"]
    assert {record["WARC-Date"] for record in records} == {"1996-11-04T14:21:03Z"}
    assert len({record["WARC-Record-ID"] for record in records}) == 4
    assert [
        record["block"] for record in (http_record, dns_record, ftp_record)
    ] == list(blocks.values())
    assert http_record["WARC-Payload-Digest"] == sha1_digest(BINARY_PAYLOAD)
    assert (
        http_record["WARC-Target-URI"] == "http://a.test/x%20y"
        and "WARC-Target-URI" not in warcinfo
    )
    pages = read_warc_folder(spark, tmp_path / "out").where("url LIKE 'http%'")
    assert collect_rows(pages, "http_headers", "payload", "problem") == [
        (HTTP_OK_HEADER, BINARY_PAYLOAD, None)
    ]


@pytest.mark.parametrize(
    "by_url, original, tuning", [(False, "b", {}), (True, "c", LARGE_TABLE_CONF)]
)
def test_duplicates_meeting_min_size_become_revisit_records(
    spark, tmp_path, by_url, original, tuning
):
    files = [
        (
            name,
            make_arc_record(f"http://{name}/", HTTP_OK_HEADER + b"x" * 10, day)
            + make_arc_record("http://s/", HTTP_OK_HEADER + b"x" * 9),
        )
        for name, day in {"a": "20020202", "b": "20010101", "c": "20030303"}.items()
    ]
    with settings(spark, tuning):
        priority_col = F.col("url") if by_url else None
        convert_arc(
            table(spark, FILE_SCHEMA, *files), f"{tmp_path}/out", 10, priority_col
        )
    records_by_uri = {
        record["WARC-Target-URI"]: record
        for record in parse_warc_records(tmp_path / "out")
    }
    original_record = records_by_uri.pop(f"http://{original}/")
    small_record = records_by_uri.pop("http://s/")

    assert (
        original_record["WARC-Type"] == small_record["WARC-Type"] == "response"
        and len(records_by_uri) == 2
    )
    for revisit in records_by_uri.values():
        assert (revisit["WARC-Type"], revisit["block"]) == ("revisit", HTTP_OK_HEADER)
        assert revisit["WARC-Refers-To"] == original_record["WARC-Record-ID"]
        assert revisit["WARC-Refers-To-Date"] == original_record["WARC-Date"]
        assert revisit["WARC-Payload-Digest"] == original_record["WARC-Payload-Digest"]


def test_reports_corrupt_records_and_converts_valid_ones(spark, tmp_path):
    valid_record = make_arc_record("http://good.test/", HTTP_OK_HEADER + b"fine")
    files = {
        "junk": valid_record + b"not a\nheader\n" + valid_record,
        "short": valid_record.replace(b"fine", b"fine and longer") + valid_record,
        "cut": valid_record + valid_record[:-3],
        "date": make_arc_record("http://a.test/", b"", date="19961399000000"),
        "gzip": gzip.compress(valid_record) + gzip.compress(valid_record)[:15],
        "empty": b"",
        "null": None,
        None: valid_record,
    }
    errors_df = convert_arc(
        table(spark, FILE_SCHEMA, *files.items()), f"{tmp_path}/out"
    )
    assert collect_rows(errors_df, "path", "offset", "problem") == [
        ("cut", len(valid_record), "wrong length"),
        ("date", 0, "impossible date"),
        ("gzip", len(valid_record + b"http"), "damaged compression"),
        ("junk", len(valid_record), "malformed header"),
        ("short", 0, "wrong length"),
    ]
    assert [record["block"] for record in parse_warc_records(tmp_path / "out")] == [
        HTTP_OK_HEADER + b"fine"
    ] * 6


def test_read_warc_resumes_after_corrupt_record(spark):
    valid_record = (
        b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: 2\r\n\r\nok\r\n\r\n"
    )
    records = warc.read_warc(
        table(
            spark,
            FILE_SCHEMA,
            ("a", valid_record + b"junk\n" + valid_record + valid_record[:-5]),
        )
    )
    assert [
        row[1:] for row in collect_rows(records, "offset", "record_type", "problem")
    ] == [
        ("resource", None),
        (None, "malformed header"),
        ("resource", None),
        ("resource", "wrong length"),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert collect_rows(convert_arc(table(spark, FILE_SCHEMA), f"{tmp_path}/out")) == []
    assert collect_rows(read_warc_folder(spark, tmp_path / "out")) == []


def test_large_record_produces_valid_gzip_file(spark, tmp_path):
    record_expr = "binary(repeat('x', if(id = 0, 17000000, 1))) AS record"
    records = spark.range(0, 2, 1, 1).selectExpr(record_expr)
    write_files(records, f"{tmp_path}/out", ".gz")
    [path] = (tmp_path / "out").glob("*.gz")
    assert gzip.decompress(path.read_bytes()) == b"x" * 17_000_001


def test_record_ids_are_version_5_uuids(spark):
    names = [f"http://é.test/{n}" for n in range(40)]
    expected = {name: f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>" for name in names}
    assert apply_column_function(spark, warc.record_id, names) == expected
