"""Serialize and parse WARC (ISO 28500) records as Spark columns."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.archive_files import Frame, read_block, split_into_frames

FILE_PATTERN = "*.{warc,warc.gz}"
# The standard profile for a revisit record whose payload is stored in another record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# The base32hex alphabet produced by Spark's conv, and the RFC 4648 base32 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_VERSION_LINE = re.compile(rb"WARC/(\d+\.\d+)\r?\n")
_CONTENT_LENGTH = re.compile(rb"(?im)^Content-Length:\s*(\d{1,18})\s*$")
_HTTP_CONTENT_TYPE = re.compile(rb"(?im)^Content-Type:\s*application/http")


def serialize_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize a record to bytes. Null fields are omitted; line breaks in fields become spaces."""
    fields = {**fields, "Content-Length": F.length(block).cast("string")}
    lines = (
        F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]", " "))
        for name, value in fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    return F.concat(header, F.lit(b"\r\n\r\n"), block, F.lit(b"\r\n\r\n"))


def record_id(name: Column) -> Column:
    """Return the UUIDv5 of ``name`` in the URL namespace, so that ids are stable across reruns."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))

    def format_urn(hex_digest: Column) -> Column:
        variant = F.translate(hex_digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
        parts = [
            hex_digest.substr(*span)
            for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        ]
        return F.format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
        )

    # Bind the digest to a lambda variable so that Spark computes it once, not once per part.
    return F.transform(F.array(digest), format_urn)[0]


def format_sha1_digest(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to the conventional ``sha1:<base32>`` format."""
    groups = (
        F.lpad(F.conv(sha1.substr(start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    base32_digest = F.translate(
        F.concat(*groups), _BASE32HEX_ALPHABET, _BASE32_ALPHABET
    )
    return F.concat(F.lit("sha1:"), base32_digest)


def format_date(timestamp: Column) -> Column:
    """Format a timestamp as a WARC date in UTC, regardless of the session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    return F.concat(
        F.replace(utc_timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def read_warc(files: DataFrame) -> DataFrame:
    """Parse WARC files, given as ``path`` and ``content``, into records with their main fields.

    ``header`` holds all fields as text, and ``http_headers`` is null unless the record contains an
    HTTP response. Malformed input produces a row with ``problem`` set, and parsing resumes at the
    next record. Null and empty files produce no rows.
    """
    return split_into_frames(files, _parse_frames).select(
        "path",
        "offset",
        "header",
        extract_header_field("WARC-Type").alias("record_type"),
        extract_header_field("WARC-Record-ID").alias("record_id"),
        extract_header_field("WARC-Target-URI").alias("url"),
        F.try_to_timestamp(extract_header_field("WARC-Date")).alias("date"),
        extract_header_field("WARC-Payload-Digest").alias("payload_digest"),
        extract_header_field("WARC-Refers-To").alias("refers_to"),
        "http_headers",
        "payload",
        "problem",
    )


def extract_header_field(name: str, header: Column | str = "header") -> Column:
    """Return the first value of a WARC or HTTP header field. ``name`` is case-insensitive."""
    pattern = rf"(?imd)^{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.get(F.regexp_extract_all(header, F.lit(pattern), 1), 0)


def _parse_frames(stream: BinaryIO) -> Iterator[Frame]:
    needs_resync, position = False, 0
    while line := stream.readline():
        offset, position = position, position + len(line)
        if line.isspace():
            continue
        if not (version_match := _VERSION_LINE.fullmatch(line)):
            if not needs_resync:
                yield Frame(offset, header=line, problem="malformed header")
            needs_resync = True
            continue

        lines = [stream.readline()]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(header)
        length = int(length_match[1]) if length_match else 0
        block = read_block(stream, length)
        terminator = stream.readline()
        position += len(header) + len(block) + len(terminator)
        needs_resync = (
            not length_match or len(block) < length or bool(terminator.strip())
        )
        problem = "wrong length" if needs_resync else None
        is_http = bool(_HTTP_CONTENT_TYPE.search(header))
        yield Frame(offset, version_match[1].decode(), header, block, is_http, problem)
