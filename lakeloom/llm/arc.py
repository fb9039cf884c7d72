"""Reader for versions 1 and 2 of ARC, the legacy web crawl archive format.

Each record is a header line of space-separated fields, followed by a content block whose length in
bytes is given by the last field. The first record is the file description, which declares the
format version and therefore the header fields.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.archive_files import Frame, read_block, split_into_frames

FILE_PATTERN = "*.{arc,arc.gz}"
DESCRIPTION_SCHEME = "filedesc:"

# Header fields that follow the URL, in order, for each format version.
FIELDS = {
    "1": ("ip_address", "archive_date", "content_type", "length"),
    "2": (
        "ip_address",
        "archive_date",
        "content_type",
        "result_code",
        "checksum",
        "location",
        "declared_offset",
        "filename",
        "length",
    ),
}

# Crawled URLs can contain unescaped spaces, so fields are indexed from the end of the line.
_HEADER_PATTERNS = {
    version: re.compile(
        rb"\S.* \S+ \d{8,17}(?: \S+){%d} (\d{1,18})\r?\n" % (len(fields) - 3)
    )
    for version, fields in FIELDS.items()
}


def read_arc(files_df: DataFrame) -> DataFrame:
    """Parse ARC files, given as ``path`` and ``content`` columns, into records with header fields.

    ``http_headers`` is null unless the record contains an HTTP response. Fields that are absent
    from the format version or contain a dash are null. Timestamps are UTC and right-padded with
    zeros. Malformed input yields a row with ``problem`` set, and parsing resumes at the next header
    line.
    """
    frames_df = split_into_frames(files_df, _parse_frames).withColumn(
        "fields", F.split("header", " ")
    )
    padded_date = F.rpad(_get_header_field("archive_date"), 14, "0")
    num_url_parts = F.size("fields") - _select_by_version(
        {v: len(fields) for v, fields in FIELDS.items()}
    )
    string_fields = ("ip_address", "content_type", "checksum", "location")
    records_df = frames_df.select(
        "path",
        "offset",
        "version",
        "header",
        F.array_join(F.slice("fields", 1, num_url_parts), " ").alias("url"),
        F.try_to_timestamp(
            F.concat(padded_date, F.lit("Z")), F.lit("yyyyMMddHHmmssX")
        ).alias("date"),
        *(
            F.nullif(_get_header_field(name), F.lit("-")).alias(name)
            for name in string_fields
        ),
        _get_header_field("result_code").try_cast("int").alias("result_code"),
        "http_headers",
        "payload",
        "problem",
    )
    date_error = F.when(F.isnull("date"), "impossible date")
    return records_df.withColumn("problem", F.coalesce("problem", date_error))


def _get_header_field(name: str) -> Column:
    indices = {
        v: fields.index(name) - len(fields)
        for v, fields in FIELDS.items()
        if name in fields
    }
    return F.try_element_at("fields", _select_by_version(indices))


def _select_by_version(values: dict[str, int]) -> Column:
    return F.coalesce(
        *(F.when(F.col("version") == v, value) for v, value in values.items())
    )


def _parse_frames(stream: BinaryIO) -> Iterator[Frame]:
    version, needs_resync, position = None, False, 0
    while line := stream.readline():
        offset, position = position, position + len(line)
        if line.isspace():
            continue
        is_description = line.startswith(DESCRIPTION_SCHEME.encode())
        # Infer the version from the header format until a file description declares it.
        candidate_versions = [version] if version and not is_description else ["2", "1"]
        header_version = next(
            (v for v in candidate_versions if _HEADER_PATTERNS[v].fullmatch(line)), None
        )
        if header_version is None:
            if not needs_resync:
                yield Frame(offset, header=line, problem="malformed header")
            needs_resync = True
            continue

        length = int(line.rpartition(b" ")[2])
        block = read_block(stream, length)
        # ARC writers differ on whether a description's length includes the trailing blank line.
        terminator = b"" if is_description else stream.readline()
        position += len(block) + len(terminator)
        needs_resync = len(block) < length or bool(terminator.strip())
        if is_description:
            declared_version = block[:1].decode(errors="replace")
            version = declared_version if declared_version in FIELDS else None
        is_http = line[:4].lower() == b"http"
        yield Frame(
            offset,
            header_version,
            line,
            block,
            is_http,
            "wrong length" if needs_resync else None,
        )
