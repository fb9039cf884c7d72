"""Read, split and write web archive files on any file system that Spark supports."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.documents import to_bytes_list
from lakeloom.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    apply_arrow_udf,
)
from lakeloom.sources.filesystem import Location, escape_glob

FRAMES_SCHEMA = (
    "path string, offset bigint, version string, header string, "
    "http_headers binary, payload binary, problem string"
)

_GZIP_MAGIC = b"\x1f\x8b"
_HTTP_HEADERS = re.compile(rb"HTTP/\d.*?\n\r?\n", re.DOTALL)


class Frame(NamedTuple):
    """A record, or a corrupt range if ``problem`` is set, at an offset in the decompressed file."""

    offset: int
    version: str | None = None
    header: bytes = b""
    block: bytes = b""
    is_http: bool = False
    problem: str | None = None


def read_files(spark: SparkSession, input_dir: str, pattern: str) -> DataFrame:
    """Recursively read files as ``path`` and ``content``. Each task holds one file at a time."""
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return reader.load(escape_glob(input_dir), "binaryFile").select("path", "content")


def split_into_frames(
    files: DataFrame, parse_frames: Callable[[BinaryIO], Iterator[Frame]]
) -> DataFrame:
    """Split plain or gzipped files into one row per frame, using streaming decompression.

    A null or empty file has no frames. On corrupt gzip data, the file's last frame reports a
    ``problem`` at the offset where decompression failed.
    """

    def iter_frames(content: bytes) -> Iterator[Frame]:
        stream = io.BytesIO(content)
        if content.startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream)
        try:
            yield from parse_frames(stream)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield Frame(stream.tell(), problem="damaged compression")

    def split_files(batches: Batches) -> Iterator[Columns]:
        column_names = [field.split()[0] for field in FRAMES_SCHEMA.split(", ")]
        rows, size = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for frame in iter_frames(content.as_py() or b""):
                    rows.append(_frame_to_row(path, frame))
                    if (
                        size := size + len(frame.header) + len(frame.block)
                    ) >= SLICE_BYTES:
                        yield dict(zip(column_names, zip(*rows)))
                        rows, size = [], 0
        if rows:
            yield dict(zip(column_names, zip(*rows)))

    return map_batches(files.select("path", "content"), split_files, FRAMES_SCHEMA)


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, to avoid over-allocating if the length is wrong."""
    chunks = []
    while length and (chunk := stream.read(min(length, SLICE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def write_files(
    records: DataFrame, output_dir: str, suffix: str, level: int = 3
) -> None:
    """Write the binary ``record`` column to a new directory, one gzip member per record.

    Uses Spark's text writer, whose commit protocol makes task retries safe. The writer appends a
    separator to every value, so each member's trailing zero byte is used as the separator. A member
    of 16 MiB or more ends in a nonzero byte, so an empty member is appended to it.
    """

    def to_gzip_member(record: bytes) -> bytes:
        compressed = gzip.compress(record, level, mtime=0)
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )

    def compress(values: pa.Array) -> Columns:
        return {
            "member": [to_gzip_member(record)[:-1] for record in to_bytes_list(values)]
        }

    members = apply_arrow_udf(compress, "member binary", F.col("record"))[
        "member"
    ].cast("string")
    records.select(members).write.text(output_dir, compression="none", lineSep="\0")
    output_location = Location(records.sparkSession, output_dir)
    for name in output_location.names("part-*.txt"):
        (output_location / name).rename(name.removesuffix(".txt") + suffix)


def _frame_to_row(path: str, frame: Frame) -> tuple:
    match = _HTTP_HEADERS.match(frame.block) if frame.is_http else None
    http_headers, payload = (
        (match[0], frame.block[match.end() :]) if match else (None, frame.block)
    )
    header = frame.header.decode(errors="replace").strip("\r\n")
    return (
        path,
        frame.offset,
        frame.version,
        header,
        http_headers,
        payload,
        frame.problem,
    )
