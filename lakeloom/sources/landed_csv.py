"""Read external CSV files, matching columns by header and rejecting malformed records.

Most files in a dataset share the same header, so all files are parsed once using the first file's
header and the typed rows are materialized in the shared directory. That pass also captures each
file's actual header, and only files with a different header are read again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from lakeloom.errors import InvalidInput, MissingColumns
from lakeloom.functions.encodings import split_csv
from lakeloom.operators.inference import with_inferred_types
from lakeloom.operators.joins import lookup_join, materialize_lookup
from lakeloom.operators.projections import union_by_name, with_columns_evaluated_once
from lakeloom.operators.validation import missing_columns
from lakeloom.plans.lineage import stored
from lakeloom.sources.csv_files import READ_OPTIONS
from lakeloom.sources.datasets import empty_table, parse_schema
from lakeloom.sources.landed_files import LandedFiles

REJECTED_SCHEMA = "file_path string, record string, reason string"


class CsvReadResult(NamedTuple):
    """The typed valid rows, and the rejected records in :data:`REJECTED_SCHEMA`."""

    rows: DataFrame
    rejected: DataFrame


def read_csv_by_name(
    files: LandedFiles,
    schema: str | None,
    multiline: bool = False,
    refuse_empty: bool = False,
) -> CsvReadResult:
    """Read CSV files by header name, allowing any column order and extra columns.

    Raises :class:`InvalidInput` if there are no files or a file is missing a column of ``schema``.
    Empty files are skipped or, with ``refuse_empty``, treated as missing every column. Records with
    the wrong field count or a value that cannot be cast are rejected. Quoted fields may span lines
    only with ``multiline``, which requires each file to be read by a single task.

    Without a schema, the result has the union of all files' columns, with nulls where a file lacks
    a column, and types are inferred from all rows. Discovering the columns takes an extra pass.
    """
    if not files.count:
        raise InvalidInput(f"There is no CSV file in {files.folder.path}")
    fields = parse_schema(schema).fields if schema else _infer_string_fields(files)
    first_header = _read_first_header(files)
    parsed_df = _parse(files, first_header, fields, multiline) if first_header else None
    headers_df = _extract_headers(files, parsed_df)
    if schema:
        headers_to_check = (
            headers_df if refuse_empty else headers_df.where(F.isnotnull("header"))
        )
        _require_columns(
            files.folder.path, headers_to_check, [field.name for field in fields]
        )
    if parsed_df is None:
        spark = files.folder.spark
        return CsvReadResult(
            empty_table(spark, schema), empty_table(spark, REJECTED_SCHEMA)
        )

    header_matches = F.col("header") == F.lit(first_header)
    record_dfs = [_drop_header_rows(parsed_df, headers_df.where(header_matches))]
    mismatched_files = sorted(
        headers_df.where(~header_matches).select("header", "file.uri").collect()
    )
    for header, group in groupby(mismatched_files, key=lambda file: file.header):
        reparsed_df = _parse(
            files, header, fields, multiline, [file.uri for file in group]
        )
        record_dfs.append(
            _drop_header_rows(reparsed_df, _extract_headers(files, reparsed_df))
        )
    records_df = union_by_name(record_dfs)
    valid_df = (
        records_df.where(F.isnull("reason"))
        .select("values.*")
        .toDF(*(f.name for f in fields))
    )
    rejected_df = records_df.where(F.isnotnull("reason")).select(
        "file_path", "record", "reason"
    )
    return CsvReadResult(
        valid_df if schema else with_inferred_types(valid_df), rejected_df
    )


def union_rejected_records(results: Mapping[str, CsvReadResult]) -> DataFrame:
    """Union the rejected records, prefixing each ``file_path`` with its directory name."""
    return union_by_name(
        result.rejected.withColumn(
            "file_path", F.concat(F.lit(f"{folder}/"), "file_path")
        )
        for folder, result in results.items()
    )


def _require_columns(
    folder: str, headers_df: DataFrame, required_columns: list[str]
) -> None:
    missing = missing_columns(F.col("header"), F.lit(required_columns))
    if (
        invalid_files := headers_df.where(F.size(missing) > 0)
        .select("file_path", missing)
        .collect()
    ):
        raise MissingColumns(folder, dict(invalid_files))


def _read_first_header(files: LandedFiles) -> list[str]:
    """Return one file's header, reading only its start, or an empty list if all files are blank."""
    if not files.has_content():
        return []
    first_row = _read_first_blocks(files).select(split_csv(F.col("value"))).first()
    return first_row[0] if first_row else []


def _infer_string_fields(files: LandedFiles) -> list[StructField]:
    if not _read_first_header(files):
        raise InvalidInput(f"No CSV file in {files.folder.path} has a header")
    lines_df = _read_first_blocks(files).withColumn(
        "place", F.monotonically_increasing_id()
    )
    first_lines_df = files.restrict(
        lines_df.groupBy("file").agg(F.min_by("value", "place").alias("line"))
    )
    headers_df = first_lines_df.groupBy("line").agg(F.min("file_path").alias("first"))
    header_rows = sorted(headers_df.select("first", split_csv(F.col("line"))).collect())
    column_names = dict.fromkeys(
        name for _, header in header_rows for name in header if name
    )
    return [StructField(name, StringType()) for name in column_names]


def _read_first_blocks(files: LandedFiles) -> DataFrame:
    lines_df = files.scan(files.folder.spark.read.format("text"))
    return lines_df.where((F.col("block") == 0) & (F.trim("value") != ""))


def _parse(
    files: LandedFiles,
    header: Sequence[str],
    fields: Sequence[StructField],
    multiline: bool,
    uris: Sequence[str] | None = None,
) -> DataFrame:
    """Parse all files, or only ``uris``, using ``header`` and materialize the records.

    Header rows are included. A record's text is retained only if it has a rejection ``reason`` or
    might be a header.
    """
    columns = [f"_{index}" for index in range(len(header))]
    reader = (
        files.folder.spark.read.format("csv")
        .schema(", ".join(f"{name} string" for name in [*columns, "misshapen"]))
        .options(**READ_OPTIONS | {"header": "false", "mode": "PERMISSIVE"})
        .options(multiLine=multiline, columnNameOfCorruptRecord="misshapen")
    )
    raw_df = files.scan(reader)
    if uris:
        raw_df = raw_df.where(F.col("file.uri").isin(*uris))

    values = []
    reasons = [F.when(F.isnotnull("misshapen"), f"not {len(header)} fields")]
    for index, field in enumerate(fields):
        raw_value = (
            F.col(columns[header.index(field.name)])
            if field.name in header
            else F.lit(None)
        )
        values.append(raw_value.try_cast(field.dataType).alias(f"_{index}"))
        cast_failed = (raw_value != "") & F.isnull(f"values._{index}")
        reasons.append(
            F.when(cast_failed, f"{field.name} is no {field.dataType.simpleString()}")
        )
    typed_df = with_columns_evaluated_once(raw_df, values=F.struct(*values))

    field_names = F.lit([field.name for field in fields])
    raw_values = F.array(F.ltrim("_0", F.lit("\ufeff")), *columns[1:])
    should_keep_text = F.isnotnull("reason") | F.arrays_overlap(raw_values, field_names)
    raw_value = F.coalesce("misshapen", F.to_csv(F.struct(*columns), {"escape": '"'}))
    return stored(
        typed_df.withColumn("reason", F.coalesce(*reasons)).select(
            "file",
            F.when(F.col("block") == 0, F.monotonically_increasing_id()).alias("place"),
            "values",
            "reason",
            F.when(should_keep_text, raw_value).alias("record"),
        ),
        compression="zstd",
    )


def _extract_headers(files: LandedFiles, parsed_df: DataFrame | None) -> DataFrame:
    """Return each listed file with its first record as ``header`` (null if it has no records)."""
    paths_df = files.listing.select("file_path")
    if parsed_df is None:
        return paths_df.withColumn("header", F.lit(None).cast("array<string>"))
    first_positions_df = parsed_df.groupBy("file").agg(F.min("place").alias("place"))
    candidates_df = parsed_df.where(
        F.isnotnull("record") & F.isnotnull("place")
    ).select("place", "record")
    line = F.btrim(F.coalesce("record", F.lit("")), F.lit("\ufeff\r\n"))
    headers_df = files.restrict(
        first_positions_df.join(candidates_df, "place", "left")
    ).select(
        "file_path",
        "file",
        F.col("place").alias("header_place"),
        split_csv(line).alias("header"),
    )
    return materialize_lookup(headers_df.join(paths_df, "file_path", "right"))


def _drop_header_rows(parsed_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    records_df = lookup_join(parsed_df, headers_df.drop("header"), ["file"])
    return records_df.where(~F.col("place").eqNullSafe(F.col("header_place")))
