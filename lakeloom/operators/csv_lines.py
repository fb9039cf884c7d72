"""Parse, validate and profile CSV files with different headers as one DataFrame of lines.

Spark's CSV reader applies one schema to all files in a scan. Working on raw lines lets a single job
process any number of files using each file's own header, while large files are still split across
tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.encodings import split_csv
from lakeloom.operators.inference import compatible_type_mask, narrowest_type
from lakeloom.operators.joins import lookup_join, materialize_lookup
from lakeloom.operators.projections import with_columns_evaluated_once
from lakeloom.operators.validation import FieldType, missing_columns


def get_modification_times(lines: DataFrame) -> DataFrame:
    """Return the latest ``modified_at`` for each file."""
    return lines.groupBy("file_path").agg(F.max("modified_at").alias("modified_at"))


@dataclass(frozen=True)
class CsvLines:
    """CSV files as rows of ``file_path, line_no, line_text, modified_at``; line 1 is the header.

    Each line is one record. Empty and missing fields are read as null, and extra fields are
    ignored. Duplicate header names resolve to the first occurrence. ``headers`` holds a ``header``
    array of column names for each file that has a header.
    """

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> CsvLines:
        """Materialize the headers once, broadcasting them if small to avoid shuffling the lines."""
        return cls(lines, materialize_lookup(_extract_headers(lines)))

    def where(self, condition: Column) -> CsvLines:
        """Filter to the files whose path matches ``condition``."""
        return CsvLines(self.lines.where(condition), self.headers.where(condition))

    def records(
        self, names: Sequence[str], among: DataFrame | None = None
    ) -> DataFrame:
        """Parse the data lines, adding a string column for each header name in ``names``.

        Pass rows from :meth:`check` as ``among`` to restrict the result to those files.
        """
        data_lines = self.lines.where(_is_data_line())
        if among is None:
            return _with_fields(data_lines, self.headers, names, "left")
        return _with_fields(data_lines, among, names, "inner")

    def check(self, types: Mapping[str, FieldType], required: Column) -> DataFrame:
        """Validate the header and all data lines of every file in one pass.

        ``required`` is an array of required column names, which may depend on the file path.
        Returns one row per file with ``header``, ``modified_at``, ``has_text``, ``data_rows``, the
        sorted arrays ``missing_columns`` and ``bad_columns`` (required and present, but with a
        value that fails its type check), and ``admitted``, which is true if both arrays are empty.
        """
        non_text = {
            name: dtype for name, dtype in types.items() if dtype is not FieldType.TEXT
        }
        is_data = _is_data_line()
        type_violations = (
            F.when(F.bool_or(is_data & dtype.rejects(F.col(name))), name)
            for name, dtype in non_text.items()
        )
        file_stats = (
            _with_fields(self.lines, self.headers, list(non_text), "left")
            .groupBy("file_path")
            .agg(
                F.max("modified_at").alias("modified_at"),
                (F.count("line_text") > 0).alias("has_text"),
                F.count_if(is_data).alias("data_rows"),
                F.array(*type_violations).alias("broken"),
            )
        )
        missing = missing_columns(F.col("header"), required)
        invalid = F.sort_array(
            F.array_except(F.array_intersect("broken", required), missing)
        )
        return (
            file_stats.join(self.headers, "file_path", "left")
            .withColumns({"missing_columns": missing, "bad_columns": invalid})
            .withColumn(
                "admitted", F.size("missing_columns") + F.size("bad_columns") == 0
            )
            .drop("broken")
        )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the empty fields for each column of each file."""
    fields = lines.where(_is_data_line()).select(
        "file_path", F.posexplode(split_csv(F.col("line_text"))).alias("place", "text")
    )
    type_masks = fields.withColumn("fitting", compatible_type_mask(F.col("text")))
    profiles = type_masks.groupBy("file_path", "place").agg(
        F.count("*").alias("lines"),
        F.count("fitting").alias("filled"),
        narrowest_type(F.col("fitting")).alias("narrowest"),
    )
    columns = _extract_headers(lines).select(
        "file_path", F.posexplode("header").alias("place", "column_name")
    )
    # Every data line has a first field, so a file's maximum count equals its number of data lines.
    line_count = F.zeroifnull(F.max("lines").over(Window.partitionBy("file_path")))
    return columns.join(profiles, ["file_path", "place"], "left").select(
        "file_path",
        (F.col("place") + 1).alias("column_no"),
        "column_name",
        F.coalesce("narrowest", F.lit("string")).alias("inferred_type"),
        (line_count - F.zeroifnull("filled")).alias("empty_fields"),
    )


def _with_fields(
    lines: DataFrame, headers: DataFrame, names: Sequence[str], how: str
) -> DataFrame:
    """Extract the named fields, resolving positions once per file and splitting each line once."""
    positions = F.array(*(F.array_position("header", name) for name in names))
    position_lookup = headers.select(
        "file_path", positions.cast("array<int>").alias("_places")
    )
    joined = lookup_join(lines, position_lookup, ["file_path"], how)
    parsed = with_columns_evaluated_once(joined, _fields=split_csv(F.col("line_text")))
    fields = {
        name: F.expr(f"nullif(get(_fields, get(_places, {index}) - 1), '')")
        for index, name in enumerate(names)
    }
    return parsed.withColumns(fields).drop("_places", "_fields")


def _extract_headers(lines: DataFrame) -> DataFrame:
    header_lines = lines.where((F.col("line_no") == 1) & (F.col("line_text") != ""))
    return header_lines.select(
        "file_path", split_csv(F.col("line_text")).alias("header")
    )


def _is_data_line() -> Column:
    """Return a predicate that matches non-empty lines after the header."""
    return (F.col("line_no") > 1) & (F.col("line_text") != "")
