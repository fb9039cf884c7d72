"""The library's CSV format: lossless export with a header row, and loading by column position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from lakeloom.operators.projections import quoted_name
from lakeloom.sources.datasets import parse_schema
from lakeloom.sources.filesystem import escape_glob

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Multiline CSV files are not splittable, so keep each one small enough for a single task.
    "maxRecordsPerFile": "250000",
}
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    # If unset, this defaults to the NUL character, which would then be dropped next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
    # An empty field is always read as null, and so is "" unless nullValue is overridden.
    # Use Unicode noncharacters as the sentinel, since they don't occur in real text.
    "nullValue": "\ufffe\uffff",
}


def write_csv(
    df: DataFrame, folder: str, quote_all: bool = False, compression: str | None = None
) -> None:
    """Overwrite ``folder`` with CSV files written in parallel, each with a header row.

    Nulls become empty fields and empty strings become ``""``. With ``quote_all`` both are ``""``.
    """
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS, quoteAll=quote_all)
    writer.csv(folder, compression=compression)


def load_csv(
    spark: SparkSession, folder: str, schema: str, line_end: str = "\n"
) -> DataFrame:
    """Bulk-load CSV files by column position, ignoring headers. The inverse of :func:`write_csv`.

    Fields may span lines, so each file is read by one task. A value that cannot be cast to its
    declared type fails the read instead of becoming null.
    """
    fields = parse_schema(schema)
    positional_schema = ", ".join(f"_{index} string" for index in range(len(fields)))
    reader = spark.read.schema(positional_schema).options(**READ_OPTIONS)
    raw_records = reader.csv(escape_glob(folder), multiLine=True, lineSep=line_end)
    return raw_records.selectExpr(
        *(_build_cast_sql(f"_{index}", field) for index, field in enumerate(fields))
    )


def _build_cast_sql(column: str, field: StructField) -> str:
    """Build SQL to cast a string column. Quoted empty strings become null for non-string types."""
    expr = column
    data_type = field.dataType.simpleString()
    if data_type != "string":
        error_expr = (
            f"raise_error('A CSV field is not a valid {data_type}: ' || {column})"
        )
        expr = f"if({column} != '', coalesce(try_cast({column} AS {data_type}), {error_expr}), NULL)"
    return f"{expr} AS {quoted_name(field.name)}"
