"""Column expressions for JSON, CSV and base64 strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?+)*+)'
_QUOTED_SEGMENT_PATTERN = r'"((?:[^"]++|"")*+)"?+'


def to_string_valued_json(columns: Mapping[str, Column]) -> Column:
    """Serialize columns to a JSON object of string values, with nulls as empty strings."""
    fields = (
        F.coalesce(c.cast("string"), F.lit("")).alias(name)
        for name, c in columns.items()
    )
    return F.to_json(F.struct(*fields))


def to_base64(text: Column) -> Column:
    """Encode the text's UTF-8 bytes as standard padded base64, without line breaks."""
    return F.replace(F.base64(text.cast("binary")), F.lit("\r\n"), F.lit(""))


def split_csv(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields. Commas inside double quotes are literal."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN))
    # A line never contains a newline, so use one as the delimiter to unquote all fields at once.
    unquoted = F.regexp_replace(
        F.array_join(fields, "\n"), _QUOTED_SEGMENT_PATTERN, "$1"
    )
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    return F.when(line.contains('"'), F.split(unescaped, "\n")).otherwise(
        F.split(line, ",")
    )


def to_quoted_csv_line(fields: Iterable[Column]) -> Column:
    """Build a newline-terminated CSV record with fields quoted, quotes doubled and nulls empty."""
    escaped = (
        F.replace(F.coalesce(f, F.lit("")), F.lit('"'), F.lit('""')) for f in fields
    )
    return F.concat(F.lit('"'), F.concat_ws('","', *escaped), F.lit('"\n'))
