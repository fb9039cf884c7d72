"""Type inference for string columns, based on all of their values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.labels import first_matching_label
from lakeloom.functions.numbers import is_number, to_integer
from lakeloom.functions.times import lenient_time
from lakeloom.operators.projections import quoted_col

# Bit flags for the candidate types, ordered narrowest first.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4, "timestamp": 8}


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of compatible types for :func:`narrowest_type`, or null for empty text."""
    return (
        F.when(text.isNull() | (text == ""), None)
        .when(to_integer(text).isNotNull(), _TYPE_BITS["bigint"] | _TYPE_BITS["double"])
        .when(is_number(text), _TYPE_BITS["double"])
        .when(text.rlike(r"(?i)\A(?:true|false)\z"), _TYPE_BITS["boolean"])
        .when(lenient_time(text).isNotNull(), _TYPE_BITS["timestamp"])
        .otherwise(0)
    )


def narrowest_type(fitting: Column) -> Column:
    """Aggregate type masks into the narrowest type compatible with all non-empty values.

    Tries bigint, double, boolean and timestamp in order, and falls back to string if none matches
    or all values are empty. Compute :func:`compatible_type_mask` in an earlier projection, since
    an aggregate evaluates its argument several times.
    """
    common_mask = F.bit_and(fitting)
    candidates = {
        name: common_mask.bitwiseAND(bit) != 0 for name, bit in _TYPE_BITS.items()
    }
    return F.coalesce(first_matching_label(candidates), F.lit("string"))


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each column of an all-string table to its :func:`narrowest_type`, found in one pass."""
    columns = {name: quoted_col(name) for name in df.columns}
    type_masks = df.select(
        [compatible_type_mask(col).alias(name) for name, col in columns.items()]
    )
    types = type_masks.agg(*map(narrowest_type, columns.values())).first()
    return df.select(
        [
            col.try_cast(dtype).alias(name)
            for (name, col), dtype in zip(columns.items(), types)
        ]
    )
