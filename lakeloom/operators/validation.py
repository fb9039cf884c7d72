"""Validation of string fields and tables against declared types and constraints."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.labels import first_matching_label
from lakeloom.functions.numbers import is_number, to_integer, to_number
from lakeloom.operators.joins import count_by_key
from lakeloom.operators.projections import all_not_null


class FieldType(Enum):
    """The declared type of a string field. Each value is the target Spark type."""

    INTEGER = "bigint"
    NUMBER = "double"
    TEXT = "string"

    def convert(self, text: Column) -> Column:
        """Cast ``text`` to this type, returning null if it is null or malformed."""
        if self is FieldType.INTEGER:
            return to_integer(text)
        return to_number(text) if self is FieldType.NUMBER else text

    def rejects(self, text: Column) -> Column:
        """Return whether ``text`` is invalid for this type. Only integers are non-nullable."""
        if self is FieldType.INTEGER:
            return to_integer(text).isNull()
        return (
            text.isNotNull() & ~is_number(text)
            if self is FieldType.NUMBER
            else F.lit(False)
        )


def missing_columns(header: Column, required: Column) -> Column:
    """Return the sorted ``required`` names missing from ``header``, or all if it is null."""
    return F.sort_array(F.coalesce(F.array_except(required, header), required))


def first_null_column(columns: Iterable[str]) -> Column:
    """Return the name of the first null column, or null if there is none."""
    return first_matching_label({name: F.col(name).isNull() for name in columns})


def cast_fields(df: DataFrame, field_types: Mapping[str, FieldType]) -> DataFrame:
    """Cast string columns to their declared types."""
    return df.withColumns(
        {
            name: field_type.convert(F.col(name))
            for name, field_type in field_types.items()
        }
    )


def cast_or_reject(df: DataFrame, field_types: Mapping[str, FieldType]) -> DataFrame:
    """Cast string columns and set ``rejected_for`` to the name of the first that casts to null.

    No rows are dropped: valid rows have a null ``rejected_for``, and rejected rows keep the values
    that were cast successfully.
    """
    return cast_fields(df, field_types).withColumn(
        "rejected_for", first_null_column(field_types)
    )


@dataclass(frozen=True)
class Rule:
    """A row-level constraint. ``broken`` is true for rows that violate it."""

    column_name: str
    name: str
    broken: Column


def not_null(column: str) -> Rule:
    return Rule(column, "not_null", F.col(column).isNull())


def max_bytes(column: str, limit: int) -> Rule:
    """Require at most ``limit`` UTF-8 bytes, since warehouses measure string length in bytes."""
    return Rule(column, "max_bytes", F.octet_length(column) > limit)


def integer_text(column: str) -> Rule:
    """Require a string to be empty or a valid integer."""
    return Rule(
        column, "integer", (F.col(column) != "") & to_integer(F.col(column)).isNull()
    )


def check_rules(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Evaluate all rules in one pass and return a report row for each, even with no violations."""
    results = (
        _rule_result(rule.column_name, rule.name, F.count("*"), F.count_if(rule.broken))
        for rule in rules
    )
    return df.agg(F.array(*results).alias("findings")).select(F.inline("findings"))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one report row counting duplicates beyond the first row of each fully non-null key."""
    rows_checked = F.sum("copies")
    duplicate_count = F.sum(F.when(all_not_null(keys), F.col("copies") - 1))
    result = _rule_result(
        ",".join(keys),
        "unique",
        F.zeroifnull(rows_checked),
        F.zeroifnull(duplicate_count),
    )
    return count_by_key(df, keys).agg(result.alias("finding")).select("finding.*")


def _rule_result(
    column_name: str, rule_name: str, rows_checked: Column, violations: Column
) -> Column:
    return F.struct(
        F.lit(column_name).alias("column_name"),
        F.lit(rule_name).alias("rule"),
        rows_checked.alias("rows_checked"),
        violations.alias("violations"),
    )
