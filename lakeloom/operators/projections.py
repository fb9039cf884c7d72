"""Row-wise helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted_name(name: str) -> str:
    """Quote a column name as a SQL identifier, since file headers can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name; ``col`` would treat a dot as nested field access."""
    return F.col(quoted_name(name))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this allows filter pushdown."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated exactly once per row.

    After ``withColumn``, Spark inlines a column's expression into every filter that references it,
    so a payload would be parsed once per condition. Generator output columns are not inlined, while
    filters on the other columns are still pushed down to the scan.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
