"""Input dataset definitions and helpers for reading Parquet with explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice
from typing import Any

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeloom.session import configure
from lakeloom.sources.filesystem import Location, escape_glob

# Below this uncompressed size, shuffling a table takes longer than parsing it.
_REPARTITION_THRESHOLD_BYTES = 4_000_000


@dataclass(frozen=True)
class Dataset:
    """An input table, stored in a data directory as the file or directory ``<name>.parquet``.

    If rows are expensive to parse, set ``spread_by`` to an evenly distributed column to use as the
    repartition key.
    """

    name: str
    schema: str
    spread_by: str | None = None

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read_at(spark, self.path(data_dir))

    def read_at(self, spark: SparkSession, path: str) -> DataFrame:
        """Read ``path`` with the declared schema, treating timezone-naive timestamps as UTC."""
        return self.spread(
            configure(spark).read.schema(self.schema).parquet(path), path
        )

    def spread(self, df: DataFrame, path: str) -> DataFrame:
        """Repartition by ``spread_by`` if the files at ``path`` would leave most cores idle.

        Tasks read whole row groups, so the row group count limits parallelism. A table with enough
        row groups for the cluster is not shuffled.
        """
        if self.spread_by is None:
            return df
        min_row_groups = df.sparkSession.sparkContext.defaultParallelism // 2
        sizes = list(
            islice(Location(df.sparkSession, path).row_group_sizes(), min_row_groups)
        )
        needs_shuffle = (
            len(sizes) < min_row_groups and sum(sizes) >= _REPARTITION_THRESHOLD_BYTES
        )
        return df.repartition(self.spread_by) if needs_shuffle else df


@cache
def parse_schema(schema: str) -> StructType:
    """A column list such as ``id bigint, name string`` as a type."""
    return StructType.fromDDL(schema)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    struct_type = parse_schema(schema)
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(array() AS array<struct<{schema}>>))")
        .limit(0)
    )


def read_folders(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read the columns in ``schema`` from zero or more existing Parquet directories.

    The explicit schema also prevents partition values such as ``07`` from being read as numbers.
    """
    if not paths:
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(*map(escape_glob, paths))
        .to(parse_schema(schema))
    )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if ``path`` does not exist."""
    return read_folders(spark, [path] if Location(spark, path).exists() else [], schema)
