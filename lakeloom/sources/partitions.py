"""Hive-style partitioning schemes for stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from lakeloom.sources.filesystem import Location

# Spark's placeholder for a null partition value in a directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Prefix for partition values that are hashed because they cannot be used as directory names.
HASHED_VALUE_PREFIX = "~sha256-"
IDS_PER_BLOCK, ID_PARTITIONS = 2**20, 256

# The file name length limit in bytes, and the characters Spark percent-encodes as three bytes.
_MAX_NAME_BYTES = 255
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""


@dataclass(frozen=True)
class Partitioning:
    """A date or numeric partition column derived from a SQL expression.

    A partition is identified by its label: the value as it appears in the directory name. The
    number of partitions is bounded by the date range or a fixed count, regardless of row count.
    """

    name: str
    data_type: str
    expression: str

    def label(self) -> Column:
        """Return an expression for each row's partition label."""
        return F.coalesce(self._value().cast("string"), F.lit(NULL_PARTITION))

    def labels_in(self, df: DataFrame) -> set[str]:
        """Return the distinct partition labels in ``df``."""
        return {label for (label,) in df.select(self.label()).distinct().collect()}

    def labels_below(self, table_dir: Location) -> set[str]:
        """Return the labels of a table's existing partition directories."""
        return {
            name.removeprefix(self.folder(""))
            for name in table_dir.names(self.folder())
        }

    def folder(self, label: str = "*") -> str:
        """Return a partition's directory name, or by default a glob matching all partitions."""
        return f"{self.name}={label}"

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance to merge small partitions and split large ones."""
        return df.withColumn(self.name, self._value()).hint("rebalance", self.name)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return self.arrange(df).write.partitionBy(self.name)

    def sorted_writer(self, df: DataFrame, order: Sequence[str]) -> DataFrameWriter:
        """Return a writer that avoids a shuffle: each task writes one sorted file per partition."""
        labelled_df = df.withColumn(self.name, self._value())
        writer = labelled_df.sortWithinPartitions(self.name, *order).write
        return writer.partitionBy(self.name).option("compression", "zstd")

    def _value(self) -> Column:
        return F.expr(self.expression).cast(self.data_type)


def by_day(column: str) -> Partitioning:
    return Partitioning("partition_day", "date", f"try_cast({column} AS date)")


def by_month(column: str) -> Partitioning:
    return Partitioning("partition_month", "date", f"trunc({column}, 'month')")


def by_id_block(
    column: str, ids_per_block: int = IDS_PER_BLOCK, partitions: int = ID_PARTITIONS
) -> Partitioning:
    """Partition by blocks of consecutive IDs, so loading recent IDs rewrites few partitions."""
    expression = f"pmod({column} div {ids_per_block}, {partitions})"
    return Partitioning("partition_block", "int", expression)


def with_safe_partition_values(df: DataFrame, column: str) -> DataFrame:
    """Sanitize an untrusted string column for partitioning, keeping one directory per value.

    A value that is not a valid directory name would fail the write and permanently block a stream.
    Such values are replaced by their hash, and the original is stored in ``full_<column>``.
    """
    value = F.col(column)
    escape_count = F.regexp_count(value, F.lit(_ESCAPED_CHARS_PATTERN))
    name_bytes = len(f"{column}=") + F.octet_length(value) + 2 * escape_count
    is_reserved = (value == NULL_PARTITION) | value.startswith(HASHED_VALUE_PREFIX)
    is_unsafe = (name_bytes > _MAX_NAME_BYTES) | value.contains("\0") | is_reserved
    safe_value = F.when(
        is_unsafe, F.concat(F.lit(HASHED_VALUE_PREFIX), F.sha2(value, 256))
    ).otherwise(value)
    return df.withColumns(
        {column: safe_value, f"full_{column}": F.when(is_unsafe, value)}
    )


def original_values_sql(table: str, columns: Sequence[str], column: str) -> str:
    """Build SQL that reverses :func:`with_safe_partition_values`, preserving partition pruning."""
    restored_columns = (f"full_{name}" if name == column else name for name in columns)
    is_hashed = f"startswith({column}, '{HASHED_VALUE_PREFIX}')"
    return (
        f"SELECT {', '.join(columns)} FROM {table} WHERE {is_hashed} IS NOT TRUE "
        f"UNION ALL SELECT {', '.join(restored_columns)} FROM {table} WHERE {is_hashed}"
    )
