"""Select the top rows of a DataFrame, overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order``, with a 1-based ``row_no`` as the first column.

    Each task keeps only its local top ``k`` rows, which avoids a global sort. Use an ordering
    without ties for deterministic results.
    """
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_number.alias("row_no"), "*")


def filter_top_ranks(
    df: DataFrame,
    partition_by: Sequence[str],
    measure: str,
    max_rank: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the rows ranked up to ``max_rank`` by descending ``measure`` within each group.

    Tied rows share a rank and are all kept. Spark applies the limit in each task before the
    shuffle, so only the candidate rows of a large group are shuffled to a single partition.
    """
    rank = F.rank().over(Window.partitionBy(*partition_by).orderBy(F.desc(measure)))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= max_rank)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. Nulls sort lowest.

    Uses an aggregate rather than a window, so each task shuffles only one candidate per key.
    """
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(value_struct, F.struct(*order)).alias("_picked")
    )
    return latest.select(*keys, "_picked.*").select(*df.columns)
