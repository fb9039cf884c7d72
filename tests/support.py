"""Test helpers for building small DataFrames and comparing Spark results against DuckDB."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lakeloom.operators.joins import BROADCAST_LIMIT_KEY
from lakeloom.sources.datasets import Dataset, parse_schema, create_small_dataframe
from lakeloom.sources.text_files import LINES_SCHEMA

Row = tuple[Any, ...]

SAMPLE_ROOT = os.environ.get("TEST_DATA_DIR")
# Sample directories used for result comparisons. If installed, "odd" (extra nulls and duplicate
# rows) replaces the standard sample of the same size. Set TEST_SAMPLES to use other samples.
_DEFAULT_SAMPLE = (
    "odd" if SAMPLE_ROOT and Path(SAMPLE_ROOT, "odd").exists() else "sf0.01"
)
SAMPLES = os.environ.get("TEST_SAMPLES", _DEFAULT_SAMPLE).split(",")

# Force large-table execution paths on small inputs: no broadcast joins and many tasks.
LARGE_TABLE_CONF = {
    BROADCAST_LIMIT_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
}


def sample_folder(name: str) -> str:
    if not SAMPLE_ROOT:
        pytest.skip("TEST_DATA_DIR names no folder of samples")
    return str(Path(SAMPLE_ROOT, name))


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def table(spark: SparkSession, schema: str, *rows: Row) -> DataFrame:
    """Create a DataFrame from the given rows, filling omitted trailing columns with nulls."""
    return create_small_dataframe(
        spark, [dict(zip(parse_schema(schema).names, row)) for row in rows], schema
    )


def make_lines_df(
    spark: SparkSession, files: Mapping[str, Sequence[str | None]]
) -> DataFrame:
    """Create a DataFrame of lines, with modification times increasing by six hours per file."""
    rows = (
        (
            path,
            line_no,
            text,
            at("2024-06-01 00:00:00") + timedelta(hours=6 * file_index),
        )
        for file_index, (path, lines) in enumerate(files.items())
        for line_no, text in enumerate(lines, start=1)
    )
    return table(spark, LINES_SCHEMA, *rows)


def collect_rows(df: DataFrame, *columns: str) -> list[Row]:
    """Collect rows as sorted tuples with UTC timestamps, optionally selecting ``columns``."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_values(df: DataFrame, column: str) -> list[Any]:
    """Collect the values of one column as a sorted list."""
    return [value for (value,) in collect_rows(df, column)]


def apply_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable[Any],
    data_type: str = "string",
) -> dict[Any, Any]:
    """Apply a column function to each value and return a mapping from input to result."""
    input_df = table(spark, f"value {data_type}", *((value,) for value in values))
    results = input_df.select(
        "value", column_fn(F.col("value")).alias("result")
    ).toArrow()
    return dict(zip(*results.to_pydict().values()))


def inject_task_failure(df: DataFrame, column: str) -> DataFrame:
    """Return a copy of ``df`` whose tasks fail when they evaluate ``column``."""
    failure_expr = F.when(
        F.spark_partition_id() >= 0, F.raise_error(F.lit("made-up task failure"))
    )
    return df.repartition(2).withColumn(column, failure_expr.otherwise(F.col(column)))


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crashing(
    owner: object, method: str, when: Callable[..., bool] | None = None
) -> Iterator[None]:
    """Patch ``method`` to crash (only if ``when`` matches, if given) and assert the block fails."""
    original = getattr(owner, method)

    def maybe_crash(*args: Any, **kwargs: Any) -> Any:
        if when is None or when(*args, **kwargs):
            raise SimulatedCrash("made-up crash")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(owner, method, maybe_crash)
        yield


def list_data_files(directory: Path) -> set[str]:
    """List data files recursively. Spark uses new file names per write, so changes show rewrites."""
    return {str(path.relative_to(directory)) for path in directory.rglob("part-*")}


def write_rows(path: Path, schema: str, rows: Iterable[Row]) -> None:
    """Write one Parquet file with timezone-naive timestamps, matching the input tables."""
    arrow_schema = to_arrow_schema(parse_schema(schema), timestamp_utc=False)
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    pyarrow.parquet.write_table(pyarrow.Table.from_pylist(records, arrow_schema), path)


def write_dataset(data_dir: Path, dataset: Dataset, rows: Iterable[Row]) -> None:
    write_rows(Path(dataset.path(str(data_dir))), dataset.schema, rows)


def write_text(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the last commit file to simulate a stream crashing just before committing its batch."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql: str, data_dir: str) -> pyarrow.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, estimated: str | None = None
) -> None:
    """Assert that schema and rows match DuckDB's, with a tolerance for the ``estimated`` count."""
    actual = result_df.toArrow()
    expected = _cast_to_utc(run_sql(sql, data_dir))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    exact_columns = [name for name in actual.column_names if name != estimated]
    columns = [*exact_columns, estimated] if estimated else exact_columns
    pairs = list(
        zip(
            _sorted_rows(actual.select(columns)), _sorted_rows(expected.select(columns))
        )
    )
    for got, wanted in pairs:
        assert all(
            map(_values_match, got[: len(exact_columns)], wanted)
        ), f"{got} should be {wanted}"
    if estimated:
        _assert_close_estimates([(got[-1], wanted[-1]) for got, wanted in pairs])


def _assert_close_estimates(pairs: Sequence[tuple[int, int]]) -> None:
    assert all(abs(estimate - exact) <= 3 + exact / 4 for estimate, exact in pairs)
    relative_errors = [
        abs(estimate - exact) / exact for estimate, exact in pairs if exact
    ]
    assert sum(relative_errors) <= 0.06 * len(relative_errors)


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _cast_to_utc(arrow_table: pyarrow.Table) -> pyarrow.Table:
    utc = pyarrow.timestamp("us", "UTC")
    fields = [
        f.with_type(utc) if pyarrow.types.is_timestamp(f.type) else f
        for f in arrow_table.schema
    ]
    return arrow_table.cast(pyarrow.schema(fields))


def _sorted_rows(arrow_table: pyarrow.Table) -> list[Row]:
    """Sort rows with nulls first, comparing double columns last because of rounding differences."""
    sort_indices = sorted(
        range(arrow_table.num_columns),
        key=lambda i: arrow_table.schema[i].type == "double",
    )
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )
