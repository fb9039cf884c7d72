"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lakeloom.llm.session import configure_for_text
from lakeloom.sources.datasets import parse_schema

T = TypeVar("T")
Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]

# Bytes of text a task converts to arrays at a time. The arrays use 10-20x as much memory.
SLICE_BYTES = 2 * 2**20

_package_upload_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers and limit their batch size."""
    configure_for_text(spark)
    package_dir = Path(__file__).parents[1]
    # Spark serves added files from this directory and cleans it up on shutdown.
    archive_path = Path(
        SparkFiles.getRootDirectory(), "code", f"{package_dir.name}-code.zip"
    )
    with _package_upload_lock:
        # If the package was imported from an archive, it already shipped with the application.
        if archive_path.exists() or not package_dir.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive_path))


def map_batches(
    df: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply a function that maps a partition's Arrow batches to any number of column mappings."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(parse_schema(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in function(map(_release_unused_memory, batches)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, function: Callable[[Any, Batches], Columns], schema: str
) -> DataFrame:
    """Apply a function to each key and its rows, streaming batches instead of loading the group."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(parse_schema(schema))

    def process_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict(
            function(group_key[0].as_py(), batches), arrow_schema
        )

    return df.groupBy(key).applyInArrow(process_group, schema)


def apply_arrow_udf(
    function: Callable[[pa.Array], Columns], schema: str, column: Column
) -> Column:
    """Apply ``function`` to slices of a string or binary column and return a struct column."""
    prepare_workers(SparkSession.active())
    arrow_schema = to_arrow_schema(parse_schema(schema))

    @F.arrow_udf(parse_schema(schema))
    def process_batch(batch: pa.Array) -> pa.Array:
        slice_bounds = _iter_slice_bounds(_release_unused_memory(batch), SLICE_BYTES)
        results = [function(batch[start:end]) for start, end in slice_bounds]
        structs = [
            pa.RecordBatch.from_pydict(result, arrow_schema).to_struct_array()
            for result in results
        ]
        return pa.chunked_array(structs, pa.struct(arrow_schema)).combine_chunks()

    return process_batch(column)


def rebatch_by_size(
    batches: Batches, column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split and merge batches to about ``target_bytes`` of ``column``, keeping values intact."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        for start, end in _iter_slice_bounds(batch[column], target_bytes):
            buffered.append(batch[start:end])
            buffered_bytes += buffered[-1][column].nbytes
            if buffered_bytes >= target_bytes * 0.8:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by a numeric ``key`` so that no key spans multiple batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffered, batch])
        keys = combined[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        buffered = [combined[last_key_start:]]
        if last_key_start:
            yield combined[:last_key_start]
    yield from buffered


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``values`` between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> np.ndarray:
    """Decode binary values into a flat NumPy array. The inverse of :func:`pack_binary`."""
    return np.frombuffer(b"".join(values.to_numpy(zero_copy_only=False)), dtype)


def _release_unused_memory(batch: T) -> T:
    """Release Arrow pool memory freed by earlier batches, which workers otherwise keep across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return batch


def _iter_slice_bounds(
    values: pa.Array, target_bytes: int
) -> Iterator[tuple[int, int]]:
    byte_offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[
        :-1
    ]
    starts = np.unique(byte_offsets // target_bytes, return_index=True)[1].tolist()
    return zip(starts, [*starts[1:], len(values)])
