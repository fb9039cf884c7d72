"""Caching and checkpointing of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeloom.session import is_local
from lakeloom.sources.filesystem import Location, escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            checkpoint_dir = _create_temp_dir(spark, tempfile.gettempdir(), "lakeloom")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    return _create_temp_dir(spark, get_checkpoint_dir(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and truncate the lineage, so later actions see the same data.

    Use this when recomputation could give a different result; otherwise prefer :func:`cached`.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch directory as Parquet and read them back.

    Unlike :func:`materialize`, this also gives the optimizer accurate size statistics. Iterative
    algorithms need these, since size estimates would compound with every join in every iteration.
    """
    path = f"{create_scratch_dir(rows.sparkSession, 'rows')}/table"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed.

    Let one action populate the cache before running others concurrently, or each will compute the
    rows separately.
    """
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _create_temp_dir(spark: SparkSession, parent_dir: str, prefix: str) -> str:
    path = f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"
    Location(spark, path).create_temporary_folder()
    return path
