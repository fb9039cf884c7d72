"""Run streaming queries, either continuously or until all available data is processed.

Functions that start a query take a trigger ``interval`` such as ``"20 seconds"``. If it is set, the
query polls for new records at that interval until stopped. Otherwise it processes the available
data and terminates, and the next run resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeloom.errors import InvalidInput, MissingCheckpoint
from lakeloom.sources.filesystem import STREAM_METADATA_DIR, Location


def start_append(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Start appending a stream to a Parquet directory, with exactly-once writes across restarts."""
    if any(
        Location(stream.sparkSession, f"{path}/{STREAM_METADATA_DIR}").names("[0-9]*")
    ):
        require_checkpoint(stream.sparkSession, checkpoint, path)
    writer = (
        stream.writeStream.format("parquet").outputMode("append").option("path", path)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, checkpoint, interval)


def run_append(
    stream: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> None:
    """Call :func:`start_append` and wait for the query to terminate."""
    await_all([start_append(stream, path, checkpoint, interval=interval)])


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Call ``process_batch(batch, batch_id)`` for each micro-batch of a stream.

    After a failure the last batch is replayed with the same ID, so ``process_batch`` must be
    idempotent. If it raises :class:`InvalidInput`, that error propagates without Spark's wrapper.
    """
    input_errors = []

    def process_and_capture_errors(batch: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch, batch_id)
        except InvalidInput as input_error:
            input_errors.append(input_error)
            raise

    try:
        await_all(
            [
                _start(
                    stream.writeStream.foreachBatch(process_and_capture_errors),
                    checkpoint,
                    interval,
                )
            ]
        )
    except StreamingQueryException as query_error:
        raise (input_errors[0] if input_errors else query_error) from None


def require_checkpoint(spark: SparkSession, checkpoint: str, output: str) -> None:
    """Raise :class:`MissingCheckpoint` if the checkpoint has no offsets to resume from.

    Call this when ``output`` already contains batches. Without a checkpoint, batch IDs would
    restart at 0 and new batches would be mistaken for replays of the stored ones.
    """
    if not any(Location(spark, f"{checkpoint}/offsets").names("[0-9]*")):
        raise MissingCheckpoint(checkpoint, output)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def _start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
