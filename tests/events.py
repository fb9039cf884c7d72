"""Extract task metrics and physical plans from Spark's event log."""

from __future__ import annotations

import json
import os
import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from typing import BinaryIO

from pyspark.sql import SparkSession


@dataclass
class EventLog:
    log: bytes = b""

    def shuffled_rows_per_task(self) -> list[int]:
        return self._numbers(rb'"Total Records Read":(\d+)')

    def shuffled_bytes(self) -> int:
        return sum(self._numbers(rb'"Shuffle Bytes Written":(\d+)'))

    def rows_read(self) -> int:
        return sum(
            self._numbers(rb'"Input Metrics":\{"Bytes Read":\d+,"Records Read":(\d+)')
        )

    def bytes_read_per_task(self) -> list[int]:
        return self._numbers(rb'"Input Metrics":\{"Bytes Read":(\d+)')

    def peak_memory_per_task(self) -> list[int]:
        return self._numbers(rb'"Peak Execution Memory":(\d+)')

    def plans(self) -> list[str]:
        """Return all executed physical plans, including writes, checkpoints and micro-batches."""
        start_events = (
            line for line in self.log.splitlines() if b'SQLExecutionStart"' in line[:99]
        )
        return [json.loads(line)["physicalPlanDescription"] for line in start_events]

    def _numbers(self, pattern: bytes) -> list[int]:
        return [int(number) for number in re.findall(pattern, self.log)]


@contextmanager
def recorded(spark: SparkSession) -> Iterator[EventLog]:
    """Capture Spark events in a ``with`` block. The yielded log is only populated on exit."""
    log_dir = Path(spark.sparkContext.getConf().get("spark.eventLog.dir"))
    [path], event_log = log_dir.glob("local-*"), EventLog()
    with path.open("rb") as log_file:
        log_file.seek(0, os.SEEK_END)
        _read_remaining_log(spark, log_file)
        yield event_log
        event_log.log = _read_remaining_log(spark, log_file)


def _read_remaining_log(spark: SparkSession, log_file: BinaryIO) -> bytes:
    """Read the rest of the event log. Writes are asynchronous, so wait for a marker job."""
    marker = uuid.uuid4().hex
    buffer = b""
    deadline = time.monotonic() + 60
    spark.sparkContext.setJobDescription(marker)
    spark.range(0, 1, 1, 1).collect()
    spark.sparkContext.setJobDescription(None)
    while marker.encode() not in (buffer := buffer + log_file.read()):
        assert time.monotonic() < deadline, "The event log has fallen behind"
        time.sleep(0.02)
    return buffer.partition(marker.encode())[0].rpartition(b"\n")[0]
