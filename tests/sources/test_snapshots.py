from datetime import datetime

import pytest

from lakeloom.sources.snapshots import Snapshots
from tests.support import inject_task_failure, collect_rows, table

SCHEMA = "day string, total double"


def test_snapshot_timestamps_are_unique_and_incomplete_snapshots_are_ignored(
    spark, tmp_path
):
    snapshots = Snapshots(spark, str(tmp_path), SCHEMA)
    assert collect_rows(snapshots.latest()) == []

    now = datetime.fromisoformat("2024-06-01 14:30:59+02:00")
    first_rows = [("a", 1.0)]
    second_rows = [(None, 0.1), ("", None)]
    assert snapshots.publish(table(spark, SCHEMA, *first_rows), now) == "20240601123059"
    assert (
        snapshots.publish(table(spark, SCHEMA, *second_rows), now) == "20240601123100"
    )
    with pytest.raises(Exception, match="made-up task failure"):
        snapshots.publish(
            inject_task_failure(table(spark, SCHEMA, *first_rows), "day"), now
        )

    assert collect_rows(snapshots.latest()) == second_rows
    assert collect_rows(snapshots.read("20240601123059")) == first_rows
