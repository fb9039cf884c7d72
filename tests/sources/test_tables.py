from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from lakeloom.errors import InvalidInput
from lakeloom.sources import tables
from lakeloom.sources.discovery import register_output_tables
from lakeloom.sources.markers import Marker
from lakeloom.sources.partitions import NULL_PARTITION, by_day, by_month
from lakeloom.sources.tables import BatchTable, KeyedTable
from tests.support import (
    crashing,
    inject_task_failure,
    list_data_files,
    collect_rows,
    table,
    collect_values,
    write_text,
)

SCHEMA = "id int, day date, value string"
MONDAY = date(2024, 6, 3)
TUESDAY = date(2024, 6, 4)
EXISTING_ROWS = [
    (1, MONDAY, "old"),
    (2, TUESDAY, "old"),
    (3, TUESDAY, "old"),
    (4, None, "old"),
]


def read_catalog_rows(spark):
    return collect_rows(spark.table("zone.keyed"), "id", "day", "value")


@pytest.fixture
def keyed(spark, tmp_path):
    keyed = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["id"], by_day("day"), "zone.keyed", "id"
    )
    keyed.declare()
    assert (
        keyed.is_blank()
        and collect_rows(keyed.read()) == read_catalog_rows(spark) == []
    )
    keyed.merge(table(spark, SCHEMA, *EXISTING_ROWS))
    return keyed


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, keyed):
    files_before = list_data_files(tmp_path)
    keyed.merge(table(spark, SCHEMA, (2, TUESDAY, None), (5, None, "new")))
    keyed.merge(table(spark, SCHEMA))

    assert collect_rows(keyed.read()) == [
        EXISTING_ROWS[0],
        (2, TUESDAY, None),
        *EXISTING_ROWS[2:],
        (5, None, "new"),
    ]
    rewritten_partitions = {
        path.split("/")[0] for path in files_before ^ list_data_files(tmp_path)
    }
    assert rewritten_partitions == {
        f"partition_day={value}" for value in (TUESDAY, NULL_PARTITION)
    }


def test_merge_write_failure_leaves_table_intact(spark, keyed):
    def merge_with_task_failure(target_df, source_df, keys):
        return inject_task_failure(target_df.unionByName(source_df), "value")

    with pytest.raises(Exception, match="made-up task failure"):
        keyed.merge(table(spark, SCHEMA, (2, TUESDAY, "new")), merge_with_task_failure)
    assert collect_rows(keyed.read()) == EXISTING_ROWS


def test_commit_is_atomic_when_any_step_crashes(spark, tmp_path, keyed):
    updated_rows = [(row_id, day, "new") for row_id, day, _ in EXISTING_ROWS]

    def merge(value="new"):
        keyed.merge(
            table(spark, SCHEMA, *updated_rows).withColumn("value", F.lit(value))
        )

    with crashing(Marker, "write"):
        merge("lost")
    assert collect_rows(keyed.read()) == read_catalog_rows(spark) == EXISTING_ROWS

    # Simulate partial writes by truncating one new partition's files and the commit marker.
    for path in tmp_path.glob(f"*={TUESDAY}/*=1/part-*"):
        path.write_bytes(b"PAR1")
    write_text(tmp_path / "_current-0.json", '{"version": 2, "slo')
    assert collect_rows(keyed.read()) == read_catalog_rows(spark) == EXISTING_ROWS

    with crashing(tables, "declare_view"):
        merge()
    assert (collect_rows(keyed.read()), read_catalog_rows(spark)) == (
        updated_rows,
        EXISTING_ROWS,
    )
    with crashing(Marker, "write"):
        merge("lost")
    assert collect_rows(keyed.read()) == read_catalog_rows(spark) == updated_rows


def test_rows_move_across_partitions_and_may_leave_one_empty(spark, keyed):
    moved_df = table(
        spark, SCHEMA, (1, None, "new"), (2, None, "new"), (9, None, "new")
    )
    rewritten_partitions = keyed.move(moved_df, [str(MONDAY), str(TUESDAY)])

    assert rewritten_partitions == {str(MONDAY), str(TUESDAY), NULL_PARTITION}
    assert collect_rows(keyed.read([str(MONDAY), str(TUESDAY), "2000-01-01"])) == [
        EXISTING_ROWS[2]
    ]
    assert (
        collect_values(keyed.read(), "id")
        == [row[0] for row in read_catalog_rows(spark)]
        == [1, 2, 3, 4, 9]
    )


def test_unchanged_rows_trigger_no_rewrite_and_tracked_max_never_decreases(
    spark, tmp_path, keyed
):
    files_before = list_data_files(tmp_path)
    keyed.merge(
        keyed.changes_in(table(spark, SCHEMA, (1, MONDAY, "new"), *EXISTING_ROWS[1:]))
    )
    rewritten_partitions = {
        path.split("/")[0] for path in files_before ^ list_data_files(tmp_path)
    }
    assert rewritten_partitions == {f"partition_day={MONDAY}"}
    assert keyed.greatest() == 4


def test_merge_rejects_mismatched_partitioning(spark, keyed):
    with pytest.raises(InvalidInput, match="is partitioned by"):
        replace(keyed, partitioning=by_month("day")).merge(
            table(spark, SCHEMA, *EXISTING_ROWS)
        )


def test_plain_partitioned_directory_is_not_treated_as_empty_table(spark, tmp_path):
    by_day("day").writer(table(spark, SCHEMA, *EXISTING_ROWS)).parquet(
        f"{tmp_path}/plain"
    )
    with pytest.raises(InvalidInput, match="not written with slots"):
        KeyedTable(spark, f"{tmp_path}/plain", SCHEMA, ["id"], by_day("day")).read()


def test_registers_every_output_table_type_in_catalog(spark, tmp_path):
    df = table(spark, SCHEMA, *EXISTING_ROWS)
    with pytest.raises(InvalidInput, match="no table"):
        register_output_tables(spark, str(tmp_path))
    write_text(tmp_path / "state/notes.txt")
    for value in ("old", "new"):
        df = df.withColumn("value", F.lit(value))
        df.write.parquet(f"{tmp_path}/plain", "overwrite")
        BatchTable(spark, f"{tmp_path}/batched", SCHEMA).write(0, df)
        KeyedTable(spark, f"{tmp_path}/merged", SCHEMA, ["id"], by_day("day")).merge(df)
        table_names = register_output_tables(spark, str(tmp_path), "found")
        assert table_names == ["found.batched", "found.merged", "found.plain"]
        assert [
            collect_rows(spark.table(name), *df.columns) for name in table_names
        ] == [collect_rows(df)] * 3


def test_rewriting_a_batch_overwrites_previous_attempt(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), SCHEMA, by_day("day"))
    batch_table.write(0, table(spark, SCHEMA, EXISTING_ROWS[0]))
    batch_table.write(1, table(spark, SCHEMA, (8, MONDAY, "first attempt")))
    batch_table.write(1, table(spark, SCHEMA, *EXISTING_ROWS[1:]))

    assert collect_rows(batch_table.read()) == EXISTING_ROWS
    assert collect_rows(batch_table.read(before=1)) == EXISTING_ROWS[:1]
    assert (
        collect_rows(batch_table.read(since=1))
        == collect_rows(batch_table.read_batch(1))
        == EXISTING_ROWS[1:]
    )
    assert collect_values(
        batch_table.read(partitions={str(MONDAY), NULL_PARTITION}), "id"
    ) == [1, 4]
    assert collect_rows(batch_table.read(partitions=set())) == []


def test_failed_batch_does_not_advance_next_batch_id(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), SCHEMA)
    df = table(spark, SCHEMA, *EXISTING_ROWS)
    assert batch_table.next_batch_id() == 0
    batch_table.write(9, df)
    batch_table.write(10, df)
    with pytest.raises(Exception, match="made-up task failure"):
        batch_table.write(11, inject_task_failure(df, "value"))
    assert batch_table.next_batch_id() == 11
