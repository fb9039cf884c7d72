from hypothesis import given, settings
from hypothesis import strategies as st

from lakeloom.operators.merges import (
    insert_missing,
    merge_with_ids,
    put_latest,
    replace_by_key,
    upsert_columns,
)
from tests.support import collect_rows, table

SCHEMA = "key int, value string"

batch_strategy = st.dictionaries(
    st.integers(0, 5), st.sampled_from([None, "", "a", "b"])
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(stored=batch_strategy, load=batch_strategy)
def test_merge_is_idempotent_and_matches_dict_update(spark, stored, load):
    target_df = table(spark, SCHEMA, *stored.items())
    source_df = table(spark, SCHEMA, *load.items())
    for merge, expected in (
        (replace_by_key, stored | load),
        (insert_missing, load | stored),
    ):
        merged_twice_df = merge(
            merge(target_df, source_df, ["key"]), source_df, ["key"]
        )
        assert collect_rows(merged_twice_df) == sorted(expected.items())


def test_replace_by_key_inserts_all_source_rows_and_never_matches_null_keys(spark):
    target_df = table(
        spark, SCHEMA, (1, "old"), (1, "older"), (2, "kept"), (None, "old")
    )
    source_df = table(spark, SCHEMA, (1, "new"), (1, "new"), (None, "new"))
    assert collect_rows(replace_by_key(target_df, source_df, ["key"])) == [
        (None, "new"),
        (None, "old"),
        (1, "new"),
        (1, "new"),
        (2, "kept"),
    ]


def test_insert_missing_deduplicates_source_rows(spark):
    source_df = table(spark, SCHEMA, (1, "new"), (2, "new"), (2, "new"))
    merged_df = insert_missing(table(spark, SCHEMA, (1, "old")), source_df, ["key"])
    assert collect_rows(merged_df) == [(1, "old"), (2, "new")]


def test_upsert_updates_only_source_columns(spark):
    target_df = table(
        spark, f"{SCHEMA}, note string", (1, "old", "kept"), (2, "old", "kept")
    )
    merged_df = upsert_columns(
        target_df, table(spark, SCHEMA, (1, None), (3, "new")), ["key"]
    )
    assert collect_rows(merged_df) == [
        (1, None, "kept"),
        (2, "old", "kept"),
        (3, "new", None),
    ]


def test_put_latest_keeps_entire_latest_row_from_either_side(spark):
    left_df = table(spark, f"{SCHEMA}, version int", (1, "a", 1), (2, "b", 5))
    right_df = table(
        spark, f"{SCHEMA}, version int", (1, None, 2), (2, "c", 4), (2, "d", None)
    )
    for target_df, source_df in ((left_df, right_df), (right_df, left_df)):
        merged_df = put_latest(target_df, source_df, ["key"], ["version"])
        assert collect_rows(merged_df) == [(1, None, 2), (2, "b", 5)]


def test_merge_preserves_existing_ids_and_assigns_new_ids_in_key_order(spark):
    target_df = table(spark, f"id bigint, {SCHEMA}", (7, 1, "old"), (8, 2, "old"))
    source_df = table(spark, SCHEMA, (5, "new"), (1, "new"), (0, "new"))
    merged_df = merge_with_ids(target_df, source_df, ["key"], "id", next_id=9)
    assert collect_rows(merged_df) == [
        (7, 1, "new"),
        (8, 2, "old"),
        (9, 0, "new"),
        (10, 5, "new"),
    ]
