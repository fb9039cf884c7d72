"""Data skew tests: with broadcast joins disabled, no task may receive all rows of a hot key."""

import pytest

from lakeloom.llm import exact_dedup, mixing, packing, simhash
from lakeloom.llm.components import connected_components
from tests.events import recorded
from tests.support import LARGE_TABLE_CONF, settings

NUM_ROWS = 45_000


def make_skewed_df(spark, **columns):
    """Build a synthetic DataFrame where ``key`` is 0 for a third of the rows, otherwise ``id``."""
    df = spark.range(0, NUM_ROWS, 1, 8).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    return df.selectExpr(*(f"{expr} AS {name}" for name, expr in columns.items()))


def exact_copies(spark):
    docs = make_skewed_df(
        spark, doc_id="id", text="repeat(string(key), int(key % 50) + 1)"
    )
    assert exact_dedup.drop_exact_duplicates(docs).count() == NUM_ROWS * 2 // 3 + 1


def near_copies(spark):
    docs = make_skewed_df(spark, doc_id="id", text="string(key)")
    assert (
        simhash.drop_near_duplicates(docs, max_distance=0).count()
        == NUM_ROWS * 2 // 3 + 1
    )


def star_of_links(spark):
    edges = make_skewed_df(spark, node="-id - 1", other="key")
    assert (
        connected_components(edges).select("root").distinct().count()
        == NUM_ROWS * 2 // 3 + 1
    )


def large_source(spark):
    docs = make_skewed_df(spark, doc_id="id", text="'a b'", source="string(key % 999)")
    mixed_df = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, [1])).apply(
        docs
    )
    assert mixed_df.count() == pytest.approx(NUM_ROWS, rel=0.02)


def common_length(spark):
    chunks = make_skewed_df(spark, length="999 - key % 999")
    assert packing.assign_slots(chunks, 999).distinct().count() == NUM_ROWS


@pytest.mark.parametrize(
    "run", [exact_copies, near_copies, star_of_links, large_source, common_length]
)
def test_hot_key_is_not_shuffled_to_single_task(spark, run):
    conf = LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "24"}
    with settings(spark, conf), recorded(spark) as events:
        run(spark)
    assert 0 < max(events.shuffled_rows_per_task()) < NUM_ROWS / 3 * 0.75
