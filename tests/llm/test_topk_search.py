import math

import numpy as np
import pytest

from lakeloom.llm.topk_search import Shard, build_index, quantize, search, search_shard
from tests.support import collect_rows, table

SCHEMA = "vec_id bigint, weights array<bigint>, score string, ids string"


def brute_force_topk(rows, queries, k, exclude_own_id):
    hits = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if not (exclude_own_id and vec_id == query_id)
        )
        hits += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], start=1)
        ]
    return sorted(hits)


@pytest.mark.parametrize(
    "largest, exclude_own_id", [(1, True), (200, False), (2**29, True)]
)
def test_search_matches_brute_force_across_shards_and_batches(
    spark, largest, exclude_own_id
):
    weights = np.random.default_rng(largest).integers(-largest, largest + 1, (300, 6))
    weights[::3] = weights[0]
    rows = list(enumerate(weights.tolist(), start=-20))
    index = build_index(table(spark, SCHEMA, *rows), block_size=7)
    queries = table(spark, SCHEMA, *rows[::8])
    hits_df = search(
        index, queries, 5, exclude_own_id, blocks_per_shard=9, queries_per_batch=15
    )
    assert collect_rows(hits_df) == brute_force_topk(rows, rows[::8], 5, exclude_own_id)


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [2, 1]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [1, 1] + [0] * 5000 + [9]),
    ]
    invalid_rows = [(None, [9, 9]), (5, None), (6, [9, None])]
    vectors = table(spark, SCHEMA, *valid_rows, *invalid_rows)
    hits_df = search(build_index(vectors, 2), vectors, k=9, exclude_own_id=True)
    assert collect_rows(hits_df) == brute_force_topk(
        valid_rows, list(dict(valid_rows).items()), 9, True
    )


def test_empty_tables_produce_no_hits(spark):
    empty_df = table(spark, SCHEMA)
    single_row_df = table(spark, SCHEMA, (1, [1]))
    assert collect_rows(search(build_index(empty_df), single_row_df, 3)) == []
    assert collect_rows(search(build_index(single_row_df), empty_df, 3)) == []
    assert (
        collect_rows(
            search(build_index(single_row_df), single_row_df, 3, exclude_own_id=True)
        )
        == []
    )


def test_search_raises_on_potential_score_overflow(spark):
    overflow_df = table(spark, SCHEMA, (1, [2**40]))
    with pytest.raises(Exception, match="64 bits"):
        search(build_index(overflow_df), overflow_df, 1).collect()


def test_quantize_floors_values_and_drops_invalid_vectors(spark):
    rows = [[0.5, -0.001], None, [1.0, None], [math.nan], [math.inf], [-math.inf], []]
    vectors = table(spark, "vec_id bigint, v array<float>", *enumerate(rows))
    assert collect_rows(quantize(vectors, "v", 256)) == [(0, [128, -1]), (6, [])]


def test_search_shard_prunes_irrelevant_blocks():
    rng = np.random.default_rng(0)
    forward_index = np.kron(np.eye(50, dtype=int), np.ones((16, 2), int))
    forward_index *= rng.integers(1, 100, forward_index.shape)
    blocks = forward_index.reshape(100, 8, -1)
    shard = Shard(forward_index, np.arange(0, 801, 8), blocks.max(1), blocks.min(1))
    queries = forward_index[::40]
    hits = search_shard(shard, queries, 5, barred=np.zeros((len(queries), 2), int))
    assert (hits.scores == -np.sort(-queries @ forward_index.T)[:, :5]).all()
    assert hits.blocks_scored <= 2 * len(queries)
