"""Exact top-k search by integer inner product, with block-at-a-time pruning.

The index splits the vectors into blocks of consecutive ids. Each block stores a forward index of
its vectors and the maximum and minimum weight of every term (component). For a given query, these
yield an upper bound on every score in the block. A query visits blocks in descending order of bound
and stops once the bounds fall below its k-th score, following Mallia et al., "Faster Learned Sparse
Retrieval with Block-Max Pruning" (2024). Pruning works best when vectors are sparse or similar
vectors have nearby ids; otherwise the search degrades to a blocked scan.

Blocks are hash-partitioned into shards and queries into batches, both of bounded size. Each task
searches one shard for one batch, and Spark merges the partial top-k results.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.tasks import (
    Batches,
    map_batches,
    lengths_to_offsets,
    get_positions_in_runs,
    prepare_workers,
)
from lakeloom.plans.lineage import materialize

_BLOCK_SCHEMA = "ids array<bigint>, forward array<array<bigint>>, maxima array<bigint>, minima array<bigint>"
_NO_SCORE = np.iinfo(np.int64).min
_QUERY_BATCH_SIZE = 256


class Shard(NamedTuple):
    """Index blocks sorted by id, so that ties can be broken by row position."""

    forward: np.ndarray  # Shape (rows, terms).
    offsets: (
        np.ndarray
    )  # Start row of each block, followed by the end of the last block.
    maxima: np.ndarray  # Shape (blocks, terms).
    minima: np.ndarray


class Hits(NamedTuple):
    """The top-k rows and scores for each query, in descending order of score."""

    rows: np.ndarray
    scores: np.ndarray
    blocks_scored: int


def quantize(vectors: DataFrame, column: str, scale: float) -> DataFrame:
    """Quantize float vectors as floor(scale * x), returning ``vec_id`` and integer ``weights``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    is_finite = F.forall(column, lambda x: F.abs(x.cast("double")) < math.inf)
    weights = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(is_finite).select("vec_id", weights.alias("weights"))


def build_index(vectors: DataFrame, block_size: int = 64) -> DataFrame:
    """Build an index of ``vec_id`` and ``weights`` as a table of blocks that can be persisted.

    Rows with a null id, vector or weight are dropped, duplicate rows are indexed separately, and
    other columns are ignored.
    """

    def build_blocks(batches: Batches):
        for batch in filter(len, batches):
            weights = _to_padded_matrix(
                batch["weights"], _max_list_length(batch["weights"])
            )
            starts = np.arange(0, len(batch), block_size)
            offsets = np.append(starts, len(batch))
            yield {
                "ids": pa.ListArray.from_arrays(offsets, batch["vec_id"]),
                "forward": pa.ListArray.from_arrays(offsets, batch["weights"]),
                "maxima": list(np.maximum.reduceat(weights, starts)),
                "minima": list(np.minimum.reduceat(weights, starts)),
            }

    sorted_vectors = (
        _filter_valid_vectors(vectors)
        .repartitionByRange("vec_id")
        .sortWithinPartitions("vec_id")
    )
    index = map_batches(sorted_vectors, build_blocks, _BLOCK_SCHEMA)
    return materialize(index.withColumn("block_no", F.monotonically_increasing_id()))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    blocks_per_shard: int = 256,
    queries_per_batch: int = 16384,
) -> DataFrame:
    """Return up to ``k`` top hits per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries also have ``vec_id`` and ``weights``. Those with a null in either are dropped, and
    duplicate ids are deduplicated by keeping the greatest vector. Ties go to the smaller id. Shorter
    vectors are zero-padded. The result is empty if there are no queries or no blocks. The search
    fails if the weights are large enough that a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    prepare_workers(index.sparkSession)
    valid_queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("weights").alias("weights"))
    )
    num_shards = max(math.ceil(index.count() / blocks_per_shard), 1)
    num_batches = max(math.ceil(valid_queries.count() / queries_per_batch), 1)

    def hash_to_bucket(num_buckets: int, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def search_tile(blocks: pa.Table, batch: pa.Table) -> pa.Table:
        return _search_tile(blocks, batch, k, exclude_own_id)

    blocks = index.select(
        "*",
        hash_to_bucket(num_shards, "block_no").alias("s"),
        explode_buckets(num_batches).alias("b"),
    )
    valid_queries = valid_queries.select(
        "*",
        explode_buckets(num_shards).alias("s"),
        hash_to_bucket(num_batches, "vec_id").alias("b"),
    )
    tiles = blocks.groupBy("s", "b").cogroup(valid_queries.groupBy("s", "b"))
    hits = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def search_shard(shard: Shard, queries: np.ndarray, k: int, barred: np.ndarray) -> Hits:
    """Search a shard for a batch of queries; ``barred`` holds each query's row range to exclude.

    Each query visits blocks in its own order, in rounds of doubling size. Within a round, a single
    matrix product scores a block for all queries that need it.
    """
    bounds = (
        np.maximum(queries, 0) @ shard.maxima.T
        + np.minimum(queries, 0) @ shard.minima.T
    )
    bounds = bounds.astype(np.int64)
    block_ranks = np.argsort(np.argsort(-bounds, kind="stable"))
    hits = Hits(
        np.zeros((len(queries), k), int), np.full((len(queries), k), _NO_SCORE), 0
    )
    num_visited = 0
    while True:
        kth_score = hits.scores[:, -1:]
        kth_row = hits.rows[:, -1:]
        in_round = (block_ranks >= num_visited) & (block_ranks <= 2 * num_visited)
        should_score = in_round & _outranks(
            bounds, shard.offsets[:-1], kth_score, kth_row
        )
        if not should_score.any():
            return hits
        candidates = [
            (
                np.repeat(np.arange(len(queries)), k),
                hits.rows.ravel(),
                hits.scores.ravel(),
            )
        ]
        for block in np.flatnonzero(should_score.any(0)):
            query_indices = np.flatnonzero(should_score[:, block])
            rows = np.arange(*shard.offsets[block:][:2])
            scores = (queries[query_indices] @ shard.forward[rows].T).astype(np.int64)
            is_allowed = (rows < barred[query_indices, :1]) | (
                rows >= barred[query_indices, 1:]
            )
            is_candidate = is_allowed & _outranks(
                scores, rows, kth_score[query_indices], kth_row[query_indices]
            )
            query, row = np.nonzero(is_candidate)
            candidates.append((query_indices[query], rows[row], scores[is_candidate]))
        query, row, score = map(np.concatenate, zip(*candidates))
        order = np.lexsort((row, ~score, query))
        top_k = order[get_positions_in_runs(np.bincount(query)) < k].reshape(-1, k)
        hits = Hits(
            row[top_k], score[top_k], hits.blocks_scored + int(should_score.sum())
        )
        num_visited = 2 * num_visited + 1


def _outranks(
    score: np.ndarray, row: np.ndarray, kth_score: np.ndarray, kth_row: np.ndarray
):
    return (score > kth_score) | ((score == kth_score) & (row < kth_row))


def _search_tile(
    blocks: pa.Table, batch: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(blocks) and len(batch):
        id_ranges = [(ids[0], ids[-1]) for ids in blocks["ids"].to_numpy()]
        blocks = blocks.take(sorted(range(len(blocks)), key=id_ranges.__getitem__))
        ids = pc.list_flatten(blocks["ids"]).to_numpy()
        query_ids = batch["vec_id"].to_numpy()
        index_arrays = (
            pc.list_flatten(blocks["forward"]),
            blocks["maxima"],
            blocks["minima"],
        )
        queries, forward, maxima, minima = _to_exact_matrices(
            batch["weights"], *index_arrays
        )
        offsets = lengths_to_offsets(pc.list_value_length(blocks["ids"]).to_numpy())
        shard = Shard(forward, offsets, maxima, minima)
        sides = ("left", "right" if exclude_own_id else "left")
        excluded_ranges = np.column_stack(
            [np.searchsorted(ids, query_ids, side) for side in sides]
        )
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            chunk = slice(start, start + _QUERY_BATCH_SIZE)
            hits = search_shard(shard, queries[chunk], k, excluded_ranges[chunk])
            is_hit = hits.scores != _NO_SCORE
            hit_query_ids = np.repeat(query_ids[chunk], is_hit.sum(1))
            results.append(
                np.array([hit_query_ids, ids[hits.rows[is_hit]], hits.scores[is_hit]])
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_exact_matrices(
    queries: pa.ChunkedArray, *index_arrays: pa.ChunkedArray
) -> list[np.ndarray]:
    """Build equal-width matrices, using doubles for faster multiplication if scores stay exact."""
    width = _max_list_length(index_arrays[0])
    matrices = [_to_padded_matrix(lists, width) for lists in (queries, *index_arrays)]
    query_abs_max, index_abs_max = (
        np.abs(matrix.astype(float)).max(0) for matrix in matrices[:2]
    )
    score_bound = query_abs_max @ index_abs_max
    if score_bound >= 2**62:
        raise OverflowError(
            "Scores might not fit into 64 bits. Quantize with a smaller scale."
        )
    return (
        [matrix.astype(float) for matrix in matrices]
        if score_bound < 2**52
        else matrices
    )


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists to matrix rows, truncated or zero-padded to ``width``."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), max(width, _max_list_length(lists))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix[:, :width]


def _max_list_length(lists: pa.Array | pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(lists)).as_py()


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        "weights", lambda x: x.isNotNull()
    )
    return vectors.where(is_valid).select(
        F.col("vec_id").cast("bigint"), F.col("weights").cast("array<bigint>")
    )
