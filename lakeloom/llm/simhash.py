"""SimHash near-duplicate detection, using an exact similarity join blocked on segment popcounts.

Each fingerprint is split into segments whose popcounts define a point in a grid. Flipping a bit
moves the point by one step, so the Manhattan distance between two points is a lower bound on their
Hamming distance. Points within distance d differ in at most d segments. With the segments divided
into d + 3 groups, such points must share a cell in at least one grid spanned by three groups. Only
points in the same cell are compared, first by the lower bound and then by exact Hamming distance.

Identical fingerprints are deduplicated to one point. Skewed cells are split into tiles across
tasks, and each task reduces its edges to a spanning forest, which avoids materializing all pairs in
a duplicate group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, combinations, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.components import connected_components, union_find
from lakeloom.llm.copies import apply_dedup_decisions, row_fingerprint
from lakeloom.llm.documents import to_bytes_list, text_or_empty
from lakeloom.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    apply_arrow_udf,
    rebatch_by_key,
)
from lakeloom.operators.joins import lookup_join
from lakeloom.plans.lineage import materialize

BITS = 64
SEED = 42
# Long texts are split into words one chunk at a time, and their shingles are counted in batches.
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,1000000}\S*")
_SHINGLE_BATCH_SIZE = 2**16 - 1


@dataclass(frozen=True)
class BlockingConfig:
    """Blocking parameters for the similarity join. They affect performance but never the result.

    At distance 3 the defaults give 20 grids, and two random fingerprints share a cell in at least
    one of them with a probability of about 3e-6.
    """

    segment_bits: int = 2
    groups_per_grid: int = 3
    points_per_tile: int = 512

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("A segment has 2, 4, 8 or 16 bits.")

    def embed(self, fingerprint: Column) -> Column:
        """Replace each segment with its unary-encoded popcount.

        The Hamming distance between two embeddings equals the Manhattan distance of their counts.
        """
        one = F.lit(1).cast("bigint")

        def encode_segment(start: int) -> Column:
            segment = F.shiftright(fingerprint, start).bitwiseAND(
                2**self.segment_bits - 1
            )
            return F.shiftleft(
                F.call_function("shiftleft", one, F.bit_count(segment)) - 1, start
            )

        return reduce(
            lambda acc, x: acc.bitwiseOR(x), map(encode_segment, self._segment_starts())
        )

    def masks(self, max_distance: int) -> list[int]:
        """Return a signed 64-bit mask for each grid, selecting the segments that span it."""
        segment_masks = [
            2**self.segment_bits - 1 << start for start in self._segment_starts()
        ]
        num_groups = max_distance + self.groups_per_grid
        group_masks = [
            sum(segment_masks[group::num_groups]) for group in range(num_groups)
        ]
        grid_masks = {
            sum(selected)
            for selected in combinations(group_masks, self.groups_per_grid)
        }
        return np.array(sorted(grid_masks), np.uint64).view(np.int64).tolist()

    def _segment_starts(self) -> range:
        return range(0, BITS, self.segment_bits)


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the word shingles' XXH64 hashes, counting
    duplicates. Only A-Z are lowercased. Text shorter than one shingle is treated as a single
    shingle, and text with no words returns 0.
    """
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    first_words = list(islice(words, shingle_words))
    word_iters = tee(chain(first_words, words), len(first_words))
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(word_iter, offset, None)
                for offset, word_iter in enumerate(word_iters)
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    blocking: BlockingConfig = BlockingConfig(),
    tag: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` for every row.

    Full-text fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, and exactly one row with that id
    is kept, even if the id is duplicated. Null ids sort last. Null and empty texts have fingerprint
    0 and are matched like any other. Other columns are ignored, and empty input produces an empty
    result. ``tag`` is an optional small expression over ``docs``, returned as the ``tag`` column.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return {
            "value": [
                compute_simhash(text, shingle_words) for text in to_bytes_list(texts)
            ]
        }

    fingerprint = apply_arrow_udf(
        compute_fingerprints, "value bigint", text_or_empty().cast("binary")
    )["value"]
    row_id = F.monotonically_increasing_id().alias("number")
    fingerprinted_docs = materialize(
        docs.select(
            "doc_id", fingerprint.alias("fingerprint"), F.lit(tag).alias("tag")
        ).select(
            F.struct(F.isnull("doc_id"), "doc_id", row_id).alias("row"),
            "fingerprint",
            "tag",
        )
    )
    distinct_fingerprints = materialize(
        fingerprinted_docs.groupBy("fingerprint").agg(F.min("row").alias("first"))
    )
    edges = build_similarity_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, blocking
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    components = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    canonical_rows = components.groupBy("root").agg(F.min("first").alias("keeper"))
    canonical_lookup = lookup_join(components, canonical_rows, ["root"]).select(
        "fingerprint", "keeper"
    )
    return lookup_join(fingerprinted_docs, canonical_lookup, ["fingerprint"]).select(
        "row.doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("row.number") == F.col("keeper.number")).alias("kept"),
        *([] if tag is None else ["tag"]),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the row that :func:`find_near_duplicates` keeps per component, with all columns."""
    decisions = find_near_duplicates(
        docs, shingle_words, max_distance, tag=row_fingerprint()
    )
    return apply_dedup_decisions(docs, decisions)


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Build edges between distinct fingerprints.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    masks = F.array(
        *(F.lit(mask).cast("bigint") for mask in blocking.masks(max_distance))
    )
    embedding = blocking.embed(F.col("fingerprint")).alias("embedding")
    # Cells and tiles are keyed by a hash of their coordinates. Collisions only add comparisons.
    cell = F.xxhash64("mask", F.col("embedding").bitwiseAND(F.col("mask"))).alias(
        "cell"
    )
    cell_assignments = (
        fingerprints.select("fingerprint", embedding)
        .select("*", F.explode(masks).alias("mask"))
        .select(cell, "fingerprint")
    )
    tiles = _assign_tiles(cell_assignments, blocking.points_per_tile).repartition(
        "tile"
    )
    sorted_tiles = tiles.sortWithinPartitions(
        "tile", F.bit_count("fingerprint")
    ).select("*", embedding)
    find_edges = partial(_find_edges_within_tiles, max_distance=max_distance)
    return map_batches(sorted_tiles, find_edges, "node bigint, other bigint")


def _assign_tiles(cell_assignments: DataFrame, points_per_tile: int) -> DataFrame:
    """Drop single-point cells and assign the remaining points to tiles.

    Each cell is hashed into buckets of about half a tile, and each pair of buckets forms one tile.
    """
    shared_cells = cell_assignments.groupBy("cell").count().where(F.col("count") > 1)
    bucket_counts = shared_cells.select(
        "cell", F.ceil(F.col("count") * 2 / points_per_tile).alias("parts")
    )
    bucket = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other_bucket = F.col("other")
    tile = F.xxhash64(
        "cell", F.least(bucket, other_bucket), F.greatest(bucket, other_bucket)
    )
    return (
        lookup_join(cell_assignments, bucket_counts, ["cell"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where((bucket != other_bucket) | (F.col("parts") == 1))
        .select(tile.alias("tile"), "fingerprint")
    )


def _find_edges_within_tiles(batches: Batches, max_distance: int) -> Iterator[Columns]:
    """Find edges by comparing each point with later points in its tile at increasing offsets.

    Tiles are sorted by popcount, so a point is pruned once the difference exceeds ``max_distance``.
    """
    for batch in rebatch_by_key(batches, "tile"):
        tiles, fingerprints, embeddings = (
            c.to_numpy().view(np.uint64) for c in batch.columns
        )
        popcounts = np.bitwise_count(fingerprints).astype(np.int16)
        nodes, node_indices = np.unique(
            fingerprints.view(np.int64), return_inverse=True
        )
        roots = np.arange(len(nodes))
        active = np.arange(len(batch))
        offset = 1
        while len(active := active[active + offset < len(batch)]):
            in_range = popcounts[active + offset] - popcounts[active] <= max_distance
            active = active[(tiles[active] == tiles[active + offset]) & in_range]
            candidates = active[
                np.bitwise_count(embeddings[active] ^ embeddings[active + offset])
                <= max_distance
            ]
            distances = np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            matches = candidates[distances <= max_distance]
            roots = union_find(
                roots, node_indices[matches], node_indices[matches + offset]
            )
            offset += 1
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield {"node": nodes[non_roots], "other": nodes[roots[non_roots]]}
