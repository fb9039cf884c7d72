"""Pack documents into fixed-capacity training sequences with best-fit bin packing.

Only documents longer than a sequence are split. Chunks of equal length are interchangeable, so
packing is planned on a length histogram, whose size is bounded by the capacity regardless of corpus
size. Chunks are then joined to the planned slots by length and rank within that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.documents import valid_utf8_text
from lakeloom.llm.tasks import (
    Batches,
    Columns,
    pack_binary,
    unpack_binary,
    map_batches,
    lengths_to_offsets,
    get_positions_in_runs,
    rebatch_by_size,
)
from lakeloom.llm.token_ids import TOKEN_ID_DTYPE, Encoder, TokenizerConfig
from lakeloom.operators.joins import lookup_join, materialize_lookup
from lakeloom.plans.lineage import materialize, stored
from lakeloom.sources.datasets import create_small_dataframe

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class SlotAllocation(NamedTuple):
    """Slots for ``pieces`` chunks of one length, assigned by rank to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _OpenSequences(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    size: int


def pack_documents(
    docs: DataFrame, tokenizer_config: TokenizerConfig, capacity: int
) -> DataFrame:
    """Chunk documents with :func:`split_into_chunks` and pack them with :func:`assign_slots`."""
    return assign_slots(split_into_chunks(docs, tokenizer_config, capacity), capacity)


def split_into_chunks(
    docs: DataFrame, tokenizer_config: TokenizerConfig, capacity: int
) -> DataFrame:
    """Tokenize each full text into chunks of ``capacity`` tokens; the last may be shorter.

    ``start`` is the chunk's token offset in the document, and ``ids`` holds little-endian uint32
    token ids. Null or empty text produces only the end token. Duplicate rows each get their own
    chunks, null ids are preserved, other columns are ignored, and empty input produces no chunks.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_config))

    def tokenize_and_chunk(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_size(batches, "text"):
            encoded = encoder.value.encode(batch["text"])
            token_counts = (
                pc.binary_length(encoded).to_numpy() // TOKEN_ID_DTYPE.itemsize
            )
            token_ids = unpack_binary(encoded, TOKEN_ID_DTYPE)
            token_ids = np.insert(
                token_ids, token_counts.cumsum(), tokenizer_config.end_id
            )
            chunk_counts = token_counts // capacity + 1
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = get_positions_in_runs(chunk_counts)
            lengths = np.minimum(
                token_counts[doc_indices] + 1 - chunk_indices * capacity, capacity
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices,
                "start": chunk_indices * capacity,
                "length": lengths,
                "ids": pack_binary(token_ids, lengths_to_offsets(lengths)),
            }

    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    return map_batches(texts, tokenize_and_chunk, PIECES_SCHEMA)


def assign_slots(chunks: DataFrame, capacity: int) -> DataFrame:
    """Set ``sequence_id`` and ``offset`` on rows with a ``length`` from 1 to ``capacity``.

    Sequence ids start at 0 and sequences are filled from offset 0, both without gaps. Best-fit
    decreasing determines the number of sequences. Chunks of equal length, including duplicate rows,
    each get their own slot in no particular order. Other columns are preserved. Chunks are ranked
    in their existing partitions and are shuffled only if there are too many partitions to broadcast
    one row per partition and length.
    """
    row = F.struct(*(chunks[i] for i, _ in enumerate(chunks.columns))).alias("row")
    sorted_chunks = chunks.select(row, "length").sortWithinPartitions("length")
    position_columns = {
        "task": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed_chunks = stored(sorted_chunks.withColumns(position_columns))
    run_stats = indexed_chunks.groupBy("length", "task").agg(
        F.count("*").alias("n"), F.max("place").alias("last")
    )
    run_stats = materialize(run_stats)
    histogram = dict(run_stats.groupBy("length").sum("n").limit(capacity + 1).collect())
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")

    schema = ", ".join(f"{name} bigint" for name in SlotAllocation._fields)
    allocations = [
        allocation._asdict() for allocation in plan_slots(histogram, capacity)
    ]
    plan = materialize_lookup(
        create_small_dataframe(chunks.sparkSession, allocations, schema)
    )
    slot_index = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("per_sequence")
    )
    offset = F.col("first_offset") + slot_index % F.col("per_sequence") * F.col(
        "length"
    )
    assigned_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        lookup_join(_rank_within_length(indexed_chunks, run_stats), plan, ["length"])
        .where((slot_index >= 0) & (slot_index < F.col("pieces")))
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def build_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate chunks into one row per sequence with its ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotAllocation]:
    """Run best-fit decreasing on a histogram of chunk lengths.

    The best-fitting sequence for a chunk remains the best fit until it cannot hold another chunk of
    that length. One step can therefore fill any number of equivalent sequences, so the number of
    steps does not scale with the number of chunks.
    """
    open_sequences = [_OpenSequences(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, num_sequences = open_sequences.pop(
                bisect_left(open_sequences, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            num_used = min(num_sequences, (count - rank) // per_sequence)
            yield SlotAllocation(
                length,
                rank,
                num_used * per_sequence,
                first_sequence,
                per_sequence,
                capacity - free_space,
            )
            rank += num_used * per_sequence
            insort(
                open_sequences,
                _OpenSequences(
                    free_space - per_sequence * length, first_sequence, num_used
                ),
            )
            if num_used < num_sequences:
                insort(
                    open_sequences,
                    _OpenSequences(
                        free_space, first_sequence + num_used, num_sequences - num_used
                    ),
                )


def _rank_within_length(indexed_chunks: DataFrame, run_stats: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based ``rank`` per length, ordered by partition and then position."""
    cumulative_count = F.sum("n").over(Window.partitionBy("length").orderBy("task"))
    rank_offsets = run_stats.select(
        "length", "task", (cumulative_count - 1 - F.col("last")).alias("shift")
    )
    joined = lookup_join(
        indexed_chunks, materialize_lookup(rank_offsets), ["length", "task"]
    )
    return joined.select(
        "row", "length", (F.col("place") + F.col("shift")).alias("rank")
    )
