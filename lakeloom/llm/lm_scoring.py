"""Score texts with a word n-gram model backed by a log-frequency Bloom filter.

Training counts every n-gram of every text, without pruning. Tasks pre-aggregate hashed n-grams and
shuffle them to shards, whose number grows with the corpus. Each shard becomes one row holding its
part of the filter and of the exact word counts. A model within the size limit is broadcast, so
scoring needs no shuffle. A larger model stays distributed, and the distinct keys of each batch of
texts are shuffled to its shards instead. Both strategies give the same scores.

Tokens are the ASCII-lowercased words of a text plus one end token, which also serves as the context
of the first word. Words are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.count_filter import (
    CountFilter,
    build_shard,
    splitmix64_finalize,
    get_shard_ids,
    get_key_tags,
)
from lakeloom.llm.documents import hash_texts, valid_utf8_text, split_words
from lakeloom.llm.tasks import (
    Batches,
    Columns,
    pack_binary,
    unpack_binary,
    map_batches,
    map_groups,
    lengths_to_offsets,
    get_positions_in_runs,
    rebatch_by_size,
)
from lakeloom.plans.lineage import materialize, stored

SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

_COUNTS_SCHEMA = (
    "shard int, words binary, word_counts binary, tags binary, tag_counts binary"
)
_SHARDS_SCHEMA = (
    "shard int, filter_bytes bigint, vocabulary bigint, tokens bigint, "
    "bits binary, words binary, counts binary"
)
_LOOKUP_RESULTS_SCHEMA = "slice bigint, shard int, counts binary, estimates binary"

_END_TOKEN = " "  # A space cannot collide with any word.
# Batch sizes in bytes. Large batches pre-aggregate better; small ones leave memory for the model.
_COUNTED_AT_ONCE = 8 * 2**20
_SCORED_AT_ONCE = 2**20


@dataclass(frozen=True)
class ProbabilityEstimator:
    """Converts counts to smoothed probabilities.

    A word with count c has probability (c + ``added``) / (N + ``added`` * (V + 1)). Each longer
    context h interpolates with the lower-order probability p: (c(h w) + m * p) / (c(h) + m). The
    escape mass m = ``escape`` * (1 + c(h)) ** ``escape_growth`` accounts for words unseen after h.
    It grows with the context count, just as vocabulary size grows with text length.
    """

    order: int
    tokens: int
    vocabulary: int
    added: float = 0.1
    escape: float = 20.0
    escape_growth: float = 0.7

    def of_words(self, counts: np.ndarray) -> np.ndarray:
        return (counts + self.added) / (
            self.tokens + self.added * (self.vocabulary + 1)
        )

    def refine(
        self,
        lower_order_prob: np.ndarray,
        counts: np.ndarray,
        context_counts: np.ndarray,
    ) -> np.ndarray:
        escape_mass = self.escape * (1 + context_counts) ** self.escape_growth
        return (counts + escape_mass * lower_order_prob) / (
            context_counts + escape_mass
        )


@dataclass(frozen=True)
class LanguageModel:
    estimator: ProbabilityEstimator
    table: DataFrame  # One row per non-empty shard.
    shards: int
    size_bytes: int


class _ShardCounts(NamedTuple):
    """In-memory counts for some or all of a model's shards."""

    ngrams: CountFilter
    words: np.ndarray
    word_counts: np.ndarray

    def look_up(
        self, words: np.ndarray, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return exact counts for ``words`` and estimated counts for ``ngrams``."""
        counts = np.zeros(len(words), np.int64)
        if len(self.words):
            indices = np.searchsorted(self.words, words) % len(self.words)
            counts = np.where(
                self.words[indices] == words, self.word_counts[indices], 0
            )
        return counts, self.ngrams.estimate(ngrams).astype(np.float32)


class _TokenBatch:
    """The tokens of a batch of texts, and the keys of the n-grams ending at each token."""

    def __init__(self, texts: pa.Array, order: int):
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_texts(
            pa.concat_arrays([words.distinct, pa.array([_END_TOKEN], texts.type)])
        )
        self.words, inverse = np.unique(hashes, return_inverse=True)
        self.codes = inverse[
            np.insert(words.codes, np.cumsum(words.lengths), len(hashes) - 1)
        ]
        self.lengths = words.lengths + 1
        # np.roll wraps around, so the last text's end token is the context of the very first word.
        keys = [self.words[self.codes]]
        while len(keys) < order:
            keys.append(
                splitmix64_finalize(splitmix64_finalize(np.roll(keys[-1], 1)) + keys[0])
            )
        self.keys = np.array(keys)
        # A valid n-gram starts no earlier than the end token preceding its text.
        self.fits = get_positions_in_runs(self.lengths) + 1 >= np.arange(order)[:, None]


def train_model(
    docs: DataFrame, order: int = 2, shard_bytes: int = 8 * 2**20
) -> LanguageModel:
    """Count the n-grams of up to ``order`` tokens, with one shard per ``shard_bytes`` of text.

    A null or empty text counts as a single end token, and duplicate rows are each counted.
    """
    texts = docs.select(valid_utf8_text().alias("text"))
    shards = (
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1
    counts = map_batches(
        texts, partial(_count_ngrams, order=order, shards=shards), _COUNTS_SCHEMA
    )
    table = stored(map_groups(counts, "shard", _build_shard, _SHARDS_SCHEMA))
    sums = (
        F.zeroifnull(F.sum(name)) for name in ("tokens", "vocabulary", "filter_bytes")
    )
    num_tokens, vocab_size, filter_bytes = table.agg(*sums).first()
    size_bytes = filter_bytes + 16 * vocab_size + 8 * shards
    return LanguageModel(
        ProbabilityEstimator(order, num_tokens, vocab_size), table, shards, size_bytes
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, broadcast_limit: int = 256 * 2**20
) -> DataFrame:
    """Score each row's full text, returning ``doc_id``, ``n_tokens``, ``n_known`` and two scores.

    ``score`` is the text's log10 probability from the filter's counts. ``base_score`` uses only
    exact word counts, and ``n_known`` is the number of in-vocabulary tokens. A null or empty text
    is scored as a single end token. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input gives an empty result. A model trained on no texts gives every token
    probability 1. The model is broadcast if its size is at most ``broadcast_limit`` bytes.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    if model.size_bytes > broadcast_limit:
        return _score_with_sharded_lookup(texts, model)
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(_load(model))
    estimator = model.estimator

    def score(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_size(batches, "text", _SCORED_AT_ONCE):
            yield _score_batch(batch, estimator, broadcast_counts.value.look_up)

    return map_batches(texts, score, SCORES_SCHEMA)


def _count_ngrams(batches: Batches, order: int, shards: int) -> Iterator[Columns]:
    """Yield partial word and higher-order n-gram counts, one row per batch and shard."""
    for batch in rebatch_by_size(batches, "text", _COUNTED_AT_ONCE):
        tokens = _TokenBatch(batch["text"], order)
        ngrams, ngram_counts = np.unique(
            tokens.keys[1:][tokens.fits[1:]], return_counts=True
        )
        word_counts = np.bincount(tokens.codes)
        packer = _ShardPacker(shards, tokens.words, ngrams)
        yield {
            "shard": packer.numbers,
            "words": packer.split(tokens.words, tokens.words),
            "word_counts": packer.split(tokens.words, word_counts.astype(np.uint32)),
            "tags": packer.split(ngrams, get_key_tags(ngrams)),
            "tag_counts": packer.split(ngrams, ngram_counts.astype(np.uint32)),
        }


def _build_shard(shard: int, batches: Batches) -> Columns:
    """Merge a shard's partial counts incrementally, so memory scales only with distinct keys."""
    words = np.empty(0, np.uint64), np.empty(0, np.int64)
    tags = np.empty(0, np.uint32), np.empty(0, np.int64)
    for batch in batches:
        words = _merge_counts(*words, *_unpack(batch, words="u8", word_counts="u4"))
        tags = _merge_counts(*tags, *_unpack(batch, tags="u4", tag_counts="u4"))
    keys, counts = words
    bits = build_shard(*_merge_counts(*tags, get_key_tags(keys), counts))
    sizes = {"filter_bytes": len(bits), "vocabulary": len(keys), "tokens": counts.sum()}
    arrays = {
        "bits": bits.tobytes(),
        "words": keys.tobytes(),
        "counts": counts.tobytes(),
    }
    return {
        name: [value] for name, value in {"shard": shard, **sizes, **arrays}.items()
    }


def _load(model: LanguageModel) -> _ShardCounts:
    """Load a model into arrays on the driver, with only one extra partition in memory at a time."""
    sizes = np.zeros((model.shards, 2), np.int64)
    for shard, *size in model.table.select(
        "shard", "filter_bytes", "vocabulary"
    ).collect():
        sizes[shard] = size
    bit_offsets = lengths_to_offsets(sizes[:, 0])
    word_offsets = lengths_to_offsets(sizes[:, 1])
    bits = np.empty(bit_offsets[-1], np.uint8)
    words = np.empty(word_offsets[-1], np.uint64)
    counts = np.empty(word_offsets[-1], np.int64)
    for row in model.table.toLocalIterator():
        word_slice = slice(*word_offsets[row.shard :][:2])
        bits[slice(*bit_offsets[row.shard :][:2])] = np.frombuffer(row.bits, np.uint8)
        words[word_slice] = np.frombuffer(row.words, np.uint64)
        counts[word_slice] = np.frombuffer(row.counts, np.int64)
    return _ShardCounts(CountFilter(bit_offsets, bits), words, counts)


def _score_batch(
    batch: pa.RecordBatch, estimator: ProbabilityEstimator, look_up: Callable
) -> Columns:
    tokens = _TokenBatch(batch["text"], estimator.order)
    ngrams, inverse = np.unique(tokens.keys, return_inverse=True)
    word_counts, estimates = look_up(tokens.words, ngrams)
    exact = word_counts[tokens.codes]
    estimated = estimates[inverse].reshape(tokens.keys.shape)

    counts = np.where(exact > 0, estimated[0], 0).astype(float)
    probability = estimator.of_words(counts)
    for estimate, is_valid in zip(estimated[1:], tokens.fits[1:]):
        context_counts = np.roll(counts, 1) * is_valid
        # An n-gram is never more frequent than its parts; this cap corrects most false positives.
        counts = np.minimum(estimate, np.minimum(counts, context_counts))
        probability = estimator.refine(probability, counts, context_counts)

    sum_by_text = partial(
        np.add.reduceat, indices=lengths_to_offsets(tokens.lengths)[:-1]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": tokens.lengths,
        "n_known": sum_by_text((exact > 0).astype(np.int64)),
        "base_score": sum_by_text(
            np.log10(estimator.of_words(word_counts))[tokens.codes]
        ),
        "score": sum_by_text(np.log10(probability)),
    }


def _score_with_sharded_lookup(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Shuffle each batch's distinct keys to their shards and score it with the lookup results."""
    estimator, shards = model.estimator, model.shards

    def pack_docs(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_size(batches, "text"):
            yield {
                "docs": pa.ListArray.from_arrays(
                    [0, len(batch)], batch.to_struct_array()
                )
            }

    def build_requests(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for slice_id, docs in zip(batch["slice"], batch["docs"]):
                tokens = _TokenBatch(docs.values.field("text"), estimator.order)
                ngrams = np.unique(tokens.keys, return_counts=True)[0]
                packer = _ShardPacker(shards, ngrams)
                yield {
                    "shard": packer.numbers,
                    "slice": pa.repeat(slice_id, len(packer.numbers)),
                    "words": packer.split(tokens.words, tokens.words),
                    "tags": packer.split(ngrams, get_key_tags(ngrams)),
                }

    def score(packed: pa.Table, results: pa.Table) -> pa.Table:
        results = results.sort_by("shard")
        counts = _unpack(results, counts="i8", estimates="f4")
        docs = pa.RecordBatch.from_struct_array(packed["docs"][0].values)
        return pa.table(_score_batch(docs, estimator, lambda words, ngrams: counts))

    packed = map_batches(
        texts, pack_docs, "docs array<struct<doc_id: bigint, text: string>>"
    )
    packed = materialize(packed.withColumn("slice", F.monotonically_increasing_id()))
    requests = map_batches(
        packed, build_requests, "shard int, slice bigint, words binary, tags binary"
    )
    # A shard's model row has a null slice, so it sorts before that shard's lookup requests.
    partitioned = (
        requests.unionByName(model.table, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", "slice")
    )
    results = map_batches(partitioned, _look_up_shard_counts, _LOOKUP_RESULTS_SCHEMA)
    cogrouped = packed.groupBy("slice").cogroup(results.groupBy("slice"))
    return cogrouped.applyInArrow(score, SCORES_SCHEMA)


def _look_up_shard_counts(batches: Batches) -> Iterator[Columns]:
    """Process a stream of lookup requests, keeping only the current shard in memory."""
    shard_counts, current_shard = None, None
    for batch in batches:
        shard_ids, starts = np.unique(batch["shard"].to_numpy(), return_index=True)
        for shard, (start, end) in zip(shard_ids, pairwise([*starts, len(batch)])):
            rows = batch[start:end]
            model_rows = rows[: rows["slice"].null_count]
            requests = rows[rows["slice"].null_count :]
            if shard != current_shard:
                bits, *word_arrays = _unpack(
                    model_rows, bits="u1", words="u8", counts="i8"
                )
                shard_counts = _ShardCounts(
                    CountFilter(np.array([0, len(bits)]), bits), *word_arrays
                )
                current_shard = shard
            counts, estimates = shard_counts.look_up(
                *_unpack(requests, words="u8", tags="u4")
            )
            yield {
                "slice": requests["slice"],
                "shard": requests["shard"],
                "counts": pack_binary(counts, _item_offsets(requests["words"], 8)),
                "estimates": pack_binary(estimates, _item_offsets(requests["tags"], 4)),
            }


def _item_offsets(packed: pa.Array, item_bytes: int) -> np.ndarray:
    return lengths_to_offsets(pc.binary_length(packed).to_numpy() // item_bytes)


class _ShardPacker:
    """Packs the values of sorted keys into one binary value per shard that the keys map to."""

    def __init__(self, shards: int, *keys: np.ndarray):
        self.shards = shards
        self.numbers = np.unique(get_shard_ids(np.concatenate(keys), shards))

    def split(self, keys: np.ndarray, values: np.ndarray) -> pa.Array:
        starts = np.searchsorted(get_shard_ids(keys, self.shards), self.numbers)
        return pack_binary(values, np.append(starts, len(keys)))


def _unpack(rows: pa.RecordBatch | pa.Table, **dtypes: str) -> list[np.ndarray]:
    return [unpack_binary(rows[column], dtype) for column, dtype in dtypes.items()]


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, new_keys: np.ndarray, new_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    merged, inverse = np.unique(np.concatenate([keys, new_keys]), return_inverse=True)
    return merged, np.bincount(inverse, np.concatenate([counts, new_counts])).astype(
        np.int64
    )
