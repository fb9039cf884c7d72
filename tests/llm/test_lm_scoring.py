import math
import random
from collections import Counter

import numpy as np
import pytest

from lakeloom.llm.count_filter import (
    CountFilter,
    build_shard,
    splitmix64_finalize,
    get_key_tags,
)
from lakeloom.llm.lm_scoring import score_documents, train_model
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import collect_rows, settings


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def ngrams_ending_at(tokens, position, order):
    window = [None, *tokens[max(position - order, 0) : position + 1]]
    return [tuple(window[-n:]) for n in range(1, min(order, position + 2) + 1)]


def quantise_count(count):
    return count and 1.5 * 2 ** (count.bit_length() - 1) - 0.5


def brute_force_scores(training_rows, rows, order):
    """Compute reference scores for the same model using an in-memory dict of all n-grams."""
    counts = Counter()
    for tokens in (tokenize(row[1]) for row in training_rows):
        counts.update(
            g for i in range(len(tokens)) for g in ngrams_ending_at(tokens, i, order)
        )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def compute_probability(unigram, *higher_order_ngrams):
        p = (quantise_count(counts[unigram]) + 0.1) / total
        for ngram in higher_order_ngrams:
            context_count = quantise_count(counts[ngram[:-1]])
            backoff_mass = 20 * (1 + context_count) ** 0.7
            p = (quantise_count(counts[ngram]) + backoff_mass * p) / (
                context_count + backoff_mass
            )
        return p

    def score_document(doc_id, tokens):
        base_score = sum(math.log10((counts[token,] + 0.1) / total) for token in tokens)
        probs = (
            compute_probability(*ngrams_ending_at(tokens, i, order))
            for i in range(len(tokens))
        )
        num_in_vocab = sum((token,) in counts for token in tokens)
        return (
            doc_id,
            len(tokens),
            num_in_vocab,
            base_score,
            sum(map(math.log10, probs)),
        )

    return sort_rows(score_document(row[0], tokenize(row[1])) for row in rows)


def test_count_filter_never_underestimates_and_rarely_overestimates():
    keys = splitmix64_finalize(np.arange(40_000, dtype=np.uint64))
    counts = np.concatenate(
        [np.random.default_rng(0).zipf(1.7, 19_999), [2**40], [0] * 20_000]
    )
    bits = build_shard(get_key_tags(keys[:20_000]), counts[:20_000])
    estimates = CountFilter(np.array([0, len(bits)]), bits).estimate(keys)
    expected = np.array([quantise_count(count) for count in counts.tolist()])
    assert (estimates >= expected).all() and (estimates > expected).mean() < 0.015
    assert len(bits) < 3 * 20_000


@pytest.mark.parametrize("order", [1, 2, 3])
def test_edge_case_scores_match_brute_force(spark, order):
    rows = [
        *EDGE_CASE_ROWS[:8],
        *EDGE_CASE_ROWS[9:],
        (20, generate_text(20, 900) + " unheard KA"),
    ]
    model = train_model(documents(spark, rows[:-1]), order, shard_bytes=100_000)
    actual = collect_rows(score_documents(documents(spark, rows), model))
    assert actual == [
        (*exact_fields, pytest.approx(base_score), pytest.approx(score, rel=0.02))
        for *exact_fields, base_score, score in brute_force_scores(
            rows[:-1], rows, order
        )
    ]


@pytest.mark.parametrize(
    "training, shard_bytes",
    [(EDGE_CASE_ROWS, 50_000), (EDGE_CASE_ROWS[:1], 1), ([], 9)],
)
def test_sharded_scoring_matches_broadcast_scoring(spark, training, shard_bytes):
    docs = documents(spark, EDGE_CASE_ROWS)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        model = train_model(documents(spark, training), 3, shard_bytes)
        sharded_scores = collect_rows(score_documents(docs, model, broadcast_limit=0))
    assert sharded_scores == collect_rows(score_documents(docs, model))


def test_unseen_fluent_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(0)
    phrases = [generate_text(seed, 6) for seed in range(20)]
    texts = [" ".join(rng.choices(phrases, k=30)) for _ in range(101)]
    shuffled_text = " ".join(rng.sample(texts[0].split(), 180))
    model = train_model(documents(spark, enumerate(texts[1:])))
    unseen_docs = documents(spark, enumerate([texts[0], shuffled_text]))
    fluent_row, shuffled_row = collect_rows(score_documents(unseen_docs, model))
    assert fluent_row[3] == pytest.approx(shuffled_row[3])
    assert fluent_row[4] > fluent_row[3] + 50 and fluent_row[4] > shuffled_row[4] + 50


def test_empty_tables(spark):
    empty_df = documents(spark)
    single_row_df = documents(spark, [(1, "a b")])
    assert collect_rows(score_documents(single_row_df, train_model(empty_df))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    model = train_model(single_row_df)
    assert (
        collect_rows(score_documents(empty_df, model))
        == collect_rows(score_documents(empty_df, model, 0))
        == []
    )
