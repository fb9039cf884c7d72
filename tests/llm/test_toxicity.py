"""The insults in this file are nonsense words, made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lakeloom.llm.text_cnn import Architecture, TrainingConfig, fit
from lakeloom.llm.toxicity import (
    SampleLimits,
    calibrate_thresholds,
    flag_toxic,
    train_classifier,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
)
from tests.support import collect_rows, table, collect_values

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = {"aa": "grobnak", "bb": "flürxel"}


def post(doc_id):
    """Generate a post; every fifth one contains an insult with a random position and suffix."""
    rng = random.Random(doc_id)
    lang = ("aa", "bb")[doc_id % 2]
    words = generate_text(doc_id, rng.randint(5, 80), lang).split()
    if doc_id % 5 == 0:
        words.insert(
            rng.randrange(len(words)), INSULTS[lang] + rng.choice(["", "s", "en!"])
        )
    return doc_id, " ".join(words), lang


def make_labels(spark, doc_ids):
    return table(spark, LABEL_SCHEMA, *((i, int(i % 5 == 0)) for i in doc_ids))


def hash_tokens(texts, architecture):
    words, buckets = architecture.hash_words(pa.array(texts))
    return np.split(buckets[words.codes], np.cumsum(words.lengths)[:-1])


def test_gradients_match_finite_differences():
    texts = ["ka lo mi nu", "grobnak", "pe ta grobnaks ri ka"]
    labels = np.array([0, 1, 1])
    architecture = Architecture(bucket_bits=10, dimensions=3, filters_per_width=2)
    model = fit(
        hash_tokens(texts, architecture),
        labels,
        architecture,
        TrainingConfig(0, min_steps=20),
    )
    model.embeddings[:] = np.random.default_rng(0).normal(size=model.embeddings.shape)

    def estimate_gradient(param, index):
        losses, original = [], param[index]
        for param[index] in (original + 1e-3, original - 1e-3, original):
            losses.append(
                -np.log(abs(1 - labels - model.score(pa.array(texts)))).mean()
            )
        return (losses[0] - losses[1]) / 2e-3

    dense_grads, sparse_grads = model.gradients(
        hash_tokens(texts, architecture), labels
    )
    embedding_grad = np.zeros_like(model.embeddings)
    np.add.at(embedding_grad, *sparse_grads)
    parameters = [model.kernels, model.biases, model.output, model.embeddings]
    for param, gradient in zip(parameters, [*dense_grads, embedding_grad]):
        indices = list(zip(*np.nonzero(gradient)))
        assert indices and [
            estimate_gradient(param, index) for index in indices
        ] == pytest.approx([gradient[index] for index in indices], abs=1e-3)


def test_wide_filters_learn_word_order():
    phrases = ["dog bites", "bites dog"] * 300
    texts = [
        f"{generate_text(i, 3)} {phrase} {generate_text(-i, 3)}"
        for i, phrase in enumerate(phrases)
    ]
    labels = np.arange(600) % 2
    config = TrainingConfig(min_steps=800, embedding_rate=3)
    model = fit(
        hash_tokens(texts[:500], Architecture()), labels[:500], Architecture(), config
    )
    assert ((model.score(pa.array(texts[500:])) > 0.5) == labels[500:]).mean() > 0.9


def test_classifies_unlabelled_posts_by_full_text_ignoring_metadata(spark):
    extra_rows = [
        (-1, f"{LONG_TEXT} GROBNAKISH"),
        (-2, LONG_TEXT),
        (-3, post(5)[1], "other", "other"),
    ]
    docs = documents(spark, [*map(post, range(1200)), *extra_rows])
    predictions = {
        row.doc_id: row
        for row in flag_toxic(docs, make_labels(spark, range(900))).collect()
    }
    assert (
        np.mean([predictions[i].flagged == (i % 5 == 0) for i in range(900, 1200)])
        > 0.98
    )
    assert predictions[-1].score > 0.5 > predictions[-2].score
    assert predictions[-3].score == pytest.approx(predictions[5].score)


def test_training_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = documents(spark, map(post, range(300)))
    labels = make_labels(spark, range(300))
    limits = SampleLimits(documents=20, text_bytes=4000)
    model, repartitioned_model = (
        train_classifier(df, labels, limits) for df in (docs, docs.repartition(5))
    )
    training_ids = collect_values(model.fitted_ids, "doc_id")
    assert (
        10 < len(training_ids) <= 40
        and sum(len(post(i)[1].encode()) for i in training_ids) <= 8000
    )
    assert (model.network.kernels == repartitioned_model.network.kernels).all()


def test_calibrates_thresholds_per_language(spark):
    scores = {
        ("aa", 0): 0.1,
        ("aa", 1): 0.3,
        ("bb", 0): 0.6,
        ("bb", 1): 0.9,
        ("cc", 0): 0.2,
    }
    cases = enumerate([*scores.items(), ((None, 1), 0.3)] * 10)
    schema = "doc_id bigint, lang string, toxic int, score double"
    df = table(spark, schema, *((i, *key, score) for i, (key, score) in cases))
    thresholds_df = calibrate_thresholds(df.drop("toxic"), df)
    assert dict(thresholds_df.collect()) == pytest.approx(
        {"aa": 0.2, "bb": 0.75, None: 0.25}, abs=0.002
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    labels = [
        (1, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, 1),
        (5, 0),
        (9, 7),
        (None, 1),
        (99, 1),
    ]
    scored_df = flag_toxic(
        documents(spark, EDGE_CASE_ROWS), table(spark, LABEL_SCHEMA, *labels)
    )
    assert collect_rows(scored_df, "doc_id", "lang") == sort_rows(
        (row[0], row[2]) for row in EDGE_CASE_ROWS
    )
    assert all(
        0 <= row.score <= 1 and row.flagged == (row.score >= 0.5)
        for row in scored_df.collect()
    )
    assert (
        len(set(collect_values(scored_df.where("doc_id IN (4, 5, 6)"), "score"))) == 1
    )


def test_empty_tables(spark):
    assert (
        collect_rows(flag_toxic(documents(spark), make_labels(spark, range(9)))) == []
    )
    unlabelled_df = flag_toxic(
        documents(spark, [(1, "kalo")]), table(spark, LABEL_SCHEMA)
    )
    assert collect_rows(unlabelled_df) == [(1, None, 0.5, 0.5, True)]
