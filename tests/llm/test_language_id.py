import math
from collections import Counter

import pytest

from lakeloom.llm.language_id import (
    NgramFeaturizer,
    identify_languages,
    filter_by_language,
    train_identifier,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    sort_rows,
    generate_text,
)
from tests.support import collect_rows, collect_values

TRAINING_ROWS = [
    (i, generate_text(i, 40, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_identifier(documents(spark, TRAINING_ROWS))


def ngrams(text):
    padded = (f" {word} " for word in text.lower().split())
    candidates = (
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    return [ngram for ngram in candidates if ngram.strip()]


def test_posteriors_match_naive_bayes_without_hashing(spark):
    examples = [
        (1, "aba cab", "x"),
        (2, "Bab", "x"),
        (3, "cca bc ä", "y"),
        (4, "zzz", None),
    ]
    text = "ab Ä c unseen"
    counts = {"x": Counter(ngrams("aba cab bab")), "y": Counter(ngrams("cca bc ä"))}
    vocab = counts["x"] | counts["y"]

    def compute_score(lang, prior):
        lang_counts = counts[lang]
        freqs = (
            lang_counts[ngram] / lang_counts.total()
            for ngram in ngrams(text)
            if ngram in vocab
        )
        return prior * math.prod(0.99 * freq + 0.01 / len(vocab) for freq in freqs) ** (
            1 / 3
        )

    scores = {"x": compute_score("x", 2 / 3), "y": compute_score("y", 1 / 3)}
    best_lang = max(scores, key=scores.get)
    model = train_identifier(
        documents(spark, examples), NgramFeaturizer(order=3, bits=20)
    )
    [prediction] = collect_rows(
        identify_languages(documents(spark, [(9, text)]), model)
    )
    assert prediction == (
        9,
        best_lang,
        pytest.approx(scores[best_lang] / sum(scores.values()), rel=1e-4),
    )


def test_identifies_unseen_short_texts_regardless_of_label(spark, model):
    expected = list(enumerate(list(SYLLABLES) * 20))
    unseen_docs = documents(
        spark,
        [(i, generate_text(100 + i, 2, lang).upper(), "aa") for i, lang in expected],
    )
    assert (
        collect_rows(identify_languages(unseen_docs, model), "doc_id", "lang_pred")
        == expected
    )


def test_prediction_uses_full_text_not_prefix(spark, model):
    mixed_lang_docs = documents(
        spark, [(1, f"{generate_text(1, 20_000)} {generate_text(2, 60_000, 'cc')}")]
    )
    assert collect_values(identify_languages(mixed_lang_docs, model), "lang_pred") == [
        "cc"
    ]


def test_trains_and_predicts_on_edge_case_rows(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (20, "12 + ½ = 😀\u0301")])
    predictions = collect_rows(identify_languages(docs, train_identifier(docs)))
    assert [row[:2] for row in predictions] == [
        *[
            (None, "aa"),
            (None, "und"),
            (-12, "aa"),
            (1, "aa"),
            (2, "aa"),
            (3, "bb"),
            (3, "bb"),
        ],
        *[
            (4, "und"),
            (5, "und"),
            (6, "und"),
            (7, "aa"),
            (8, "aa"),
            (9, "cc"),
            (9, "cc"),
        ],
        (20, "und"),
    ]
    assert all(
        score == 0 if lang == "und" else 0 < score <= 1
        for _, lang, score in predictions
    )


def test_ties_break_alphabetically_and_are_filtered_out(spark):
    docs = documents(spark, [(1, "same", "y"), (2, "same", "x")])
    model = train_identifier(docs)
    assert collect_rows(identify_languages(docs, model)) == [
        (1, "x", 0.5),
        (2, "x", 0.5),
    ]
    assert collect_rows(filter_by_language(docs, model)) == []


def test_empty_tables(spark, model):
    empty_df = documents(spark)
    single_row_df = documents(spark, [(1, "kalo")])
    assert collect_rows(identify_languages(empty_df, model)) == []
    assert collect_rows(
        identify_languages(single_row_df, train_identifier(empty_df))
    ) == [(1, "und", 0.0)]


def test_filter_returns_rows_in_requested_languages_unchanged(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS)
    filtered_df = filter_by_language(docs, model, languages=["bb", "cc"])
    assert filtered_df.columns == docs.columns
    assert collect_rows(filtered_df) == sort_rows(
        row for row in collect_rows(docs) if row[0] in (3, 9)
    )


def test_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="over 2 languages"):
        train_identifier(documents(spark, TRAINING_ROWS), NgramFeaturizer(bits=25))
