"""Language identification by multinomial naive Bayes over hashed character n-grams.

Tasks count the n-grams of all labelled texts and Spark sums the partial counts. The resulting
log-probability matrix has a fixed size per language. It is broadcast, so prediction needs no shuffle.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.documents import valid_utf8_text, split_words, make_unique_column_name
from lakeloom.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    lengths_to_offsets,
    apply_arrow_udf,
    rebatch_by_size,
)

UNDETERMINED = "und"
# Broadcast size limit: 256 languages at the default number of buckets.
MAX_MATRIX_BYTES = 256 * 2**20

_SPACE_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint32(
    0x9E3779B1
)  # An odd number near 2**32 divided by the golden ratio.
_NO_NGRAM = (
    0  # Sentinel bucket for positions where no n-gram ends. Its weight is always zero.
)


class NgramMatrix(NamedTuple):
    """A matrix of words by hash buckets, in compressed sparse row (CSR) layout."""

    buckets: (
        np.ndarray
    )  # For each order and character, the bucket of the n-gram ending there.
    offsets: np.ndarray  # The character offset of each word.
    has_letter: np.ndarray


@dataclass(frozen=True)
class NgramFeaturizer:
    """Hashes n-grams of 1 to ``order`` characters in lowercased words into 2**``bits`` buckets."""

    order: int = 4
    bits: int = 18

    def of(self, words: pa.Array) -> NgramMatrix:
        """Extract n-grams from space-padded words, treating digits and punctuation as spaces."""
        padded = pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", "")
        offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        joined = "".join(padded.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        is_letter, char_map = _build_character_tables()
        has_letter = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])

        code_points = char_map[code_points]
        non_space = code_points != _SPACE_CODE_POINT
        prev_non_space = np.roll(non_space, 1)
        buckets = np.empty((self.order, len(code_points)), np.int32)
        hashes = np.zeros_like(code_points)
        is_valid = non_space
        for row in range(self.order):
            hashes = (np.roll(hashes, 1) + code_points) * _HASH_MULTIPLIER
            buckets[row] = np.where(is_valid, hashes >> (32 - self.bits), _NO_NGRAM)
            # A valid n-gram has at least one non-space character and no interior spaces.
            is_valid = (
                np.roll(is_valid, 1) & prev_non_space
                if row
                else non_space | prev_non_space
            )
        return NgramMatrix(buckets, offsets, has_letter)


@dataclass(frozen=True)
class LanguageIdentifier:
    features: NgramFeaturizer
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray  # Shape: (languages, buckets).

    def predict(self, texts: pa.Array) -> Columns:
        """Predict languages with two sparse products: n-grams to distinct words, words to texts."""
        words = split_words(texts)
        if not self.languages or not len(words.codes):
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        ngrams = self.features.of(words.distinct)
        text_indices = words.owners()

        def sum_by_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, word_values[words.codes], len(texts))

        log_likelihoods = [
            sum_by_text(
                np.add.reduceat(
                    row[ngrams.buckets].sum(0), ngrams.offsets[:-1], dtype=float
                )
            )
            for row in self.log_probabilities
        ]
        # All n-gram orders cover the same characters, so average their log-likelihoods.
        log_joint = (
            np.column_stack(log_likelihoods) / self.features.order + self.log_priors
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(1, keepdims=True)).sum(1)
        predictions = np.array(self.languages, object)[log_joint.argmax(1)]
        has_letter = sum_by_text(ngrams.has_letter) > 0
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": np.where(has_letter, posterior, 0.0),
        }


def train_identifier(
    docs: DataFrame,
    features: NgramFeaturizer = NgramFeaturizer(),
    smoothing: float = 0.01,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row with a non-null ``lang``, including duplicates.

    Each language's distribution is interpolated with a uniform one, weighted by ``smoothing``.
    Unlike additive smoothing, this doesn't bias unseen text towards the language with the fewest
    examples. Without labelled rows, the model has no languages. Raises ``ValueError`` if there are
    more languages than fit in :data:`MAX_MATRIX_BYTES`.
    """
    examples = docs.where(F.col("lang").isNotNull()).select(
        "lang", valid_utf8_text().alias("text")
    )
    max_languages = MAX_MATRIX_BYTES // (4 << features.bits)
    doc_counts = dict(
        examples.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"There are over {max_languages} languages. Use fewer buckets."
        )

    languages = list(doc_counts)
    count_ngrams = partial(_count_ngrams, features=features, languages=languages)
    partial_counts = map_batches(
        examples, count_ngrams, "language int, bucket int, n bigint"
    )
    totals = partial_counts.groupBy("language", "bucket").agg(F.sum("n")).toArrow()
    language, bucket, n = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((len(languages), 1 << features.bits), np.float32)
    counts[language, bucket] = n

    # Buckets never seen in training contribute nothing to any language's score.
    seen = counts.any(0)
    for row in counts:
        frequencies = row[seen] / max(row.sum(dtype=float), 1)
        row[seen] = np.log(
            (1 - smoothing) * frequencies + smoothing / max(len(frequencies), 1)
        )
    priors = np.array(list(doc_counts.values()), float)
    return LanguageIdentifier(
        features, languages, np.log(priors / priors.sum()), counts
    )


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior ``score`` for each row's full text.

    A text that is null or has no letters is labelled ``und`` with score 0, as is every text if the
    model has no languages. Ties go to the language that sorts first. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input gives an empty result.
    """
    return docs.select("doc_id", _predict_language(docs, model).alias("p")).select(
        "doc_id", "p.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    min_score: float = 0.65,
    languages: list[str] | None = None,
) -> DataFrame:
    """Return the unchanged rows predicted to be in ``languages`` (default: all model languages).

    Rows that :func:`identify_languages` labels ``und`` or scores below ``min_score`` are dropped.
    """
    pred_col = make_unique_column_name(docs, "prediction")
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    accepted = F.col(pred_col)["lang_pred"].isin(sorted(allowed)) & (
        F.col(pred_col)["score"] >= min_score
    )
    return (
        docs.withColumn(pred_col, _predict_language(docs, model))
        .where(accepted)
        .drop(pred_col)
    )


def _predict_language(docs: DataFrame, model: LanguageIdentifier) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_arrow_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        valid_utf8_text(),
    )


def _count_ngrams(
    batches: Batches, features: NgramFeaturizer, languages: list[str]
) -> Iterator[Columns]:
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << features.bits))
    for batch in rebatch_by_size(batches, "text"):
        for language in batch["lang"].unique():
            words = split_words(batch["text"].filter(pc.equal(batch["lang"], language)))
            ngrams = features.of(words.distinct)
            weights = np.repeat(
                np.bincount(words.codes).astype(float), np.diff(ngrams.offsets)
            )
            for buckets in ngrams.buckets:
                totals[language.as_py()] += np.bincount(
                    buckets, weights, 1 << features.bits
                )
    for language, counts in totals.items():
        counts[_NO_NGRAM] = 0
        nonzero = np.flatnonzero(counts)
        language_ids = np.full(len(nonzero), languages.index(language))
        yield {
            "language": language_ids,
            "bucket": nonzero,
            "n": counts[nonzero].astype(np.int64),
        }


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point tables: a letter mask, and a map of all but letters and marks to spaces."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_letter = np.char.isalpha(code_points.view("U1"))
    is_word_char = is_letter.copy()
    # Many scripts write vowels as combining marks, all of which are in the first two Unicode planes.
    is_word_char[
        [p for p in range(0x20000) if unicodedata.category(chr(p))[0] == "M"]
    ] = True
    return is_letter, np.where(is_word_char, code_points, np.uint32(_SPACE_CODE_POINT))
