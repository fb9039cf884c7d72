"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The classifier is trained on a size-limited sample of labelled texts. Its weights, whose size is
fixed by the architecture, are broadcast. Thresholds are calibrated from score histograms of all
held-out labelled rows. Texts stay in their partitions; only ids, labels and scores are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.documents import valid_utf8_text, text_or_empty
from lakeloom.llm.tasks import Batches, map_batches, apply_arrow_udf, rebatch_by_size
from lakeloom.llm.text_cnn import Architecture, TrainingConfig, TextCnn, fit
from lakeloom.operators.joins import lookup_join, materialize_lookup
from lakeloom.plans.lineage import materialize

DEFAULT_THRESHOLD = 0.5
_SCORE_BINS = 1000


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the size of the training sample.

    Labelled ids are sampled in hash order, and texts are never truncated. One id in
    ``reserve_one_in`` is always held out, so that even a small corpus has data for calibration.
    """

    documents: int = 5000
    text_bytes: int = 16 * 2**20
    reserve_one_in: int = 5


@dataclass(frozen=True)
class ToxicityModel:
    network: TextCnn
    fitted_ids: DataFrame


def flag_toxic(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``flagged`` for every document.

    ``labels`` has ``doc_id`` and ``toxic``. A score depends only on the full text, and a row is
    flagged if its score is at or above its language's threshold. Null and empty texts are scored as
    having no words, and a null language uses the global threshold. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input gives an empty result.
    """
    model = train_classifier(docs, labels, limits)
    scores = materialize(score_documents(docs, model))
    holdout_labels = labels.join(F.broadcast(model.fitted_ids), "doc_id", "left_anti")
    thresholds = materialize_lookup(calibrate_thresholds(scores, holdout_labels))
    global_row = thresholds.where(F.isnull("lang")).first()
    fallback = global_row.threshold if global_row else DEFAULT_THRESHOLD
    with_thresholds = lookup_join(scores, thresholds, ["lang"], "left").fillna(
        {"threshold": fallback}
    )
    flagged = (F.col("score") >= F.col("threshold")).alias("flagged")
    return with_thresholds.select("doc_id", "lang", "score", "threshold", flagged)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    architecture: Architecture = Architecture(),
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on a stratified sample and correct the intercept for the per-class sampling rates.

    Labels other than 0 and 1 and labels with no matching document are ignored. Conflicting labels
    for an id resolve to 1. Unless both classes are present, all texts get the same score, which is
    0.5 if there are no labels.
    """
    sizes = docs.groupBy("doc_id").agg(
        F.sum(F.octet_length(text_or_empty()) + 1).alias("bytes")
    )
    labelled = materialize(sizes.join(_deduplicate_labels(labels), "doc_id"))
    sample = materialize(
        _sample_by_label(labelled, 0, limits).union(
            _sample_by_label(labelled, 1, limits)
        )
    )

    def hash_words(batches: Batches):
        for batch in rebatch_by_size(batches, "text"):
            words, buckets = architecture.hash_words(batch["text"])
            texts = np.split(buckets[words.codes], np.cumsum(words.lengths)[:-1])
            yield {
                "toxic": batch["toxic"],
                "buckets": [text.tobytes() for text in texts],
            }

    utf8_docs = docs.select("doc_id", valid_utf8_text().alias("text"))
    training_docs = utf8_docs.join(F.broadcast(sample), "doc_id")
    hashed = map_batches(training_docs, hash_words, "toxic int, buckets binary")
    # Sort so that training does not depend on how the documents are partitioned.
    examples = sorted(materialize(hashed).coalesce(8).toLocalIterator())
    buckets_per_word = len(architecture.stem_lengths) + 1
    texts = [
        np.frombuffer(row.buckets, np.int32).reshape(-1, buckets_per_word)
        for row in examples
    ]
    targets = np.array([row.toxic for row in examples], int)
    network = fit(texts, targets, architecture, config)

    label_counts = dict(labelled.groupBy("toxic").count().collect())
    sampling_rates = [
        ((targets == label).sum() + 1) / (label_counts.get(label, 0) + 1)
        for label in (0, 1)
    ]
    network.output[-1] += np.log(sampling_rates[0] / sampling_rates[1])
    return ToxicityModel(network, sample.select("doc_id"))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's full text from 0 to 1, returning ``doc_id``, ``lang`` and ``score``."""
    network = docs.sparkSession.sparkContext.broadcast(model.network)
    prediction = apply_arrow_udf(
        lambda t: {"score": network.value.score(t)}, "score double", valid_utf8_text()
    )
    return docs.select("doc_id", "lang", prediction["score"].alias("score"))


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_per_class: int = 10
) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 for each ``lang``.

    The row with a null ``lang`` holds the global threshold. Languages with fewer than
    ``min_per_class`` rows of either class are omitted. A threshold lies midway between the scores
    it separates, and F1 ties go to the higher threshold.
    """
    is_toxic = F.col("toxic") == 1
    histogram = (
        lookup_join(scores, _deduplicate_labels(labels), ["doc_id"])
        .withColumn("lang", F.explode(F.array_distinct(F.array("lang", F.lit(None)))))
        .groupBy("lang", F.floor(F.col("score") * _SCORE_BINS).alias("bin"))
        .agg(F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean"))
    )
    lang_window = Window.partitionBy("lang")
    desc_bin_window = lang_window.orderBy(F.desc("bin"))
    true_positives, false_positives = (
        F.sum(label).over(desc_bin_window) for label in ("toxic", "clean")
    )
    total_toxic, total_clean = (
        F.sum(label).over(lang_window) for label in ("toxic", "clean")
    )
    midpoint = (F.col("bin") + F.lead("bin", default=-1).over(desc_bin_window) + 1) / 2
    candidate = F.struct(
        (2 * true_positives / (true_positives + false_positives + total_toxic)).alias(
            "f1"
        ),
        (midpoint / _SCORE_BINS).alias("threshold"),
    )
    return (
        histogram.select(
            "lang",
            candidate.alias("choice"),
            F.least(total_toxic, total_clean).alias("n"),
        )
        .where(F.col("n") >= min_per_class)
        .groupBy("lang")
        .agg(F.max("choice")["threshold"].alias("threshold"))
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.where(F.col("toxic").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))


def _sample_by_label(
    labelled: DataFrame, label: int, limits: SampleLimits
) -> DataFrame:
    id_hash = F.xxhash64("doc_id")
    in_training_split = F.pmod(id_hash, F.lit(limits.reserve_one_in)) != 0
    is_eligible = (
        (F.col("toxic") == label)
        & in_training_split
        & (F.col("bytes") <= limits.text_bytes)
    )
    candidates = labelled.where(is_eligible).orderBy(id_hash).limit(limits.documents)
    with_running_size = candidates.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy(id_hash))
    )
    return with_running_size.where(F.col("bytes") <= limits.text_bytes).select(
        "doc_id", "toxic"
    )
