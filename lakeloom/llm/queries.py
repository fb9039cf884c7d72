"""Queries that run the corpus operators with production settings on tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import (
    exact_dedup,
    language_id,
    lm_scoring,
    mixing,
    packing,
    secret_scan,
    simhash,
    topk_search,
    toxicity,
)
from lakeloom.llm.documents import text_or_empty
from lakeloom.sources.datasets import Dataset

DOCUMENTS = Dataset(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    spread_by="doc_id",
)
EMBEDDINGS = Dataset("embeddings", "vec_id bigint, embedding array<double>")
LABELS = Dataset("labels", "doc_id bigint, toxic bigint")

SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 3
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS, MAX_REPEATS = (5, 2, 1), 3
TOXICITY_THRESHOLD = 0.3


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for each vector whose id is divisible by 50.

    Components are first quantized to integer units of 1/256. Self-matches are excluded.
    """
    vectors = topk_search.quantize(
        EMBEDDINGS.read(spark, data_dir), "embedding", scale=256
    )
    queries = vectors.where(F.col("vec_id") % 50 == 0)
    return topk_search.search(
        topk_search.build_index(vectors), queries, k=5, exclude_own_id=True
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule match counts, a digest of those spans, and all spans as text."""
    rule_kinds = [rule.kind for rule in secret_scan.RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return secret_scan.scan_secrets(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(filter_spans(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _is_held_out(4, 2)
    model = language_id.train_identifier(docs.where(~held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    docs = DOCUMENTS.read(spark, data_dir)
    groups = simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    chunks = token_pieces(DOCUMENTS.read(spark, data_dir))
    return packing.assign_slots(chunks.drop("ids"), SEQUENCE_TOKENS)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest id, size and text SHA-256 of each document's exact-duplicate group."""
    groups = exact_dedup.find_exact_duplicates(
        DOCUMENTS.read(spark, data_dir), tag=F.sha2(text_or_empty(), 256)
    )
    return groups.withColumnRenamed("tag", "text_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training without the labels of the 25% ``held_out`` split.

    ``predicted`` uses a global threshold, and ``flagged`` uses a per-language threshold.
    """
    labels = LABELS.read(spark, data_dir).where(~_is_held_out(4, 2))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.flag_toxic(DOCUMENTS.read(spark, data_dir), labels).select(
        "doc_id", _is_held_out(4, 2), "score", predicted, "threshold", "flagged"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, training on all but the 10% ``held_out`` split."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _is_held_out(10, 0)
    model = lm_scoring.train_model(docs.where(~held_out))
    train_tokens = F.lit(model.estimator.tokens).cast("bigint").alias("train_tokens")
    return lm_scoring.score_documents(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix."""
    report = weighted_mix(DOCUMENTS.read(spark, data_dir)).report()
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return report.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def weighted_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix, cycling the weights 5, 2, 1 over the sorted sources."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, share=1.0, max_repeats=MAX_REPEATS)


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the chunks to pack, each with its token ids and their checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer_config = packing.TokenizerConfig(path, end_id=0, by_word=True)
    chunks = packing.split_into_chunks(docs, tokenizer_config, SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Check whether a document's id checksum assigns it to ``fold``. False for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold).alias("held_out")
