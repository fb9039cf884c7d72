"""From raw documents to packed training sequences.

Each stage consumes the output of the previous stage and processes the full document text. All
stages except the last return document rows unmodified, preserving any extra columns regardless of
their names. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from lakeloom import build_session, configure
from lakeloom.llm import exact_dedup, language_id, packing, queries, simhash
from lakeloom.plans.lineage import stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the corpus and drop documents it cannot clearly classify.

    Null texts, empty texts and ties between languages are dropped. Duplicate rows are treated
    identically. A null ``lang`` only excludes a row from training.
    """
    configure(spark)
    return language_id.filter_by_language(docs, language_id.train_identifier(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id.

    Null text is treated as empty, a null id sorts lowest, and duplicate rows collapse to one.
    """
    configure(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate texts by SimHash and keep the row with the smallest id per cluster.

    Null and empty texts share a cluster, a null id sorts highest, and duplicate rows collapse to one.
    """
    configure(spark)
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source so that its share of the word count matches its weight.

    A null source is treated as a separate source, null and empty texts count as zero words, and
    duplicate rows are treated identically.
    """
    configure(spark)
    return queries.weighted_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into chunks of token ids and assign each a slot in a training sequence.

    A null or empty text becomes a single end token. Duplicate rows and chunks of equal length each
    get their own slot.
    """
    configure(spark)
    return packing.assign_slots(queries.token_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to shared storage."""
    path = queries.DOCUMENTS.path(sf_dir)
    docs = queries.DOCUMENTS.spread(configure(spark).read.parquet(path), path)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
