"""Validate corpus queries on the sample tables against SQL, Python references or held-out labels."""

import hashlib
import re
import zlib
from collections import Counter

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F

from lakeloom.llm import queries, sql
from tests.support import SAMPLES, assert_matches_sql, collect_rows, sample_folder


@pytest.fixture(params=SAMPLES)
def data_dir(request):
    return sample_folder(request.param)


def read_column_by_id(data_dir, table_name, column):
    data = pyarrow.parquet.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return dict(zip(data["doc_id"], data[column]))


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_nearest_vectors_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, data_dir), sql.NEAREST_VECTORS, data_dir
    )


def test_exact_duplicate_groups_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_copy_groups(spark, data_dir), sql.EXACT_COPY_GROUPS, data_dir
    )


def test_unigram_baseline_matches_sql_and_model_outperforms_it(spark, data_dir):
    lang_by_id = read_column_by_id(data_dir, "documents", "lang")
    fold_values = ", ".join(
        f"({doc_id}, {assign_fold(doc_id, 10) == 0})" for doc_id in lang_by_id
    )
    statement = f"WITH folds(doc_id, held_out) AS (VALUES {fold_values}) FROM ({sql.WORD_LIKELIHOODS})"
    result = queries.text_likelihoods(spark, data_dir)
    assert_matches_sql(result.drop("score"), statement, data_dir)
    assert (
        result.where("held_out").selectExpr("sum(score) > sum(base_score)").first()[0]
    )


def test_secret_findings_match_regex_reference(spark, data_dir):
    keywords = "password|passwd|secret|token|api_?key"
    rules = {
        "assign": (rf"""(?ai)(?:{keywords})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
        "access": (r"(AKIA[A-Z0-9]+)", 20),
        "hex": (r"([0-9a-f]+)", 24),
    }
    texts = read_column_by_id(data_dir, "documents", "text")
    for doc_id, *counts, digest, spans in collect_rows(
        queries.secret_findings(spark, data_dir)
    ):
        text = texts.pop(doc_id) or ""
        matches = [
            (kind, *match.span())
            for kind, (pattern, min_length) in rules.items()
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        rule_spans = [
            ":".join(map(str, match)) for match in sorted(matches, key=lambda m: m[1])
        ]
        assert counts == [sum(match[0] == kind for match in matches) for kind in rules]
        assert digest == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        assert set(rule_spans) <= set(spans.split(",")) and bool(rule_spans) == bool(
            spans
        )
    assert not texts


def test_language_id_accuracy_on_held_out_documents(spark, data_dir):
    labels = read_column_by_id(data_dir, "documents", "lang")
    predictions = queries.predicted_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        i: assign_fold(i, 4) == 2 for i in labels
    }
    eval_rows = [
        r
        for r in predictions
        if r.held_out and labels[r.doc_id] and r.lang_pred != "und"
    ]
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in eval_rows)
        >= 0.98 * len(eval_rows)
        > 0
    )


def test_toxicity_f1_on_held_out_documents(spark, data_dir):
    labels = read_column_by_id(data_dir, "labels", "toxic")
    predictions = queries.toxicity_scores(spark, data_dir).collect()
    assert all(row.predicted == (row.score >= 0.3) for row in predictions)
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in predictions if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.7
    )


def test_identical_texts_are_grouped_as_near_duplicates(spark, data_dir):
    texts = read_column_by_id(data_dir, "documents", "text")
    rows = queries.near_copy_groups(spark, data_dir).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows)
    assert len({(texts[row.doc_id], row.component_id) for row in rows}) == len(
        set(texts.values())
    )
    assert {row.doc_id for row in rows if row.kept} == {
        row.component_id for row in rows
    }


def test_packed_sequence_count_is_near_optimal(spark, data_dir):
    lengths = (
        queries.packed_pieces(spark, data_dir)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert max(length for _, length in lengths) <= 2048
    assert len(lengths) <= sum(length for _, length in lengths) / 2048 * 1.01 + 1


def test_source_mix_is_within_tolerance_of_targets(spark, data_dir):
    by_source = queries.source_mix(spark, data_dir).groupBy(
        "source", "source_size", "target"
    )
    sources = by_source.agg(
        F.sum("taken").alias("taken"), F.max("size").alias("largest")
    ).collect()
    assert all(abs(row.taken - row.target) <= row.largest / 2 for row in sources)
    assert sum(row.target - row.source_size for row in sources) == pytest.approx(
        0, abs=1e-3
    )
