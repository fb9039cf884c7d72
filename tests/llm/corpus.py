"""Small synthetic corpora for tests, including a corpus of edge-case rows."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import Row, table

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "pe", "ta", "ri"),
    "bb": ("sch", "ür", "ach", "ung", "öl", "eit", "zw"),
    "cc": ("жи", "до", "ня", "ку", "ле", "ст", "ов"),
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "tag",
        "key",
        "quota",
        "copy",
        "identity",
        "Prediction",
        "length",
        "prefix",
        "size",
    ),
    *(
        "score",
        "spans",
        "kept",
        "digest",
        "fingerprint",
        "n",
        "count",
        "toxic",
        "a.b c",
    ),
)


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


LONG_TEXT = generate_text(0, 150_000)

EDGE_CASE_ROWS: list[Row] = [
    (1, generate_text(1, 60), "aa", "web"),
    (2, generate_text(1, 60), "aa", "books"),
    (3, generate_text(3, 40, "bb"), "bb", "web"),
    (3, generate_text(3, 40, "bb"), "bb", "web"),
    (4, None, "aa", "web"),
    (5, "", None, None),
    (6, " \t\n ", "bb", None),
    (7, LONG_TEXT, "aa", "books"),
    (8, LONG_TEXT + " kalo", None, "books"),
    (9, generate_text(9, 30, "cc"), "cc", None),
    (9, generate_text(10, 30, "cc"), "cc", "Web"),
    (None, generate_text(11, 25), "aa", "web"),
    (None, None, None, None),
    (-12, "Ka\x00lo 😀 É\u00a0é <|endoftext|> 12,5", "aa", ""),
]


def documents(spark: SparkSession, rows: Iterable[Row] = ()) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with operator columns."""
    docs = table(spark, SCHEMA, *rows).repartition(3)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def sort_rows(rows: Iterable[Row]) -> list[Row]:
    """Sort rows in the same order as ``collect_rows``, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
