"""Document text and tokenisation helpers shared by all corpus operators."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class WordBatch(NamedTuple):
    """The words of a batch of texts, dictionary-encoded so each distinct word is processed once."""

    distinct: pa.Array
    codes: np.ndarray  # All words in order, as indices into ``distinct``.
    lengths: np.ndarray  # The number of words in each text.

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each entry in ``codes``."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 replaced, so Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def split_words(texts: pa.Array) -> WordBatch:
    """Split non-null texts into words as defined by :data:`WORD_PATTERN`."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(parts.flatten(), "")
    words = parts.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(parts).filter(is_word).to_numpy()
    return WordBatch(
        words.dictionary,
        words.indices.to_numpy(),
        np.bincount(text_indices, minlength=len(texts)),
    )


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each text that is stable across machines."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_list(texts)), np.uint64, len(texts)
    )
