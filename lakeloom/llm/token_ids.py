"""Turning texts into token ids inside tasks. Ids are little-endian unsigned 32-bit numbers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from lakeloom.llm.documents import split_words
from lakeloom.llm.tasks import pack_binary, lengths_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

# A worker remembers words and their ids up to this size, then forgets the half used longest ago.
_KNOWN_BYTES = 24 * 2**20
_WORDS_PER_CALL, _MOST_CHUNKS = 256, 200
_WORD_SEPARATOR = "\t"


@dataclass(frozen=True)
class TokenizerConfig:
    """A file of the ``tokenizers`` library, and the id that ends every document.

    Set ``by_word`` only if the tokenizer drops white space. Each distinct word is then encoded
    once, which gives the same ids several times faster.
    """

    path: str
    end_id: int = 0
    by_word: bool = False


class Encoder:
    """Broadcast, this sets itself up once per worker and is freed when the worker moves on."""

    def __init__(self, tokenization: TokenizerConfig):
        self._definition = Path(tokenization.path).read_bytes()
        self._by_word = tokenization.by_word

    @cached_property
    def encode(self) -> Callable[[pa.Array], pa.Array]:
        """The function from texts to the bytes of their ids."""
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self._by_word:
            return _CachingWordEncoder(tokenizer).encode
        return lambda texts: pa.array(
            [_encode_text(tokenizer, t).tobytes() for t in texts.to_pylist()]
        )


class _CachingWordEncoder:
    """Sends the tokenizer only the words that it has not met lately."""

    def __init__(self, tokenizer: Tokenizer):
        # No word holds white space, so as a token of its own it can part many words in one call.
        tokenizer.add_special_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])
        self._tokenizer = tokenizer
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        self._idle = np.empty(
            0, np.int32
        )  # For how many calls each known word has gone unused.

    def encode(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts.cast(pa.string()))
        ids = self._ids_of(words.distinct).take(words.codes)
        return pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(words.lengths), ids), b""
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        asked_at = pc.index_in(self._known["word"], words)
        is_used = asked_at.is_valid()
        known = asked_at.drop_null().to_numpy()
        new = np.delete(np.arange(len(words)), known)
        learnt = pa.table({"word": words.take(new), "ids": self._ask(words.take(new))})
        found = pa.concat_arrays(
            self._known["ids"].filter(is_used).chunks + learnt["ids"].chunks
        )
        self._remember(learnt, is_used.to_numpy())
        return found.take(np.argsort(np.concatenate([known, new])))

    def _remember(self, learnt: pa.Table, is_used: np.ndarray) -> None:
        self._known = pa.concat_tables([self._known, learnt])
        self._idle = np.pad(np.where(is_used, 0, self._idle + 1), (0, len(learnt)))
        if self._known.nbytes > _KNOWN_BYTES:
            is_recent = self._idle < np.median(self._idle)
            self._known, self._idle = (
                self._known.filter(is_recent),
                self._idle[is_recent],
            )
        if self._known["word"].num_chunks > _MOST_CHUNKS:
            self._known = self._known.combine_chunks()

    def _ask(self, words: pa.Array) -> pa.Array:
        listed = words.to_numpy(zero_copy_only=False)
        calls = np.array_split(listed, len(listed) // _WORDS_PER_CALL + 1)
        ids = np.concatenate(
            [
                _encode_text(self._tokenizer, _WORD_SEPARATOR.join([*c, ""]))
                for c in calls
            ]
        )
        is_gap = ids == self._tokenizer.token_to_id(_WORD_SEPARATOR)
        lengths = np.diff(np.flatnonzero(is_gap), prepend=-1) - 1
        return pack_binary(ids[~is_gap], lengths_to_offsets(lengths))


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_ID_DTYPE,
    )
