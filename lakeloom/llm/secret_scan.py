"""Detect credentials in text using regex rules and entropy analysis.

Rules match known secret formats. In addition, a sliding window scans each long run of a character
class and reports spans whose Shannon entropy is too high for natural language. An allow-list
suppresses false positives from the entropy scan, but never rule matches. The scan runs in a single
pass without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from lakeloom.llm.documents import valid_utf8_text
from lakeloom.llm.tasks import Columns, apply_arrow_udf


class Span(NamedTuple):
    """A finding. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    entropy: float | None = None


@dataclass(frozen=True)
class Rule:
    """A secret pattern. A match counts if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An encoding's alphabet, window size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


RULES = (
    Rule(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}", min_length=24),
)

# Ordered by increasing alphabet size. Random windows average 3.6, 3.8 and 4.3 bits of entropy.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", r"0-9a-fA-F", window=32, min_entropy=3.0),
    CharacterClass("entropy_upper", r"A-Z0-9", window=20, min_entropy=3.4),
    CharacterClass("entropy_mixed", r"A-Za-z0-9+/_\-", window=24, min_entropy=3.9),
)

# Known high-entropy false positives. A pattern must match the entire string.
ALLOW_LIST = (
    r"[-_/+]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?:[-_/+]++|$))++",  # words, paths and numbers
    r"[a-z]*+(?:[A-Z][a-z]{2,}+)++",  # camelCase identifiers
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"sha(?:256|384|512)-.*",  # Subresource Integrity hashes
    r"(?i).*(?:example|placeholder|abcdefghij|0123456789).*",  # placeholders and alphabets
)

_RESULT_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, entropy: double>>"
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` found in the full text of each row, including duplicates.

    A rule's span covers its entire match; matches are leftmost and do not overlap within a kind.
    Spans are sorted by start offset, with ties broken by rule order and then character class order.
    Null or empty text has no spans, null ids are preserved, other columns are ignored, and empty
    input produces an empty result.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        spans_per_text = (
            [
                *find_rule_spans(text, rules),
                *find_entropy_spans(text, char_classes, allow_list),
            ]
            for text in texts.to_pylist()
        )
        return {
            "spans": [
                sorted(spans, key=lambda span: span.start) for spans in spans_per_text
            ]
        }

    return docs.select(
        "doc_id",
        apply_arrow_udf(scan_batch, _RESULT_SCHEMA, valid_utf8_text())["spans"].alias(
            "spans"
        ),
    )


def find_rule_spans(text: str, rules: Sequence[Rule]) -> Iterator[Span]:
    for rule in rules:
        for match in re.finditer(rule.pattern, text):
            if len(match[rule.group]) >= rule.min_length:
                yield Span(rule.kind, *match.span())


def find_entropy_spans(
    text: str, char_classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Iterator[Span]:
    """Yield high-entropy spans. If several classes flag the same run, only the first reports it."""
    if not char_classes:
        return

    def find_runs(
        alphabet: str, min_length: int, start: int, end: int
    ) -> Iterator[re.Match[str]]:
        matches = re.compile(f"[{alphabet}]{{{min_length},}}").finditer(
            text, start, end
        )
        return (
            run
            for run in matches
            if not any(re.fullmatch(pattern, run[0]) for pattern in allow_list)
        )

    combined_alphabet = "".join(char_class.alphabet for char_class in char_classes)
    min_window = min(char_class.window for char_class in char_classes)
    for candidate in find_runs(combined_alphabet, min_window, 0, len(text)):
        reported = set()
        for char_class in char_classes:
            for run in find_runs(
                char_class.alphabet, char_class.window, *candidate.span()
            ):
                if run.span() not in reported and (
                    spans := _find_high_entropy_windows(run, char_class)
                ):
                    reported.add(run.span())
                    yield from spans


def iter_window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window, in bits per character.

    For character counts c, the entropy is log2(window) - sum(c * log2(c)) / window. Advancing the
    window changes only two terms, so the sum is updated incrementally.
    """
    term_deltas = _compute_entropy_term_deltas(window)
    counts: Counter[str] = Counter()
    term_sum = 0.0
    for index, incoming_char in enumerate(text):
        term_sum += term_deltas[counts[incoming_char]]
        counts[incoming_char] += 1
        if index >= window - 1:
            yield math.log2(window) - term_sum / window
            outgoing_char = text[index - window + 1]
            counts[outgoing_char] -= 1
            term_sum -= term_deltas[counts[outgoing_char]]


def _find_high_entropy_windows(
    run: re.Match[str], char_class: CharacterClass
) -> list[Span]:
    """Return the windows that meet the entropy threshold, merging overlapping or adjacent ones."""
    spans: list[Span] = []
    for start, entropy in enumerate(
        iter_window_entropies(run[0], char_class.window), run.start()
    ):
        if entropy < char_class.min_entropy:
            continue
        end = start + char_class.window
        if spans and start <= spans[-1].end:
            spans[-1] = spans[-1]._replace(
                end=end, entropy=max(entropy, spans[-1].entropy)
            )
        else:
            spans.append(Span(char_class.kind, start, end, entropy))
    return spans


@cache
def _compute_entropy_term_deltas(window: int) -> list[float]:
    """Return the increase in c * log2(c) from c to c + 1 for each count c below ``window``."""
    terms = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    return [next_term - term for term, next_term in zip(terms, terms[1:])]
