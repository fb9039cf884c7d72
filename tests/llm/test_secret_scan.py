"""All credentials in this file are fake test data."""

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeloom.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    RULES,
    find_entropy_spans,
    find_rule_spans,
    scan_secrets,
    iter_window_entropies,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, sort_rows
from tests.support import collect_rows

HEX_TOKEN = "9f3c71be04ad5862c7e1f09b3d46a8521e7c90fb"
UPPERCASE_TOKEN = "Q7ZK2MWX9RT4BN6VH3LD"
MIXED_CASE_TOKEN = "tG7pQz2LxW9vKc4RbN8mYh3JdF6s"


def scan_by_rules(text):
    return [
        (span.kind, text[span.start : span.end])
        for span in find_rule_spans(text, RULES)
    ]


def scan_by_entropy(text, allow_list=ALLOW_LIST):
    spans = find_entropy_spans(text, CHARACTER_CLASSES, allow_list)
    return [(span.kind, text[span.start : span.end]) for span in spans]


@given(st.text("abcdeF01", max_size=60), st.integers(1, 12))
def test_incremental_entropy_matches_brute_force(text, window_size):
    windows = (
        text[start : start + window_size]
        for start in range(len(text) - window_size + 1)
    )
    distributions = (
        [n / window_size for n in Counter(window).values()] for window in windows
    )
    expected = [-sum(p * math.log2(p) for p in probs) for probs in distributions]
    assert list(iter_window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ('"Api_Key" : "abc.12" x', [("assign", 'Api_Key" : "abc.12')]),
        ("password=abcde", []),
        ("token=token : abcdefgh", []),
        ("to\u212aen=abcdefgh", []),
        ("AKIA" + "Z" * 15, []),
        ("xAKIA" + "Z" * 17, [("access", "AKIA" + "Z" * 17)]),
        (HEX_TOKEN[:23], []),
        (
            f"secret={HEX_TOKEN}",
            [("assign", f"secret={HEX_TOKEN}"), ("hex", HEX_TOKEN)],
        ),
    ],
)
def test_rules_drop_invalid_matches_without_rescanning(text, expected):
    assert scan_by_rules(text) == expected


def test_high_entropy_strings_use_narrowest_character_class():
    assert scan_by_entropy(
        f"a {HEX_TOKEN.upper()}, {UPPERCASE_TOKEN} ({MIXED_CASE_TOKEN})"
    ) == [
        ("entropy_hex", HEX_TOKEN.upper()),
        ("entropy_upper", UPPERCASE_TOKEN),
        ("entropy_mixed", MIXED_CASE_TOKEN),
    ]


def test_sliding_window_detects_secret_in_low_entropy_padding():
    [(kind, span_text)] = scan_by_entropy("x" * 500 + MIXED_CASE_TOKEN + "x" * 500)
    assert (
        kind == "entropy_mixed"
        and MIXED_CASE_TOKEN in span_text
        and len(span_text) < 2 * len(MIXED_CASE_TOKEN)
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "/docs/quick-brown-fox/jumps_over/lazy/2024",
        "quickBrownFoxJumpsOverTheLazyDog",
        f"sha256-{MIXED_CASE_TOKEN}",
        f"{UPPERCASE_TOKEN}EXAMPLE",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    ],
)
def test_allow_list_suppresses_false_positives(harmless):
    assert scan_by_entropy(harmless, allow_list=[]) and not scan_by_entropy(harmless)


def test_allow_list_does_not_suppress_rule_matches(spark):
    [row] = scan_secrets(
        documents(spark, [(1, HEX_TOKEN)]), allow_list=[".*"]
    ).collect()
    assert [tuple(span) for span in row.spans] == [("hex", 0, 40, None)]


def test_span_offsets_count_code_points_in_long_text(spark):
    [row] = scan_secrets(
        documents(spark, [(1, f"😀{LONG_TEXT} token={HEX_TOKEN}")])
    ).collect()
    start = len(LONG_TEXT) + 2
    assert [span[:3] for span in row.spans] == [
        ("assign", start, start + 46),
        ("hex", start + 6, start + 46),
        ("entropy_hex", start + 6, start + 46),
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_without_secrets_have_no_spans(spark, rows):
    assert collect_rows(scan_secrets(documents(spark, rows))) == sort_rows(
        (row[0], []) for row in rows
    )
