import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeloom.llm.components import connected_components
from lakeloom.llm.simhash import (
    BlockingConfig,
    drop_near_duplicates,
    find_near_duplicates,
    compute_simhash,
    build_similarity_edges,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import collect_rows, table


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return sorted((node, min(component)) for node, component in components.items())


def generate_fingerprints():
    """Generate random walks of 1-5 bit flips per step, plus a cluster varying in only 8 bits."""
    rng, fingerprints = random.Random(0), set()
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(to_signed_int64(fingerprint))
    return sorted(
        fingerprints | {to_signed_int64(rng.getrandbits(8) << 56) for _ in range(70)}
    )


@given(st.text("abAÉé \t\n\x0b\x1c\u00a0", max_size=40))
def test_simhash_matches_reference_implementation(text):
    assert compute_simhash(text.encode(), 3) == reference_simhash(text)


def test_long_text_preserves_shingles_across_chunk_boundaries():
    # Two shingles alternate and their bit votes tie, so any miscount would change the fingerprint.
    assert compute_simhash(b"abc de " * 400_000, 3) == reference_simhash(
        "abc de abc de"
    )


@pytest.mark.parametrize(
    "distance, grid",
    [
        (3, BlockingConfig()),
        (3, BlockingConfig(8, 1, points_per_tile=8)),
        (1, BlockingConfig(4)),
        (4, BlockingConfig(16, 2)),
        (0, BlockingConfig()),
    ],
)
def test_similarity_edges_yield_same_components_as_all_pairs(spark, distance, grid):
    fingerprints = generate_fingerprints()
    pairs = combinations(fingerprints, 2)
    pairs = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    df = table(spark, "fingerprint bigint", *zip(fingerprints))
    assert find_connected_components(
        collect_rows(build_similarity_edges(df, distance, grid))
    ) == find_connected_components(pairs)


def test_embedding_hamming_distance_equals_manhattan_distance_of_bit_counts(spark):
    df = table(spark, "fingerprint bigint", *zip(generate_fingerprints()[::9]))
    embedded_rows = collect_rows(
        df.select("*", BlockingConfig(8).embed(F.col("fingerprint")).alias("embedding"))
    )
    for (a, embedding_a), (b, embedding_b) in combinations(embedded_rows, 2):
        segments = zip(a.to_bytes(8, signed=True), b.to_bytes(8, signed=True))
        manhattan = sum(abs(x.bit_count() - y.bit_count()) for x, y in segments)
        assert (
            ((embedding_a ^ embedding_b) % 2**64).bit_count()
            == manhattan
            <= ((a ^ b) % 2**64).bit_count()
        )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(1).sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (700, 701),
    ] * 2
    components_df = connected_components(
        table(spark, "node bigint, other bigint", *edges, (800, 800))
    )
    assert collect_rows(components_df) == find_connected_components(edges)


def test_assigns_components_to_edge_case_rows(spark):
    components_df = find_near_duplicates(documents(spark, EDGE_CASE_ROWS))
    assert collect_rows(components_df, "doc_id", "component_id", "kept") == [
        *[
            (None, None, True),
            (None, 4, False),
            (-12, -12, True),
            (1, 1, True),
            (2, 1, False),
        ],
        *[(3, 3, False), (3, 3, True), (4, 4, True), (5, 4, False), (6, 4, False)],
        *[(7, 7, True), (8, 7, False), (9, 9, True), (9, 9, True)],
    ]
    assert collect_rows(components_df.where("fingerprint = 0"), "doc_id") == [
        (None,),
        (4,),
        (5,),
        (6,),
    ]


def test_deduplication_keeps_one_unchanged_row_per_component(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    rows = collect_rows(deduplicated_df)
    assert deduplicated_df.columns == docs.columns and set(rows) <= set(
        collect_rows(docs)
    )
    assert [row[0] for row in rows] == [None, -12, 1, 3, 4, 7, 9, 9]


def test_empty_table_produces_no_rows(spark):
    assert collect_rows(find_near_duplicates(documents(spark))) == []
