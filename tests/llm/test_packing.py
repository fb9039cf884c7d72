import os
import struct
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeloom.llm import token_ids
from lakeloom.llm.packing import (
    assign_slots,
    build_sequences,
    pack_documents,
    plan_slots,
)
from lakeloom.llm.token_ids import Encoder, TokenizerConfig
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import LARGE_TABLE_CONF, collect_rows, settings, table

# Per-word tokenization could change IDs here: combining marks after spaces, rare whitespace, final sigma.
EDGE_CASE_TEXT = "e \u0301e\u0301 it 's IT'S ΟΔΟΣ Σ İ a\x1cb\x85c\u2003d\x0b\x0c!!<|endoftext|>x 1 23"


def tokenizer_path(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def best_fit_decreasing(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_sequence_lengths(slots):
    """Return sorted per-sequence token counts, asserting contiguous sequence IDs and offsets."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    return sorted(token_counts.values())


@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    slots = [
        (
            entry.first_sequence + sequence,
            entry.first_offset + position * entry.length,
            entry.length,
        )
        for entry in plan_slots(Counter(lengths), 20)
        for sequence, position in (
            divmod(rank, entry.per_sequence) for rank in range(entry.pieces)
        )
    ]
    assert sorted(length for *_, length in slots) == sorted(lengths)
    assert get_sequence_lengths(slots) == best_fit_decreasing(lengths, 20)


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length + length for length in range(1, 2049)}
    assert len(list(plan_slots(histogram, 2048))) < 20_000


@pytest.mark.parametrize("tuning", [{}, LARGE_TABLE_CONF])
def test_assigns_unique_slots_with_skewed_lengths(spark, tuning):
    lengths = [7] * 400 + [n % 50 + 1 for n in range(300)]
    chunks = table(
        spark, "length bigint, rank string, offset string", *((n, "x") for n in lengths)
    )
    with settings(spark, tuning):
        slots = collect_rows(
            assign_slots(chunks, 50), "sequence_id", "offset", "length", "rank"
        )
    assert get_sequence_lengths(row[:3] for row in slots) == best_fit_decreasing(
        lengths, 50
    )
    assert {row[3] for row in slots} == {"x"}


@pytest.mark.parametrize("length", [None, 0, 51])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 50"):
        assign_slots(table(spark, "length bigint", (length,)), 50)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packed_token_ids_match_tokenizer_on_edge_case_rows(spark, name, by_word):
    rows = [*EDGE_CASE_ROWS, (20, EDGE_CASE_TEXT), (21, "a " * 511)]
    path = tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for chunk_index, start in enumerate(range(0, len(ids), 512)):
            chunk = ids[start : start + 512]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )

    packed_rows = collect_rows(
        pack_documents(documents(spark, rows), TokenizerConfig(path, 7, by_word), 512)
    )
    assert [row[:5] for row in packed_rows] == sort_rows(expected)
    assert max(get_sequence_lengths((*row[5:], row[3]) for row in packed_rows)) == 512


def test_token_ids_are_correct_across_word_cache_evictions(monkeypatch):
    monkeypatch.setattr(token_ids, "_KNOWN_BYTES", 6000)
    path = tokenizer_path("word_bpe_49k.json")
    encode_by_word, encode_full_text = (
        Encoder(TokenizerConfig(path, by_word=flag)).encode for flag in (True, False)
    )
    for seed in range(12):
        texts = pa.array(
            [
                generate_text(seed % 5, 90 * seed),
                "",
                (EDGE_CASE_TEXT + "x" * 40) * (seed % 2),
            ]
        )
        assert encode_by_word(texts) == encode_full_text(texts)


def test_sequences_contain_each_chunk_at_its_offset(spark):
    docs = documents(spark, [(i, generate_text(i, i)) for i in range(30)])
    packed_df = pack_documents(
        docs, TokenizerConfig(tokenizer_path("word_bpe_49k.json")), 32
    )
    sequences = {row.sequence_id: row for row in build_sequences(packed_df).collect()}
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert (chunk.doc_id, chunk.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_empty_table_produces_no_chunks(spark):
    tokenizer_config = TokenizerConfig(tokenizer_path("word_bpe_49k.json"))
    assert collect_rows(pack_documents(documents(spark), tokenizer_config, 8)) == []
