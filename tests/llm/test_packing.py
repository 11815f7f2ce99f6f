"""Tests for best-fit sequence packing."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from steadydose.llm import packing
from steadydose.llm.packing import assemble_sequences, pack_documents, plan_best_fit
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, token_ids


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in bin_loads if load + length <= capacity]
        if candidate_loads:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


@given(st.lists(st.integers(1, 20), max_size=150))
def test_plan_matches_sequential_best_fit_decreasing(lengths):
    bin_loads, next_ranks = Counter(), Counter()
    for slots in plan_best_fit(Counter(lengths), 20):
        assert slots.first_rank == next_ranks[slots.length]
        next_ranks[slots.length] += slots.pieces
        for i in range(slots.pieces // slots.per_sequence):
            assert bin_loads[slots.first_sequence + i] == slots.first_offset
            bin_loads[slots.first_sequence + i] += slots.length * slots.per_sequence
    assert sorted(bin_loads.values()) == pack_sequentially(lengths, 20)
    assert sorted(bin_loads) == list(range(len(bin_loads)))


def test_plan_size_is_bounded_for_a_trillion_pieces():
    assert (
        len(plan_best_fit({n: 10**12 // n + n for n in range(1, 1025)}, 1024)) < 10_000
    )


@pytest.mark.parametrize("broadcast_keys", [0, 10_000])
def test_packs_all_tokens_into_contiguous_sequences(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(packing, "BROADCAST_KEYS", broadcast_keys)
    rows = [(n, generate_text(n, n % 60)) for n in range(150)] + [
        (200, generate_text(0, 9_000)),
        *EDGE_CASE_ROWS,
    ]
    rows += [(300, " a" * 63), (301, " a" * 64), (302, " a" * 127)]
    packed_df = pack_documents(documents(spark, rows), end_id=2, capacity=64)
    pieces = packed_df.orderBy("sequence_id", "offset").collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = token_ids(text, 2)
        for piece_index, end in enumerate(range(len(ids) % 64 or 64, len(ids) + 1, 64)):
            start = max(0, end - 64)
            expected[doc_id, piece_index, start, end - start, *ids[start:end]] += 1
    assert (
        Counter((*row[:4], *np.frombuffer(row.tokens, "<u2")) for row in pieces)
        == expected
    )

    sequences = defaultdict(bytes)
    for row in pieces:
        assert 2 * row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += row.tokens
    sequence_lengths = sorted(len(tokens) // 2 for tokens in sequences.values())
    assert sequence_lengths == pack_sequentially([row.length for row in pieces], 64)
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "tokens").collect())
        == sequences
    )


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, []), end_id=2).collect() == []
