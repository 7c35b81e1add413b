"""Tests for sequence packing, comparing plans with known optima and pieces with the reference tokenizer."""

from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest

from forecourt.llm.packing import assemble_sequences, split_documents, pack
from forecourt.llm.packing_plan import solve_unbounded_knapsack, plan_packing
from forecourt.llm.queries import training_vocabulary
from forecourt.llm.tokens import ID_TYPE
from tests.llm.plain import build_reference_tokenizer, sequence_lengths
from tests.llm.support import documents, sort_rows, make_edge_case_rows, random_words


def test_knapsack_matches_brute_force():
    prices = np.array([0, 0, 1.9, 0, 4.1, 5.3, 0, 7.0, 0, 0, 0, 0])
    values, patterns = solve_unbounded_knapsack(prices)
    for capacity, pattern in enumerate(patterns):
        feasible = [
            candidate
            for candidate in combinations_with_replacement([0, 2, 4, 5, 7], 5)
            if sum(candidate) <= capacity
        ]
        assert sum(pattern) <= capacity
        best_value = max(prices[list(candidate)].sum() for candidate in feasible)
        assert [values[capacity], prices[list(pattern)].sum()] == pytest.approx(
            [best_value, best_value]
        )


@pytest.mark.parametrize(
    "histogram, fewest",
    [
        ({51: 6000, 27: 6000, 26: 6000, 23: 12000}, 9000),
        ({60: 10**11, 25: 10**11}, 10**11),
        ({34: 7}, 4),
        ({100: 3, 1: 1}, 4),
        ({}, 0),
    ],
    ids=[
        "best fit alone needs 11000",
        "prices far from lengths",
        "one length",
        "full pieces",
        "nothing",
    ],
)
def test_plan_matches_known_optimum_with_tight_lower_bound(histogram, fewest):
    plan = plan_packing(histogram, 100)
    assert plan.sequences == fewest
    assert 0.98 * fewest <= plan.lower_bound <= fewest


@pytest.mark.parametrize(
    "low, high, count", [(1, 129, 40), (1, 129, 20_000), (33, 64, 20_000), (1, 9, 999)]
)
def test_plan_covers_histogram_exactly_and_is_near_optimal(low, high, count):
    histogram = Counter(
        np.random.default_rng(count).integers(low, high, count).tolist()
    )
    plan = plan_packing(histogram, 128)
    assert (
        Counter(
            length
            for pattern, repeats in plan.uses.items()
            for length in pattern * repeats
        )
        == histogram
    )
    assert max(map(sum, plan.uses)) <= 128
    assert plan.lower_bound <= plan.sequences <= 1.01 * plan.lower_bound + 1


def test_pack_includes_each_token_once_and_fills_sequences(spark):
    vocabulary, capacity = training_vocabulary(), 64
    rows = [(n, " ".join(random_words(n, n))) for n in range(80)] + [
        (100 + n, "a common length") for n in range(40)
    ]
    rows += [
        *make_edge_case_rows(),
        (5, "same id"),
        (5, "same id"),
        (None, "no id"),
        (200, " a" * 63),
        (201, " a" * 64),
    ]
    packed_df = pack(
        split_documents(documents(spark, rows), vocabulary, capacity), capacity
    )

    expected = []
    tokenize = build_reference_tokenizer(vocabulary)
    for doc_id, text in rows:
        ids = np.array(tokenize(text), ID_TYPE)
        for piece_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    max(end - capacity, 0),
                    ids[max(end - capacity, 0) : end].tobytes(),
                )
            )
    pieces = packed_df.collect()
    assert sort_rows(
        (row.doc_id, row.piece, row.start, bytes(row.ids)) for row in pieces
    ) == sort_rows(expected)
    lengths = sequence_lengths(pieces, capacity)
    assert len(lengths) <= sum(lengths.values()) / capacity + 2

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in pieces:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack(split_documents(documents(spark, []), training_vocabulary(), 8), 8).count()
        == 0
    )
