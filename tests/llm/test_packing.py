"""Tests for best-fit bin packing into sequences of multiple lengths."""

import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablewarden.frames import create_local_dataframe
from tablewarden.llm.jobs import training_token_count
from tablewarden.llm.packing import pack_best_fit, build_sequences, pack_documents
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support.compare import to_multiset

COSTS = {8: 12, 16: 18, 32: 40}


@given(st.lists(st.integers(1, 32)))
def test_best_fit_matches_linear_scan_of_open_bins(sizes):
    free_space, expected = [], []
    for i, size in enumerate(sizes):
        candidate_bins = [
            (space, bin_id) for bin_id, space in enumerate(free_space) if space >= size
        ]
        if not candidate_bins:
            capacities = [n for n in COSTS if n >= size]
            free_space.append(
                min(capacities, key=lambda n: COSTS[n] / min(n, sum(sizes[i:])))
            )
        expected.append(
            min(candidate_bins)[1] if candidate_bins else len(free_space) - 1
        )
        free_space[expected[-1]] -= size
    assert pack_best_fit(sizes, COSTS)[0] == expected


def test_opens_cheapest_capacity_and_shrinks_bins_to_fit(spark):
    sizes = create_local_dataframe(
        spark, list(enumerate([20, 13, 11, 7, 7, 7, 3])), "doc_id long, n int"
    )
    placements = pack_documents(sizes, col("n"), COSTS).drop("token_start", "n_tokens")
    assert sorted(placements.collect()) == [
        (0, 0, 0, 31, 32),
        (1, 1, 0, 16, 16),
        (2, 0, 20, 31, 32),
        (3, 2, 0, 14, 16),
        (4, 2, 7, 14, 16),
        (5, 3, 0, 7, 8),
        (6, 1, 13, 16, 16),
    ]


def test_sequences_contain_each_token_once_regardless_of_partitioning(spark):
    rng = random.Random(3)
    rows = [(n, [100 * n + i for i in range(rng.randint(1, 90))]) for n in range(400)]
    docs = create_local_dataframe(spark, rows, "doc_id long, tokens array<long>")

    placements = pack_documents(docs, F.size("tokens"), COSTS, pieces_per_shard=150)
    sequences = build_sequences(placements, docs, lit(-1)).collect()

    token_counts = Counter(token for sequence in sequences for token in sequence.tokens)
    assert token_counts.pop(-1) < 0.03 * token_counts.total()
    assert token_counts == Counter(token for _, tokens in rows for token in tokens)
    assert {len(sequence.tokens) for sequence in sequences} <= set(COSTS)
    assert all(
        row.tokens[start] % 100 % 32 == 0
        for row in sequences
        for start in row.piece_starts
    )
    assert to_multiset(placements) == to_multiset(
        pack_documents(docs.repartition(5), F.size("tokens"), COSTS, 150)
    )


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    expected = defaultdict(int)
    actual = defaultdict(int)
    for doc_id, text, *_ in make_edge_case_rows():
        if words := tokenize(text):
            expected[doc_id] += len(words) + 1
    for piece in pack_documents(docs, training_token_count()).collect():
        assert (
            piece.bin_offset + piece.n_tokens <= piece.bin_tokens <= piece.bin_capacity
        )
        actual[piece.doc_id] += piece.n_tokens
    assert actual == expected


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), training_token_count()).collect() == []
