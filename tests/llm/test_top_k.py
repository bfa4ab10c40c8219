"""Tests for histogram-based top-k selection against a full sort of all scores."""

import random

import pytest

from tablewarden.frames import create_local_dataframe
from tablewarden.llm.top_k import TilingConfig, quantize, top_k_search
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_rows_equal

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(("largest", "bins"), [(2, 4), (60, 64), (2**29, 4096)])
def test_results_match_full_sort_with_ties_and_duplicate_vectors(spark, largest, bins):
    rng = random.Random(largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(6)] for _ in range(200)]
    rows = list(
        zip(rng.sample(range(-99, 999), 301), [*vectors, *vectors[:1] * 100, [0] * 6])
    )
    queries, candidates = (
        create_local_dataframe(spark, data, VECTORS_SCHEMA)
        for data in (rows[::10], rows)
    )
    result = top_k_search(
        queries, candidates, 7, TilingConfig(queries=12, candidates=80, bins=bins)
    )
    assert_rows_equal(result, list(brute_force_top_k(rows[::10], rows, 7)))


def test_edge_case_rows(spark):
    valid_rows = [(1, [0.5, -0.01]), (2, [1.0]), (2, [1.0]), (3, []), (4, [0.1] * 5000)]
    invalid_embeddings = [
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [3e38],
        [1e9],
    ]
    rows = [*valid_rows, (None, [1.0]), *enumerate(invalid_embeddings, start=10)]
    embeddings = create_local_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    )
    vectors = with_conflicting_columns(
        embeddings.withColumn("vector", quantize("embedding", 64))
    )

    expected = [(1, [32, -1]), (2, [64]), (2, [64]), (3, []), (4, [6] * 5000)]
    result = top_k_search(
        vectors, vectors, tiling=TilingConfig(queries=1, candidates=1)
    )
    assert_rows_equal(
        result, list(brute_force_top_k(dict(expected).items(), expected, 20))
    )


def test_returns_no_rows_for_empty_input_or_self_match_only(spark):
    single_row_df = create_local_dataframe(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = create_local_dataframe(spark, [], VECTORS_SCHEMA)
    for queries, candidates in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert top_k_search(queries, candidates).collect() == []
