"""Tests for the shingle-based Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tablewarden.frames import create_local_dataframe
from tablewarden.llm.jaccard import (
    JoinConfig,
    choose_size_boundary,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support.compare import assert_rows_equal, to_multiset


def brute_force_components(rows, width=5, threshold=0.75):
    """Return the ID, shingle count, connected component and link count of each row with a non-null ID."""
    ids, shingle_sets = [], []
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            words = tokenize(text, lower=True)
            starts = range(max(len(words) - width, 0) + bool(words))
            ids.append(doc_id)
            shingle_sets.append(
                {tuple(words[start : start + width]) for start in starts}
            )
    min_similarity = Fraction(str(threshold))
    links = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and len(a & b) >= min_similarity * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    roots = ids
    while roots != (
        new_roots := [
            min(roots[j] for j in [i, *neighbors]) for i, neighbors in enumerate(links)
        ]
    ):
        roots = new_roots
    return list(zip(ids, map(len, shingle_sets), roots, map(len, links), strict=True))


def make_near_duplicates(seed):
    """Generate texts of 1 to 90 words, each with edited variants above and below 0.75 similarity."""
    rng, texts = random.Random(seed), []
    footer = generate_text(rng, 14).split()
    for length in [1, 3, 5, 6, 7, 8, 8, 9, 10, 12, 16, 20, 30, 45, 60, 90]:
        variants = [generate_text(rng, length).split() + footer * (length > 25)]
        for _ in range(11):
            words = list(rng.choice(variants))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randint(0, 1)] = generate_text(
                rng, rng.randint(0, 2)
            ).split()
            variants.append(words)
        texts += [rng.choice([" ", "\n\t"]).join(words) for words in variants]
    texts += [texts[-1].capitalize(), " ".join(footer), "la " * 50, "la " * 5]
    return list(zip(rng.sample(range(-50, 5000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("width", "threshold", "plan"),
    [
        (5, 0.75, JoinConfig()),
        (5, 0.75, JoinConfig(boundary=1000, tile_shingles=2000, block_bytes=3000)),
        (2, 0.5, JoinConfig(subset_size=3, boundary=12, tile_shingles=1000)),
    ],
)
def test_components_match_brute_force(spark, width, threshold, plan):
    rows = make_near_duplicates(width + plan.tile_shingles)
    joined = jaccard_join(documents(spark, rows), width, threshold, plan=plan)
    assert_rows_equal(
        joined, [row[:3] for row in brute_force_components(rows, width, threshold)]
    )


@pytest.mark.parametrize("boundary", [0, 9, 1000])
def test_finds_all_links_regardless_of_size_boundary(spark, boundary):
    rows = make_near_duplicates(boundary)
    plan = JoinConfig(boundary=boundary, tile_shingles=1)
    assert_rows_equal(
        jaccard_join(documents(spark, rows), count_links=True, plan=plan),
        brute_force_components(rows),
    )


def test_large_duplicate_groups_with_auto_broadcast_disabled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(5)
    base = generate_text(rng, 80).split()
    texts = [generate_text(rng, 50)] * 100
    for _ in range(200):
        edits = rng.sample(range(80), rng.randint(1, 3))
        texts.append(" ".join(word + "x" * (i in edits) for i, word in enumerate(base)))
    rows = list(enumerate(texts))
    joined = jaccard_join(documents(spark, rows), plan=JoinConfig(tile_shingles=20_000))
    assert_rows_equal(joined, [row[:3] for row in brute_force_components(rows)])


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = ["a b c d e f g", "A B C D E F G H", "a b c d e f", "é", "É"]
    joined = jaccard_join(documents(spark, enumerate(texts)))
    assert_rows_equal(joined, [(0, 3, 0), (1, 4, 0), (2, 2, 2), (3, 1, 3), (4, 1, 4)])


@pytest.mark.parametrize(("rivals_per_list", "boundary"), [(1, 0), (2, 9), (1000, 41)])
def test_size_boundary_increases_with_posting_list_length(
    spark, rivals_per_list, boundary
):
    set_stats = [
        (n, n // 4 + 1, rivals_per_list * (n // 4 + 1.0)) for n in (8, 40, 400)
    ]
    set_stats = create_local_dataframe(
        spark, set_stats, "size long, prefix long, rivals double"
    )
    assert choose_size_boundary(set_stats, JoinConfig()) == boundary


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (9007, make_edge_case_rows()[4][1] + " and more", "en", "web"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_rows_equal(
        jaccard_join(docs, count_links=True), brute_force_components(rows)
    )

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated) == Counter(
        set(to_multiset(docs.where("NOT (doc_id <=> 9007)")))
    )


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
