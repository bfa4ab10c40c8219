"""Tests for the co-training classifier, evaluated on documents with held-out labels."""

import random

import numpy as np
import pytest

from tablewarden.frames import create_local_dataframe
from tablewarden.llm.classifier import (
    CoTrainingConfig,
    LogisticModel,
    classify_quality,
    co_train,
    fit_logistic,
    filter_by_quality,
    score_views,
)
from tablewarden.llm.corpus import store
from tablewarden.llm.views import extract_features
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support.compare import to_multiset

LABELS_SCHEMA = "doc_id long, quality int"

# Transformations that turn clean text into low-quality examples.
TEXT_CORRUPTIONS = (
    lambda text: " ".join(f"{word}$$$" for word in text.split()),
    lambda text: " ".join(text.split()[:3] * 30),
    str.upper,
)


def make_mixed_quality_corpus(size):
    """Generate `(doc_id, text)` rows in which every fourth text is corrupted."""
    rng = random.Random(size)
    texts = (generate_text(rng, rng.randint(40, 120)) for _ in range(size))
    return [
        (n, text if n % 4 else TEXT_CORRUPTIONS[n % 3](text))
        for n, text in enumerate(texts)
    ]


def test_fit_logistic_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < 1 / (1 + np.exp(-(features @ [2.0, -1.0] + 0.5)))
    model = fit_logistic(
        lambda: [(features, labels)], 0.01, LogisticModel(np.zeros(2), 0.0)
    )
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.08)


def test_classifies_unlabelled_documents_with_capped_training_sample(spark):
    labels_df = create_local_dataframe(
        spark, [(n, int(n % 4 > 0)) for n in range(300)], LABELS_SCHEMA
    )
    config = CoTrainingConfig(rounds=2, per_round=100, max_labelled=150)
    scored_df = classify_quality(
        documents(spark, make_mixed_quality_corpus(900)), labels_df, training=config
    )
    held_out = scored_df.where("doc_id >= 300").collect()
    assert len(held_out) == 600
    assert np.mean([row.kept == (row.doc_id % 4 > 0) for row in held_out]) > 0.99
    assert np.mean([row.score for row in held_out]) == pytest.approx(0.75, abs=0.03)


def test_page_view_pseudo_labels_improve_content_view_on_unseen_vocabulary(spark):
    def generate_group_text(group_id):
        """Generate text with a distinct vocabulary per labelled/unlabelled and good/bad group."""
        return " ".join(
            f"{word[:3]}{'xwyz'[group_id]}" for word in generate_text(rng, 80).split()
        )

    rng = random.Random(4)
    sources = ("farm", "library")
    rows = [
        (n, generate_group_text(n % 2 + 2 * (n < 300)), "en", sources[n % 2])
        for n in range(900)
    ]
    features_df = store(extract_features(documents(spark, rows), ["source"]))
    labels_df = create_local_dataframe(
        spark, [(n, n % 2) for n in range(300)], LABELS_SCHEMA
    )

    def evaluate_content_view(rounds):
        model = co_train(
            features_df, labels_df, CoTrainingConfig(rounds, per_round=200)
        )
        held_out = score_views(features_df, model).where("row.doc_id >= 300").collect()
        return model.received, np.mean(
            [round(r.content_score) == r.row.doc_id % 2 for r in held_out]
        )

    baseline = evaluate_content_view(rounds=0)
    co_trained = evaluate_content_view(rounds=2)
    assert baseline[0] == {"content": 0, "page": 0}
    assert 0 < min(co_trained[0].values()) <= sum(co_trained[0].values()) <= 2 * 2 * 200
    assert baseline[1] < 0.8 < 0.99 < co_trained[1]


def test_filter_by_quality_handles_edge_case_rows(spark):
    rows = [*make_mixed_quality_corpus(200), *make_edge_case_rows()]
    docs_df = with_conflicting_columns(documents(spark, rows))
    edge_case_labels = [(0, 1), (None, 0), (9005, None), (9001, 1)]
    labels_df = create_local_dataframe(
        spark,
        [(n, int(n % 4 > 0)) for n in range(200)] + edge_case_labels,
        LABELS_SCHEMA,
    )

    filtered_df = filter_by_quality(
        docs_df, labels_df, training=CoTrainingConfig(rounds=1)
    )

    assert filtered_df.columns == docs_df.columns
    is_unambiguous = "(doc_id NOT IN (9004, 9006)) IS NOT FALSE"
    expected_df = docs_df.where("n_chars > 9 AND (doc_id % 4 > 0) IS NOT FALSE")
    assert to_multiset(filtered_df.where(is_unambiguous)) == to_multiset(
        expected_df.where(is_unambiguous)
    )


def test_keeps_all_non_blank_documents_without_labels(spark):
    docs_df = documents(spark, make_edge_case_rows())
    labels_df = create_local_dataframe(spark, [], LABELS_SCHEMA)
    scored_df = classify_quality(
        docs_df, labels_df, training=CoTrainingConfig(rounds=1)
    )
    expected_kept = [
        (doc_id, bool(tokenize(text))) for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert sorted(
        map(repr, to_multiset(scored_df.select("doc_id", "score", "kept")).elements())
    ) == sorted(
        repr((doc_id, 0.5 * has_words, has_words))
        for doc_id, has_words in expected_kept
    )


def test_empty_input_returns_no_rows(spark):
    labels_df = create_local_dataframe(spark, [(1, 1)], LABELS_SCHEMA)
    assert not classify_quality(
        documents(spark, []), labels_df, training=CoTrainingConfig(rounds=1)
    ).count()
