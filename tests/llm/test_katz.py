"""Tests for the distributed Katz backoff model against an in-memory reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tablewarden.llm.katz import (
    Sharding,
    context_rows,
    fit_and_score,
    gram_rows,
    load_model,
    save_model,
    score_texts,
)
from tablewarden.llm.katz.tables import UNITS_PER_COUNT, Discounts
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    tokenize,
)

START, END = "<start> ", "<end> "


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounted = {}
        for text in texts:
            for context, word in self.tokens(text):
                for offset in range(order):
                    self.followers[context[offset:]][word] += 1
        for length in range(order):
            follower_counts = [
                counts
                for context, counts in self.followers.items()
                if len(context) == length
            ]
            n = Counter(r for counts in follower_counts for r in counts.values())
            for r in range(1, 6):
                if n[r] and 6 * n[6] < n[1]:
                    cutoff_ratio = 6 * n[6] / n[1]
                    factor = ((r + 1) * n[r + 1] / (r * n[r]) - cutoff_ratio) / (
                        1 - cutoff_ratio
                    )
                    if 0 < factor < 1:
                        self.discounted[length, r] = (
                            round(factor * r * UNITS_PER_COUNT) / UNITS_PER_COUNT
                        )
        self.seen_after = cache(self.seen_after)

    def tokens(self, text):
        words = [START] * (self.order - 1) + tokenize(text, lower=True) + [END]
        positions = range(self.order - 1, len(words))
        return [(tuple(words[i - self.order + 1 : i]), words[i]) for i in positions]

    def seen_after(self, context):
        """Return the probabilities of the words observed after the context, and its backoff weight."""
        counts = self.followers[context]
        discounted_counts = {
            word: self.discounted.get((len(context), r), r)
            for word, r in counts.items()
        }
        total = counts.total() + (discounted_counts == dict(counts))
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        probs = {word: count / total for word, count in discounted_counts.items()}
        return probs, (1 - sum(probs.values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        probs, backoff = self.seen_after(context)
        return probs.get(word) or backoff * (
            self.probability(context[1:], word) if context else 1
        )

    def row(self, text):
        tokens = self.tokens(text)
        counts = self.followers[()]
        denominator = counts.total() + len(counts) + 1
        return (
            len(tokens),
            sum(word in counts for _, word in tokens),
            pytest.approx(
                sum(math.log10((counts[word] + 1) / denominator) for _, word in tokens)
            ),
            pytest.approx(
                sum(math.log10(self.probability(*token)) for token in tokens), rel=1e-8
            ),
        )


def make_zipf_corpus(size):
    """Generate a Zipf-distributed corpus in which one phrase makes up a third of all tokens."""
    rng = random.Random(size)
    words = ["So it goes on"] + [f"w{rank}" for rank in range(1, 1500)]
    weights = [1 / rank for rank in range(1, 1501)]
    return [
        (n, " ".join(rng.choices(words, weights, k=rng.randrange(50))))
        for n in range(size)
    ]


@pytest.mark.parametrize(("order", "waves"), [(2, 1), (3, 2), (4, 1)])
def test_scores_match_reference_with_hot_contexts_split_across_shards(
    spark, order, waves
):
    rows = make_zipf_corpus(300)
    docs = documents(spark, rows)
    sharding = Sharding(block_bytes=5000, waves=waves)

    model, scores = fit_and_score(docs, col("doc_id") % 5 > 0, order, sharding=sharding)

    reference = ReferenceKatzModel([text for n, text in rows if n % 5], order)
    assert sorted(scores.collect()) == [
        (n, n % 5 > 0, *reference.row(text)) for n, text in rows
    ]
    for level in model.levels:
        for hot_keys in (level.layout.hot_contexts, level.layout.hot_grams):
            assert (
                2
                < hot_keys.spreads.max()
                <= hot_keys.spreads.sum()
                <= 8 * level.layout.shards
            )
        assert level.discounts.lost[1] > 0


@pytest.fixture(scope="module")
def reloaded(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    docs = documents(spark, make_zipf_corpus(60))
    save_model(
        fit_and_score(docs, lit(True), sharding=Sharding(1500, waves=1))[0], model_dir
    )
    return load_model(spark, model_dir)


def test_saved_probabilities_sum_to_one_for_every_context(reloaded):
    unigrams = reloaded.unigrams
    distributions = {
        (): unigrams.kept(np.arange(unigrams.counts.n_words + 1))
        / UNITS_PER_COUNT
        / unigrams.total
    }
    for order in (2, 3):
        totals = {}
        for ids, total, backoff in context_rows(reloaded, order).collect():
            totals[tuple(ids)], distributions[tuple(ids)] = (
                total,
                backoff * distributions[tuple(ids[1:])],
            )
        for (*ids, word), _, discounted in gram_rows(reloaded, order).collect():
            distributions[tuple(ids)][word] = discounted / totals[tuple(ids)]
    assert len(distributions) > 1000
    assert [probs.sum() for probs in distributions.values()] == pytest.approx(
        [1] * len(distributions), 1e-12
    )


def test_saved_model_scores_unseen_texts(spark, reloaded):
    reference = ReferenceKatzModel([text for _, text in make_zipf_corpus(60)], 3)
    unseen_rows = make_zipf_corpus(50)
    scored = sorted(score_texts(documents(spark, unseen_rows), reloaded).collect())
    assert scored == [(n, False, *reference.row(text)) for n, text in unseen_rows]


def test_total_discounted_mass_equals_singleton_count():
    count_of_counts = {1: 2000, 2: 600, 3: 280, 4: 160, 5: 105, 6: 75}
    discounts = Discounts.good_turing(count_of_counts, 5).lost
    discounted_mass = (
        sum(discounts[count] * n for count, n in count_of_counts.items())
        / UNITS_PER_COUNT
    )
    assert discounted_mass == pytest.approx(count_of_counts[1], rel=1e-4)


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    _, scores = fit_and_score(docs, col("doc_id") != 9006, sharding=Sharding(waves=1))

    train_mask = [doc_id not in (None, 9006) for doc_id, *_ in rows]
    reference = ReferenceKatzModel(
        [row[1] for row, is_train in zip(rows, train_mask) if is_train], 3
    )
    expected = [
        (row[0], is_train, *reference.row(row[1]))
        for row, is_train in zip(rows, train_mask)
    ]
    expected.sort(key=lambda row: (row[0] or 0, row[2]))
    assert scores.orderBy("doc_id", "n_tokens").collect() == expected


@pytest.mark.parametrize("rows", [[], [(1, "never seen")]])
def test_empty_training_set(spark, rows):
    _, scores = fit_and_score(
        documents(spark, rows), lit(False), sharding=Sharding(waves=1)
    )
    assert scores.collect() == [(doc_id, False, 3, 0, 0.0, 0.0) for doc_id, _ in rows]
