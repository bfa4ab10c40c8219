"""Tests for fitting sampling rates to target shares by raking, and sampling documents at those rates."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewarden.frames import create_local_dataframe
from tablewarden.llm.jobs import fit_mixture
from tablewarden.llm.mixing import (
    MixtureTarget,
    with_sample_counts,
    classify_topic,
    fit_sampling_rates,
    sample_mixture,
)
from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns
from tests.support.compare import to_multiset


def test_rates_match_iterative_proportional_fitting(spark):
    rng = random.Random(1)
    table = np.array([rng.randint(50, 900) for _ in range(12)], float).reshape(3, 2, 2)
    cells = list(itertools.product(["a", "b", None], ["en", "de"], ["art", "law"]))
    rows = [
        (*cell, int(tokens)) for cell, tokens in zip(cells, table.flat, strict=True)
    ]
    targets = {
        "source": MixtureTarget(exponent=0),
        "lang": MixtureTarget({"en": 3, "de": 1, "absent": 5}),
        "topic": MixtureTarget(exponent=0.5),
    }
    docs = create_local_dataframe(
        spark, rows, "source string, lang string, topic string, n long"
    )

    rates_df = fit_sampling_rates(
        docs, col("n"), targets, budget=0.2, max_rate=9, tolerance=1e-5
    )
    rates = {tuple(row.cell): row.rate for row in rates_df.collect()}

    fitted = table.copy()
    shares = [np.ones(3), np.array([3, 1]), table.sum(axis=(0, 1)) ** 0.5]
    for axis in [0, 1, 2] * 50:
        axis_view = np.moveaxis(fitted, axis, -1)
        axis_view *= (
            0.2
            * table.sum()
            * shares[axis]
            / shares[axis].sum()
            / axis_view.sum(axis=(0, 1))
        )
    assert [rates[cell] for cell in cells] == pytest.approx(
        (fitted / table).ravel(), rel=1e-3
    )


@pytest.mark.parametrize(
    ("max_rate", "expected"), [(1, (10_000, 4000)), (4, (10_000, 10_000))]
)
def test_scarce_source_is_upsampled_up_to_max_rate(spark, max_rate, expected):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "id % 10 = 0 AS scarce", "5 AS n"
    )
    rates = fit_sampling_rates(
        docs, col("n"), {"scarce": MixtureTarget(exponent=0)}, 0.5, max_rate
    )

    sampled = with_sample_counts(docs, rates)

    counts = dict(sampled.groupBy("scarce").agg(F.sum("copies")).collect())
    assert (counts[False], counts[True]) == pytest.approx(expected, rel=0.03)
    assert (
        dict(sample_mixture(docs, rates).groupBy("scarce").count().collect()) == counts
    )
    assert (
        to_multiset(sampled)
        == to_multiset(with_sample_counts(docs.repartition(3), rates))
        != to_multiset(with_sample_counts(docs, rates, seed=1))
    )


def test_classifies_topic_by_most_keyword_matches(spark):
    expected = {
        "Copyright and LICENSE of the server": "legal",
        "a token for the phone": "contact",
        "nothing of the kind": "general",
        None: "general",
    }
    topics = documents(spark, enumerate(expected)).select("text", classify_topic())
    assert dict(topics.collect()) == expected


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    rates = fit_sampling_rates(
        docs,
        col("n_chars"),
        {"lang": MixtureTarget(), "source": MixtureTarget()},
        budget=1,
    )

    sampled = with_sample_counts(docs, rates)

    assert to_multiset(sampled.drop("rate", "copies")) == to_multiset(docs)
    assert [row.rate for row in sampled.collect()] == pytest.approx(
        [1] * len(make_edge_case_rows())
    )
    assert to_multiset(
        with_sample_counts(*fit_mixture(docs)).select("doc_id")
    ) == Counter(row[:1] for row in make_edge_case_rows())


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_empty_input_and_texts_without_tokens(spark, rows):
    assert with_sample_counts(*fit_mixture(documents(spark, rows))).count() == len(rows)
