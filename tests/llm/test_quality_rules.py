"""Tests for text counts against a pure Python reference, and for per-group quality thresholds."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tablewarden.llm.quality_rules import (
    COUNT_COLUMNS,
    DEFAULT_METRICS,
    apply_quality_rules,
    compute_text_counts,
    fit_thresholds,
    with_text_counts,
)
from tablewarden.llm.words import split_words
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support.compare import assert_rows_equal

TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a b c d ", "B ", "é😀", "#|", "7 ", "\n", "\r\n", " ", "\u00a0"]
)


def plain_counts(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(8)
            }
        ),
        len(lines),
        sum(map(str.isupper, words)),
        sum(any(map(str.isalpha, word)) for word in words),
        sum(word == next_word for word, next_word in pairwise(words)),
    )


@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), min_size=1, max_size=4)
)
def test_counts_match_python_reference(texts):
    texts = [*texts, texts[0], texts[0] * 3]
    counts = compute_text_counts(pa.array(texts), split_words(pa.array(texts)))
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == list(
        map(plain_counts, texts)
    )


def test_thresholds_are_fitted_per_group(spark):
    rng = random.Random(2)

    def make_text_with_symbols():
        return " ".join(
            f"{word}{'*' * rng.randint(0, 1)}"
            for word in generate_text(rng, 80).split()
        )

    rows = [
        *((n, generate_text(rng, 80), "en", "news") for n in range(200)),
        *((n, make_text_with_symbols(), "en", "code") for n in range(200, 240)),
        (300, make_text_with_symbols(), "en", "news"),
        (301, make_text_with_symbols(), "en", "tiny"),
        (302, generate_text(rng, 80).upper(), "xx", "tiny"),
        (303, generate_text(rng, 80), "xx", "tiny"),
        (
            304,
            "".join(f"{word} " * 4 for word in generate_text(rng, 20).split()),
            "en",
            "news",
        ),
    ]
    docs = documents(spark, rows)

    rejected = apply_quality_rules(docs).where("NOT kept")

    assert_rows_equal(
        rejected.selectExpr("doc_id", "array_join(broken_rules, ',')"),
        [
            (300, "symbols"),
            (301, "symbols"),
            (302, "upper_case_words"),
            (304, "echoed_words"),
        ],
    )
    thresholds = fit_thresholds(with_text_counts(docs), DEFAULT_METRICS, 4, 30)
    assert_rows_equal(
        thresholds.select("lang", "source", "level").distinct(),
        [
            ("en", "news", "group"),
            ("en", "code", "group"),
            ("en", "tiny", "language"),
            ("xx", "tiny", "corpus"),
        ],
    )


def test_base_rule_boundary_values(spark):
    def make_text(n_unique, n_repeated):
        return " ".join(
            [f"u{n}" for n in range(n_unique)]
            + [f"r{n}" for n in range(n_repeated)] * 2
        )

    docs = documents(
        spark,
        enumerate(
            [make_text(19, 0), make_text(20, 0), make_text(70, 15), make_text(69, 15)]
        ),
    )
    assert_rows_equal(
        apply_quality_rules(docs).select("doc_id", "base_failed", "kept"),
        [(0, True, False), (1, False, True), (2, False, True), (3, True, False)],
    )


def test_edge_case_rows(spark):
    result = apply_quality_rules(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), min_group=1
    )
    assert_rows_equal(
        result.select("doc_id", *COUNT_COLUMNS, "kept"),
        [
            (n, *plain_counts(text), len(tokenize(text)) >= 20)
            for n, text, *_ in make_edge_case_rows()
        ],
    )


def test_empty_input_and_texts_without_words(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
    assert_rows_equal(
        apply_quality_rules(documents(spark, [(1, "")])).select("kept"), [(False,)]
    )
