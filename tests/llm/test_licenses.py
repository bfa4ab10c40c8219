"""Tests for winnowing, banded alignment and the license scan built on them."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewarden.llm.license_texts import COMMON_LICENSES, LicenseTemplate
from tablewarden.llm.licenses import align_banded, scan_licenses, winnow
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=12)
(MIT,) = (entry.text for entry in COMMON_LICENSES if entry[:2] == ("MIT", "grant"))


def scan(spark, texts, **options):
    result = scan_licenses(documents(spark, enumerate(texts)), **options)
    return [row.matches for row in sorted(result.collect())]


@given(SEQUENCES, st.integers(1, 4))
def test_winnowing_selects_rightmost_minimum_of_each_window(values, window):
    spans = (range(start, start + window) for start in range(len(values) - window + 1))
    expected = {min(span, key=lambda i: (values[i], -i)) for span in spans}
    assert set(winnow(np.array(values), np.zeros(len(values)), window)) == expected


@given(SEQUENCES, SEQUENCES, st.integers(-12, 12), st.integers(0, 24))
def test_banded_alignment_score_matches_full_matrix_within_band(
    template, text, low, width
):
    scores = np.zeros((len(template) + 1, len(text) + 1))
    for i, template_word in enumerate(template):
        for j, word in enumerate(text):
            if low <= j - i <= low + width:
                diagonal = scores[i, j] + (2 if word == template_word else -1)
                scores[i + 1, j + 1] = max(
                    0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
                )
    assert align_banded(template, text, low, low + width).score == scores.max()


def test_each_template_matches_itself_with_correct_span(spark):
    rng = random.Random(1)
    prefix = "😀 " + generate_text(rng, 30) + " "
    texts = [
        f"{prefix}{entry.text.strip()} {generate_text(rng, 30)}"
        for entry in COMMON_LICENSES
    ]
    for entry, matches in zip(COMMON_LICENSES, scan(spark, texts), strict=True):
        assert matches == [
            (*entry[:2], 1.0, len(prefix), len(prefix + entry.text.strip()))
        ]


def test_coverage_of_edited_license_in_comment_excludes_only_changed_words(spark):
    words = MIT.upper().split()
    words[20:22], words[50:50] = [], ["with", "some", "added", "words"]
    words[70] = "altered"
    text = "/* " + " ".join(
        word + "\n *" * (i % 9 == 8) for i, word in enumerate(words)
    )
    [[match]] = scan(spark, [text])
    assert (match.license, match.start) == ("MIT", 3)
    assert match.coverage == pytest.approx(1 - 3 / len(MIT.split()))


def test_fingerprint_filter_keeps_all_texts_with_sufficient_coverage(spark):
    rng, words = random.Random(2), MIT.split()
    texts = []
    for _ in range(200):
        edits = {
            i: rng.choice(["", "other", "two others"])
            for i in rng.sample(range(3, 83), 8)
        }
        texts.append(" ".join(edits.get(i, word) for i, word in enumerate(words)))
    assert all(
        matches and matches[0].license == "MIT" for matches in scan(spark, texts)
    )


def test_ignores_partial_texts_and_other_versions_and_reports_each_repeat(spark):
    texts = [
        MIT[: len(MIT) // 2],
        "Licensed under the Apache License, Version 1.1.",
        "All rights reserved. " * 300,
        f"{MIT} Licensed under CC BY-SA 4.0. {MIT}",
    ]
    assert [[match.license for match in matches] for matches in scan(spark, texts)] == [
        [],
        [],
        ["LicenseRef-All-Rights-Reserved"] * 300,
        ["MIT", "CC-BY-SA-4.0", "MIT"],
    ]


def test_prefers_first_duplicate_template_and_rejects_short_templates(spark):
    duplicate_templates = [
        LicenseTemplate(name, "notice", "do as you like") for name in ("B", "A")
    ]
    assert scan(spark, ["Do as you like!"], templates=duplicate_templates) == [
        [("B", "notice", 1.0, 0, 15)]
    ]
    with pytest.raises(ValueError, match="under 3 words"):
        scan(spark, [], templates=[LicenseTemplate("A", "notice", "too short")])


def test_edge_case_rows(spark):
    rows = [
        (n, text and f"{text} All rights reserved.", *rest)
        for n, text, *rest in make_edge_case_rows()
    ]
    result = scan_licenses(with_conflicting_columns(documents(spark, rows))).collect()
    assert [(row.doc_id, [match.end for match in row.matches]) for row in result] == [
        (doc_id, [len(text)] if text else []) for doc_id, text, *_ in rows
    ]


def test_empty_input_and_texts_without_words(spark):
    assert scan(spark, []) == []
    assert scan(spark, [None, "", "* * *"]) == [[], [], []]
