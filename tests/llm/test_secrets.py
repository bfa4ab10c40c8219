"""Tests for the secret scan against a brute-force reference. All credentials here are fake."""

import hashlib
import math
import random
import re

import pytest

from tablewarden.llm.jobs import secret_findings
from tablewarden.llm.secrets import (
    DEFAULT_DETECTORS,
    SECRET,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns
from tests.support.compare import to_multiset

FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FAKE_OPAQUE_TOKEN = "Made0Up/" * 5
FAKE_HEX_TOKEN = "0123abcd" * 2


def reference_find_secrets(text, distance=200):
    scope_breaks = [
        match.start() for match in re.finditer(r"\n *(\n|\[\w+\](?=\n))", text)
    ]
    candidates = []
    for rank, detector in enumerate(DEFAULT_DETECTORS):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            if (length := len(match[detector.group])) >= detector.min_length:
                (start, end), is_weak = match.span(), length < (
                    detector.strong_from or math.inf
                )
                is_secret = None if match[0].isdigit() else detector.role == SECRET
                scope = sum(pos <= start for pos in scope_breaks)
                candidates.append((start, rank, end, is_weak, length, is_secret, scope))
    return [
        (start, end, DEFAULT_DETECTORS[rank].kind, is_weak, end - length)
        for start, rank, end, is_weak, length, is_secret, scope in sorted(candidates)
        if not is_weak
        or any(
            other[-2:] == (not is_secret, scope)
            and max(other[0] - end, start - other[2]) <= distance
            for other in candidates
        )
    ]


def spans(spark, texts, **options):
    result = find_secrets(documents(spark, enumerate(texts)), **options)
    return [row.spans for row in sorted(result.collect())]


@pytest.mark.parametrize("distance", [0, 25])
def test_binned_join_matches_brute_force(spark, distance):
    rng = random.Random(distance)
    fragments = [
        *(
            FAKE_ACCESS_KEY,
            FAKE_ACCESS_KEY[:17],
            FAKE_OPAQUE_TOKEN,
            FAKE_HEX_TOKEN,
            FAKE_HEX_TOKEN[:15],
            "1234" * 4,
            "10.0.0.7",
            "300.1.1.1",
            "😀é",
        ),
        *(
            "Token=",
            "API_KEY': \"",
            "password : ",
            "user=ann",
            "host: db.test",
            "ftp://a:b@c.test",
        ),
        *(" ", " ", " ", "\n", "\n\n", "\n[prod]\n", " some words in between "),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)]
    assert spans(spark, texts, distance=distance) == [
        reference_find_secrets(text, distance) for text in texts
    ]


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    expected = {
        f"{FAKE_OPAQUE_TOKEN}": [],
        "user=ann at 10.0.0.7": [],
        f"password=hunter2 {FAKE_OPAQUE_TOKEN}": [],
        f"{FAKE_ACCESS_KEY} {FAKE_OPAQUE_TOKEN}": ["access", "opaque_key"],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_OPAQUE_TOKEN}": ["access", "opaque_key"],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_OPAQUE_TOKEN}": ["access"],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_OPAQUE_TOKEN}": ["access"],
        "user=ann\n[other]\npassword=hunter2": [],
        "host=db.test\nuser=ann\npassword=hunter2": ["host", "account", "assign"],
        "see sql://ann:hunter2@db.test:99/x": ["url_password", "url"],
        "10.0.0.7 paid with 4000000000000002": ["hex"],
    }
    kinds = [[span.kind for span in doc_spans] for doc_spans in spans(spark, expected)]
    assert kinds == [*expected.values()]


def test_job_counts_and_hashes_strong_spans(spark, tmp_path):
    texts = [f'😀 token = "{FAKE_HEX_TOKEN}" user=ann', "token=token=abc", None]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    strong_spans = "assign:2:27,hex:11:27"
    empty_digest = hashlib.sha256().hexdigest()
    findings = sorted(secret_findings(spark, str(tmp_path)).collect())
    assert findings[0].value_spans == "assign:11:27,hex:11:27,account:34:37"
    assert [row[:-1] for row in findings] == [
        (
            0,
            1,
            0,
            1,
            hashlib.sha256(strong_spans.encode()).hexdigest(),
            f"{strong_spans},account:29:37",
        ),
        (1, 0, 0, 0, empty_digest, ""),
        (2, 0, 0, 0, empty_digest, ""),
    ]


def test_edge_case_rows(spark):
    def make_rows_with_suffix(suffix):
        rows = [
            (doc_id, text and text + suffix, *rest)
            for doc_id, text, *rest in make_edge_case_rows()
        ]
        return [
            *rows,
            (9005, "another text", "en", "web"),
            (1, suffix * 3000, "en", "web"),
        ]

    rows = make_rows_with_suffix(f" secret={FAKE_HEX_TOKEN}-{FAKE_ACCESS_KEY} 😀")
    docs = with_conflicting_columns(documents(spark, rows))
    expected = with_conflicting_columns(
        documents(spark, make_rows_with_suffix(" secret=[REDACTED] 😀"))
    )

    assert to_multiset(redact_secrets(docs).drop("n_chars")) == to_multiset(
        expected.drop("n_chars")
    )
    assert to_multiset(
        find_secrets(docs).selectExpr("doc_id", "size(spans)")
    ) == to_multiset(
        docs.selectExpr("doc_id", "3 * coalesce(regexp_count(text, 'secret='), 0)")
    )


def test_empty_input(spark):
    assert spans(spark, []) == redact_secrets(documents(spark, [])).collect() == []
