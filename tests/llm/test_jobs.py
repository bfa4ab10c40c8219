"""Tests for the jobs on the sample tables, checked against reference SQL or the tables' own labels."""

import math
import zlib
from collections import Counter

import pytest

from tablewarden.llm import jobs, sql
from tests.llm.support import tokenize
from tests.support.compare import assert_matches_sql, run_sql
from tests.support.tables import read_table


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (jobs.nearest_embeddings, sql.NEAREST_EMBEDDINGS),
        (jobs.url_verdicts, sql.URL_RULE_MATCHES),
        (jobs.quality_rule_verdicts, sql.TEXT_COUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_leading_columns_match_reference_sql(spark, sample_dir, job, statement):
    result = job(spark, sample_dir)
    sql_columns = result.columns[: run_sql(statement, sample_dir).num_columns]
    assert_matches_sql(result.select(*sql_columns), statement, sample_dir)


def test_language_model_holds_out_one_seventh_of_documents(spark, sample_dir):
    docs = read_table(sample_dir, "documents")
    tokens = {doc["doc_id"]: [*tokenize(doc["text"], lower=True), ""] for doc in docs}
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    denominator = counts.total() + len(counts) + 1

    rows = jobs.language_model_scores(spark, sample_dir).collect()

    assert len(rows) == len(docs)
    for row in rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        base_score = pytest.approx(
            sum(math.log10((count + 1) / denominator) for count in token_counts)
        )
        assert row.held_out == (row.doc_id in held_out)
        assert row[2:6] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            base_score,
        )
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        sum(row.base_score for row in held_out_rows)
        < sum(row.score for row in held_out_rows)
        < 0
    )


def test_license_matches_flags_documents_containing_license_text(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table(sample_dir, "documents")}
    rows = jobs.license_matches(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    assert {row.doc_id for row in rows if row.matches} == {
        doc_id
        for doc_id, text in texts.items()
        if "licens" in text.lower() or "rights reserved" in text
    }
