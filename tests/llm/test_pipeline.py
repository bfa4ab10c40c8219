"""End-to-end tests for the stages of the corpus pipeline."""

import random
from itertools import pairwise

import pytest

import corpus_pipeline
from tablewarden.frames import create_local_dataframe
from tablewarden.llm.corpus import store
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    tokenize,
)

# Not a real credential.
FAKE_CREDENTIAL = "password=" + "made0up" * 3


def write_tables(spark, data_dir, docs, labels):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels = create_local_dataframe(spark, labels, "doc_id long, quality int")
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input rows and each stage's output. Every fifth text is deliberately corrupted."""
    rng = random.Random(6)
    texts = [
        (
            generate_text(rng, 100)
            if n % 5
            else generate_text(rng, 100).replace(" ", "### ")
        )
        for n in range(600)
    ]
    rows = [
        (n, text, "en", "big" if n % 9 else "small") for n, text in enumerate(texts)
    ]
    rows += [
        (701, texts[1]),
        (702, texts[2] + " more"),
        (703, f"{generate_text(rng, 99)} {FAKE_CREDENTIAL}"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, *make_edge_case_rows()]))
    labels = [(n, int(n % 5 > 0)) for n in range(200)]
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), docs, labels)

    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, data_dir))
        results[name] = docs.collect()
    return results


def ids(rows):
    return sorted(row.doc_id for row in rows if row.doc_id is not None)


def test_stages_before_packing_preserve_columns_and_add_no_documents(stages):
    for before, after in pairwise(list(stages.values())[:-1]):
        assert list(after[0].asDict()) == list(before[0].asDict())
        assert set(ids(after)) <= set(ids(before))


def test_drops_corrupted_and_empty_texts(stages):
    dropped = set(ids(stages["input"])) - set(ids(stages["quality_classifier"]))
    assert dropped - {9004, 9006} == {*range(0, 600, 5), 9001, 9002, 9003}


def test_deduplication_keeps_one_document_per_group(stages):
    expected = sorted(set(ids(stages["quality_classifier"])) - {701, 702})
    assert ids(stages["near_duplicates"]) == expected
    assert len(stages["near_duplicates"]) == len(expected) + 1


def test_redaction_changes_only_the_document_with_a_secret(stages):
    (changed,) = set(stages["secrets"]) - set(stages["near_duplicates"])
    assert changed.text.endswith(" password=[REDACTED]")
    assert changed.n_chars == len(changed.text)
    assert ids(stages["secrets"]) == ids(stages["near_duplicates"])


def test_mixing_samples_half_and_upweights_small_source(spark):
    rows = [(n, "some words", "en", "big" if n % 5 else "small") for n in range(12_000)]
    mixed = corpus_pipeline.mix_to_targets(spark, documents(spark, rows), "unused")
    source_counts = dict(mixed.groupBy("source").count().collect())
    assert source_counts == pytest.approx({"big": 4000, "small": 2000}, rel=0.03)


def test_packing_preserves_token_count(stages):
    total_tokens = sum(len(tokenize(row.text)) + 1 for row in stages["mixing"])
    assert sum(piece.n_tokens for piece in stages["packing"]) == total_tokens


@pytest.mark.parametrize("name", ["secrets", "mixing"])
def test_downstream_stages_handle_edge_case_rows(spark, name):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused").collect()
    assert set(result) <= set(docs.collect())
    assert name == "mixing" or len(result) == len(make_edge_case_rows())


def test_pipeline_handles_empty_input(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, documents(spark, []), [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
