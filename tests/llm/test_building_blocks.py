"""Tests for tokenization, message packing, quantile sketches and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewarden.frames import create_local_dataframe
from tablewarden.llm import quantiles
from tablewarden.llm.arrays import find
from tablewarden.llm.components import connected_components
from tablewarden.llm.parcels import pack_messages, concat_messages, unpack_messages
from tablewarden.llm.words import BLOCK_BYTES, ROW_BITS, split_words, iter_text_blocks
from tests.llm.support import tokenize
from tests.support.compare import assert_rows_equal, to_multiset

RECORDS = st.tuples(
    st.integers(0, 70_000), st.integers(-(2**63), 2**63 - 1), st.integers(0, 300)
)


@pytest.fixture(scope="module", autouse=True)
def loaded_libraries():
    """Trigger Arrow's lazy imports up front so they don't count toward Hypothesis deadlines."""
    split_words(pa.array(["word"]))


@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\u00a0aäb😀"), min_size=1))
def test_split_words_splits_only_on_ascii_whitespace(texts):
    words = split_words(pa.array(texts))
    actual = list(
        zip(words.rows.tolist(), words.vocabulary.take(words.codes).to_pylist())
    )
    assert actual == [
        (row, word) for row, text in enumerate(texts) for word in tokenize(text)
    ]


def test_text_blocks_respect_size_limits_without_splitting_texts():
    texts = [""] * 100_000 + ["x" * (2 * BLOCK_BYTES)] + ["y" * 100_000] * 100
    blocks = list(
        iter_text_blocks(pa.table({"text": texts}).to_batches(max_chunksize=7000))
    )
    assert [text for block in blocks for text in block["text"].to_pylist()] == texts
    assert all(len(block) < 2**ROW_BITS for block in blocks)
    assert all(
        sum(map(len, block["text"].to_pylist()[1:])) <= BLOCK_BYTES for block in blocks
    )


@given(st.lists(st.lists(RECORDS), min_size=1))
def test_messages_round_trip_and_route_records_by_shard(records_by_sender):
    sent = [
        np.array(records, np.int64).reshape(-1, 3).T for records in records_by_sender
    ]
    messages = concat_messages(
        pack_messages("k", columns[0], columns, sender)
        for sender, columns in enumerate(sent)
    )
    received = unpack_messages(messages, "k", 3, senders=True).T.tolist()
    assert sorted(received) == sorted(
        [*r, n] for n, records in enumerate(records_by_sender) for r in records
    )
    for i, shard in enumerate(messages["shard"].to_pylist()):
        assert set(unpack_messages(messages.slice(i, 1), "k", 3)[0]) == {shard}


@given(st.lists(st.integers(-300, 300), max_size=400), st.lists(st.integers(-300, 300)))
def test_find_returns_key_index_or_negative_if_missing(keys, lookup_keys):
    indices = find(np.array(keys, np.int64), np.array(lookup_keys, np.int64))
    assert [keys[i] if i >= 0 else None for i in indices] == [
        key if key in keys else None for key in lookup_keys
    ]


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    rng = random.Random(1)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1700)]
    data = [(i % 5, "all", value) for i, value in enumerate([*values, None])]
    data = create_local_dataframe(spark, data, "part int, whole string, value double")

    merged_df = quantiles.merge(
        quantiles.build_sketches(data, ["whole", "part"], "value"), ["whole"]
    )
    estimates = quantiles.estimate_quantiles(
        merged_df, ["whole"], {"low": 0.1, "mid": 0.5, "top": 1.0}
    ).first()

    assert to_multiset(merged_df) == to_multiset(
        quantiles.build_sketches(data, ["whole"], "value")
    )
    exact = np.quantile(values, [0.1, 0.5, 1.0], method="inverted_cdf")
    assert estimates[1:] == pytest.approx((2000, *exact), rel=quantiles.RELATIVE_ERROR)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    assert_rows_equal(
        connected_components(create_local_dataframe(spark, edges, "a long, b long")),
        [(node, 0) for node in range(1, 100)]
        + [(node, 500) for node in [*range(501, 600), 999]],
    )
