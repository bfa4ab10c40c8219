"""Encode texts as word id sequences, keeping the vocabulary as a distributed table.

Ids are assigned in descending frequency order, so they compress well and a word's count is a step
function of its id. N tokens yield fewer than sqrt(2 N) distinct counts, so that function fits in
every task's memory regardless of vocabulary size.

Each block of texts looks up its distinct words only once. Words are compared by 64-bit hash.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, isnull, length, lit, when

from tablewarden.llm.arrays import assign_hash_buckets, find, sum_by_key
from tablewarden.llm.corpus import store, sanitized_text
from tablewarden.llm.parcels import (
    MESSAGE_SCHEMA,
    map_messages,
    map_shards,
    pack_messages,
    compute_shard_count,
    concat_messages,
    unpack_messages,
)
from tablewarden.llm.words import hash_strings, iter_numbered_blocks, split_words
from tablewarden.operators.ordering import with_row_number

# Message kinds that describe a block. Their shard key is the block id.
DOCS = "docs"
TOKENS = "tokens"
_WORDS, _IDS, _KNOWN = "words", "ids", "known"

_BYTES_PER_WORD = 16
_BATCHES_PER_FLUSH = 100

# Hash out-of-vocabulary words across this many ids beyond the vocabulary to avoid a hot key.
_NUM_UNKNOWN_IDS = 1 << 20


class WordCounts(NamedTuple):
    """Run-length encoded word counts: ids below `stops[0]` have count `counts[0]`, and so on."""

    stops: np.ndarray
    counts: np.ndarray

    @property
    def words(self) -> np.ndarray:
        """The number of words with each distinct count."""
        return np.diff(self.stops, prepend=0)

    @property
    def n_words(self) -> int:
        """The size of the vocabulary."""
        return int(self.words.sum())

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.words @ self.counts)

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the count for each word id, or 0 for out-of-vocabulary words."""
        return np.append(self.counts, 0)[np.searchsorted(self.stops, ids, side="right")]


class Vocabulary(NamedTuple):
    """A table of `word_hash`, `word_id` and `count` per training word, plus counts by id."""

    table: DataFrame
    counts: WordCounts


def tokenize_documents(
    docs: DataFrame, is_training: Column, block_bytes: int
) -> DataFrame:
    """Tokenize lowercased texts into materialized blocks, with the empty word as the end token."""
    input_df = docs.select(
        coalesce(col("doc_id").cast("long"), lit(0)).alias("doc_id"),
        isnull("doc_id").cast("long").alias("lacks_id"),
        when(is_training, 1).otherwise(0).alias("trains"),
        sanitized_text(),
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, block in iter_numbered_blocks(batches, block_bytes):
            yield from _build_block_messages(block_id, block).to_batches()

    return store(input_df.mapInArrow(tokenize_partition, MESSAGE_SCHEMA))


def build_vocabulary(blocks: DataFrame, shard_bytes: int) -> Vocabulary:
    """Count the words in the training texts and assign ids by descending frequency."""
    num_shards = _estimate_vocabulary_shards(blocks, shard_bytes)

    def shard_word_counts(message: pa.Table) -> pa.Table:
        words = unpack_messages(message, _WORDS, 2)
        hashes, counts = words[:, words[1] > 0]
        return pack_messages(
            _WORDS, _assign_shards(hashes, num_shards), [hashes, counts]
        )

    def sum_word_counts(_: int, messages: pa.Table) -> pa.Table:
        hashes, counts = unpack_messages(messages, _WORDS, 2)
        first_indices, totals = sum_by_key(hashes, counts)
        return pa.table({"word_hash": hashes[first_indices], "count": totals})

    partial_counts = map_messages(blocks, _WORDS, shard_word_counts)
    counts_df = store(
        map_shards(partial_counts, sum_word_counts, "word_hash long, count long")
    )
    histogram = counts_df.groupBy("count").agg(count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    counts = WordCounts(
        np.cumsum(histogram["words"].to_numpy()), histogram["count"].to_numpy()
    )
    ranked_df = with_row_number(counts_df, [desc("count"), "word_hash"])
    return Vocabulary(
        ranked_df.selectExpr("word_hash", "pos - 1 AS word_id", "count"), counts
    )


def encode(blocks: DataFrame, vocabulary: Vocabulary, shard_bytes: int) -> DataFrame:
    """Encode tokens as word ids and materialize two messages per block.

    `TOKENS` holds each token's word id, row index within the block, and training flag. `DOCS` holds
    each row's id, null-id flag, training flag, token count, in-vocabulary token count, and add-one
    smoothed unigram log10 probability (bit-cast to int64).
    """
    counts = vocabulary.counts
    num_shards = max(
        _estimate_vocabulary_shards(blocks, shard_bytes),
        _BYTES_PER_WORD * counts.n_words // shard_bytes,
    )

    def shard_vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_FLUSH):
            hashes, ids = (column.to_numpy() for column in pa.Table.from_batches(chunk))
            yield from pack_messages(
                _KNOWN, _assign_shards(hashes, num_shards), [hashes, ids]
            ).to_batches()

    def request_ids(message: pa.Table) -> pa.Table:
        hashes, _ = unpack_messages(message, _WORDS, 2)
        block_id = message["shard"][0].as_py()
        return pack_messages(
            _WORDS,
            _assign_shards(hashes, num_shards),
            [hashes, np.arange(len(hashes))],
            block_id,
        )

    def look_up_ids(_: int, messages: pa.Table) -> pa.Table:
        hashes, codes, senders = unpack_messages(messages, _WORDS, 2, senders=True)
        vocab_hashes, ids = unpack_messages(messages, _KNOWN, 2)
        indices = find(vocab_hashes, hashes)
        unknown_ids = counts.n_words + 1 + hashes % _NUM_UNKNOWN_IDS
        return pack_messages(
            _IDS,
            senders,
            [codes, np.where(indices >= 0, np.append(ids, 0)[indices], unknown_ids)],
        )

    vocab_messages = vocabulary.table.select("word_hash", "word_id").mapInArrow(
        shard_vocabulary, MESSAGE_SCHEMA
    )
    responses = map_shards(
        vocab_messages.union(map_messages(blocks, _WORDS, request_ids)), look_up_ids
    )
    block_messages = blocks.where(col("kind") != _WORDS)
    return store(
        map_shards(
            responses.union(block_messages),
            lambda *block: _encode_block(*block, counts),
        )
    )


def get_corpus_size(corpus: DataFrame) -> tuple[int, int]:
    """Return the total token count and the number of training rows in an encoded corpus."""

    def get_block_size(message: pa.Table) -> pa.Table:
        _, _, is_training, n_tokens, _, _ = unpack_messages(message, DOCS, 6)
        return pa.table({"tokens": [n_tokens.sum()], "training": [is_training.sum()]})

    sizes = map_messages(corpus, DOCS, get_block_size, "tokens long, training long")
    return tuple(total or 0 for total in sizes.groupBy().sum().first())


def _build_block_messages(block_id: int, block: pa.RecordBatch) -> pa.Table:
    words = split_words(pc.ascii_lower(block["text"]))
    end_token = pa.array([""], words.vocabulary.type)
    hashes, code_mapping = np.unique(
        hash_strings(pa.concat_arrays([words.vocabulary, end_token])),
        return_inverse=True,
    )
    rows = np.repeat(np.arange(block.num_rows), words.per_row() + 1)
    codes = np.full(len(rows), code_mapping[-1])
    codes[np.arange(len(words.codes)) + words.rows] = code_mapping[words.codes]

    doc_columns = [block[name].to_numpy() for name in ("doc_id", "lacks_id", "trains")]
    counts = np.bincount(codes[doc_columns[-1][rows] > 0], minlength=len(hashes))
    payloads = {_WORDS: [hashes, counts], TOKENS: [codes, rows], DOCS: doc_columns}
    return concat_messages(
        pack_messages(kind, block_id, columns) for kind, columns in payloads.items()
    )


def _encode_block(block_id: int, messages: pa.Table, counts: WordCounts) -> pa.Table:
    (response_codes, ids), (codes, rows) = unpack_messages(
        messages, _IDS, 2
    ), unpack_messages(messages, TOKENS, 2)
    doc_ids, is_id_null, is_training = unpack_messages(messages, DOCS, 3)
    id_by_code = ids[np.argsort(response_codes)]
    frequencies = counts.of(id_by_code)
    log_probs = np.log10((frequencies + 1) / (counts.n_tokens + counts.n_words + 1))
    n_known = np.bincount(rows, (frequencies > 0)[codes]).astype(np.int64)
    unigram_bits = np.bincount(rows, log_probs[codes]).view(np.int64)
    doc_columns = [
        doc_ids,
        is_id_null,
        is_training,
        np.bincount(rows),
        n_known,
        unigram_bits,
    ]
    token_columns = [id_by_code[codes], rows, is_training[rows]]
    return concat_messages(
        [
            pack_messages(TOKENS, block_id, token_columns),
            pack_messages(DOCS, block_id, doc_columns),
        ]
    )


def _estimate_vocabulary_shards(blocks: DataFrame, shard_bytes: int) -> int:
    payload_bytes = (
        blocks.where(col("kind") == _WORDS).agg(F.sum(length("payload"))).first()[0]
    )
    return compute_shard_count(blocks.sparkSession, payload_bytes or 0, shard_bytes)


def _assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return assign_hash_buckets(hashes.view(np.uint64), num_shards)
