"""Reduce each text to the word shingles it shares with other texts, ordered rarest first.

Each block of texts sends every distinct shingle once, with its count, to a shard chosen by hash.
The shards sum the counts and respond only for shingles that occur in multiple documents. Most
shingles are unique to one document and can't be part of any intersection, so the responses are
small but still give exact overlaps. The texts are never shuffled.

Shingles are compared by 64-bit hash, and whole sets by size and a 128-bit digest.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tablewarden.llm.arrays import (
    assign_hash_buckets,
    find,
    mix_hash,
    rank_within_runs,
    compute_run_lengths,
    find_run_starts,
)
from tablewarden.llm.corpus import store, sanitized_text
from tablewarden.llm.parcels import (
    MESSAGE_SCHEMA,
    map_shards,
    pack_messages,
    compute_shard_count,
    concat_messages,
    unpack_messages,
)
from tablewarden.llm.words import (
    ROW_BITS,
    hash_strings,
    iter_numbered_blocks,
    split_words,
    hash_word_windows,
)

_SETS_SCHEMA = "doc_id long, size long, digest_a long, digest_b long, shared array<long>, list_entries long"

# Message kinds: a block's documents, the first occurrence of each shingle, and the remaining occurrences.
_DOCS = "docs"
_FIRST = "first"
_FURTHER = "further"


def build_shingle_sets(
    docs_df: DataFrame, shingle_size: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return one row per document with its shingle set's `size`, digests and `shared` shingles.

    `shared` is empty if the document shares too few shingles to reach the threshold with any other
    set. Otherwise the set's prefix excludes the last ceil(threshold * size) - 1 shingles, and
    `list_entries` is the sum of the document frequencies of the shingles in the prefix.
    """
    texts_df = docs_df.select(col("doc_id").cast("long"), sanitized_text()).where(
        "doc_id IS NOT NULL"
    )
    text_bytes = docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = compute_shard_count(docs_df.sparkSession, text_bytes, block_bytes)

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in iter_numbered_blocks(batches, block_bytes):
            yield from _build_block_messages(
                block_id, block, shingle_size, n_shards
            ).to_batches()

    # Sort so that a retried task produces the same blocks and responses still map to the right rows.
    messages_df = texts_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        emit_messages, MESSAGE_SCHEMA
    )
    responses_df = map_shards(messages_df, _count_document_frequencies)
    return store(
        map_shards(
            responses_df,
            lambda _, parcels: _assemble_sets(parcels, threshold),
            _SETS_SCHEMA,
        )
    )


def _build_block_messages(
    block_id: int, block: pa.RecordBatch, shingle_size: int, n_shards: int
) -> pa.Table:
    words = split_words(pc.ascii_lower(block["text"]))
    starts, hashes = hash_word_windows(
        words, hash_strings(words.vocabulary), shingle_size, keep_short=True
    )
    distinct_shingles, codes = np.unique(mix_hash(hashes), return_inverse=True)
    code_row_pairs = np.sort(codes << ROW_BITS | words.rows[starts])
    codes, rows = np.divmod(
        code_row_pairs[find_run_starts(code_row_pairs)], 1 << ROW_BITS
    )
    shingles = distinct_shingles[codes]
    first_indices = find_run_starts(codes)

    digests = np.zeros((2, block.num_rows), np.uint64)
    np.add.at(digests[0], rows, shingles)
    np.add.at(digests[1], rows, mix_hash(shingles))
    doc_columns = [
        block["doc_id"].to_numpy(),
        np.bincount(rows, minlength=block.num_rows),
        *digests,
    ]

    # Data the block needs later passes through the same two shuffles, relayed by an arbitrary shard.
    relay_shard = assign_hash_buckets(mix_hash(np.array([block_id])), n_shards)[0]
    shingle_columns = [
        distinct_shingles,
        compute_run_lengths(first_indices, len(rows)),
        rows[first_indices],
    ]
    return concat_messages(
        [
            pack_messages(
                _FIRST,
                assign_hash_buckets(distinct_shingles, n_shards),
                shingle_columns,
                block_id,
            ),
            pack_messages(
                _FURTHER,
                relay_shard,
                [np.delete(shingles, first_indices), np.delete(rows, first_indices)],
                block_id,
            ),
            pack_messages(_DOCS, relay_shard, doc_columns, block_id),
        ]
    )


def _count_document_frequencies(_: int, parcels: pa.Table) -> pa.Table:
    shingles, counts, rows, block_ids = unpack_messages(
        parcels, _FIRST, 3, senders=True
    )
    order = np.argsort(shingles)
    starts = find_run_starts(shingles[order])
    doc_freqs = np.repeat(
        np.add.reduceat(counts[order], starts), compute_run_lengths(starts, len(order))
    )
    shared_indices = order[doc_freqs > 1]
    responses = pack_messages(
        _FIRST,
        block_ids[shared_indices],
        [shingles[shared_indices], doc_freqs[doc_freqs > 1], rows[shared_indices]],
    )
    relayed = parcels.filter(pc.not_equal(parcels["kind"], _FIRST))
    return concat_messages(
        [responses, relayed.set_column(0, "shard", relayed["sender"])]
    )


def _assemble_sets(parcels: pa.Table, threshold: Fraction) -> pa.Table:
    doc_ids, sizes, digest_a, digest_b = unpack_messages(parcels, _DOCS, 4)
    first_postings, (other_shingles, other_rows) = unpack_messages(
        parcels, _FIRST, 3
    ), unpack_messages(parcels, _FURTHER, 2)
    other_doc_freqs = first_postings[1][find(first_postings[0], other_shingles)]
    postings = np.hstack(
        [first_postings, [other_shingles, other_doc_freqs, other_rows]]
    )

    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_shared = np.bincount(postings[2], minlength=len(sizes))
    n_shared[n_shared < min_overlap] = 0
    postings = postings[:, n_shared[postings[2]] > 0]
    shingles, doc_freqs, rows = postings[:, np.lexsort(postings)]
    in_prefix = rank_within_runs(n_shared) <= (n_shared - min_overlap)[rows]
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "digest_a": digest_a,
            "digest_b": digest_b,
            "shared": pa.ListArray.from_arrays(
                np.cumsum([0, *n_shared], dtype=np.int32), shingles
            ),
            "list_entries": np.bincount(rows, doc_freqs * in_prefix, len(sizes)).astype(
                np.int64
            ),
        }
    )
