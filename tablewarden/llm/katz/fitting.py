"""Model fitting: count n-grams from bigrams upwards and aggregate the backoff mass per context."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewarden.frames import union_all
from tablewarden.llm.arrays import sum_by_key
from tablewarden.llm.corpus import store
from tablewarden.llm.katz.model import (
    CONTEXTS,
    NGRAMS,
    HOT_NGRAMS,
    KatzModel,
    NgramLevel,
    Sharding,
    UnigramModel,
    build_ngrams,
    select_wave_rows,
    lookup_ngrams,
    run_wave,
    take,
)
from tablewarden.llm.katz.tables import (
    UNITS_PER_COUNT,
    Discounts,
    Hot,
    WordIdColumns,
    ShardLayout,
    hash_word_ids,
    compute_ngram_keys,
    reserve_mass,
    argsort_for_compression,
)
from tablewarden.llm.katz.vocabulary import (
    TOKENS,
    Vocabulary,
    WordCounts,
    get_corpus_size,
)
from tablewarden.llm.parcels import (
    map_messages,
    map_shards,
    pack_messages,
    compute_shard_count,
    concat_messages,
    unpack_messages,
)
from tablewarden.sources.scratch import release_materialized

# Additional message kinds used during fitting.
_HIGHER_ORDER = (
    "longer"  # an n-gram and its count, sent for lookup in the next lower order's table
)
_COUNT_STATS = (
    "tally"  # count of counts: a small count and the number of n-grams that have it
)

_BYTES_PER_TOKEN = 7


def fit(
    corpus: DataFrame,
    vocabulary: Vocabulary,
    order: int,
    discount_up_to: int,
    sharding: Sharding,
) -> KatzModel:
    """Fit a model on an encoded corpus's training tokens, discounting counts <= `discount_up_to`."""
    word_counts = vocabulary.counts
    unigrams = _fit_unigrams(vocabulary.counts, discount_up_to)
    model = KatzModel(vocabulary, unigrams, [], [], sharding)

    # The threshold allows fewer than four hot n-grams per shard. The hot n-grams of one order
    # become the hot contexts of the next.
    n_tokens, n_training_docs = get_corpus_size(corpus)
    n_shards = compute_shard_count(
        corpus.sparkSession, n_tokens * _BYTES_PER_TOKEN, sharding.block_bytes
    )
    hot_threshold = word_counts.n_tokens // (4 * n_shards) + 1
    hot_word_ids = np.arange(
        word_counts.words[word_counts.counts > hot_threshold].sum()
    )
    hot_ngrams = np.array([hot_word_ids, word_counts.of(hot_word_ids)])

    for ngram_order in range(2, order + 1):
        start_context = [[unigrams.start_id]] * (ngram_order - 1) + [[n_training_docs]]
        *contexts, context_counts = np.hstack([hot_ngrams, start_context])
        layout = ShardLayout(
            n_shards, Hot.of(contexts, context_counts, hot_threshold, n_shards)
        )
        ngram_counts = _count_ngrams(
            corpus,
            model,
            NgramLevel(ngram_order, layout),
            discount_up_to,
            hot_threshold,
        )

        summary = ngram_counts.where(
            col("kind").isin(HOT_NGRAMS, _COUNT_STATS)
        ).toArrow()
        hot_ngrams = unpack_messages(summary, HOT_NGRAMS, ngram_order + 1)
        count_of_counts = Counter()
        for count, n_ngrams in unpack_messages(summary, _COUNT_STATS, 2).T.tolist():
            count_of_counts[count] += n_ngrams
        layout = layout._replace(
            hot_grams=Hot.of(hot_ngrams[:-1], hot_ngrams[-1], hot_threshold, n_shards)
        )
        level = NgramLevel(
            ngram_order, layout, Discounts.good_turing(count_of_counts, discount_up_to)
        )

        model.tables.append(
            ngram_counts.union(_aggregate_context_mass(ngram_counts, model, level))
        )
        model.levels.append(level)
    return model


def _fit_unigrams(word_counts: WordCounts, discount_up_to: int) -> UnigramModel:
    count_of_counts = dict(
        zip(word_counts.counts.tolist(), word_counts.words.tolist(), strict=True)
    )
    discounts = Discounts.good_turing(count_of_counts, discount_up_to)
    reserved = (
        word_counts.n_tokens * UNITS_PER_COUNT
        - word_counts.words @ discounts.kept(word_counts.counts)
    )
    return UnigramModel(
        word_counts, discounts, *map(int, reserve_mass(word_counts.n_tokens, reserved))
    )


def _count_ngrams(
    corpus: DataFrame,
    model: KatzModel,
    level: NgramLevel,
    discount_up_to: int,
    hot_threshold: int,
) -> DataFrame:
    """Count n-grams with map-side aggregation, so a frequent n-gram is shuffled once per block."""
    start_id = model.unigrams.start_id
    layout = level.layout

    def count_block(wave: range, message: pa.Table) -> pa.Table:
        tokens = unpack_messages(message, TOKENS, 3)
        ids, rows = (column[tokens[2] > 0] for column in tokens[:2])
        ngrams = build_ngrams(ids, rows, level.order, start_id)
        context_keys, ngram_keys = compute_ngram_keys(ngrams)
        shards = layout.route(context_keys, ngram_keys)
        wave_rows = select_wave_rows(shards, wave)
        first_rows, counts = sum_by_key(
            ngram_keys[wave_rows], np.ones(len(wave_rows), np.int64)
        )
        return pack_messages(
            NGRAMS,
            shards[wave_rows[first_rows]],
            [*take(ngrams, wave_rows[first_rows]), counts],
        )

    def merge_counts(shard: int, messages: pa.Table) -> pa.Table:
        *ngrams, counts = unpack_messages(messages, NGRAMS, level.order + 1)
        first_rows, counts = sum_by_key(hash_word_ids(ngrams), counts)
        records = [*take(ngrams, first_rows), counts]
        hot_ngrams = take(records, np.flatnonzero(counts > hot_threshold))
        local_layout = layout._replace(
            hot_grams=Hot.of(
                hot_ngrams[:-1], hot_ngrams[-1], hot_threshold, layout.shards
            )
        )
        replica_rows, replica_shards = local_layout.gram_copies(
            *compute_ngram_keys(hot_ngrams[:-1])
        )
        count_of_counts = np.bincount(counts[counts <= discount_up_to + 1])
        return concat_messages(
            [
                pack_messages(
                    NGRAMS, shard, take(records, argsort_for_compression(records[:-1]))
                ),
                pack_messages(
                    HOT_NGRAMS, replica_shards, take(hot_ngrams, replica_rows)
                ),
                pack_messages(
                    _COUNT_STATS,
                    shard,
                    [np.arange(len(count_of_counts)), count_of_counts],
                ),
            ]
        )

    def count_wave(wave: range) -> DataFrame:
        return store(
            map_shards(
                map_messages(corpus, TOKENS, partial(count_block, wave)), merge_counts
            )
        )

    return union_all(map(count_wave, model.waves(level)))


def _aggregate_context_mass(
    ngram_counts: DataFrame, model: KatzModel, level: NgramLevel
) -> DataFrame:
    """Look up each n-gram at the next lower order and sum both orders' mass per context."""
    unigrams = model.unigrams
    lower_level = model.levels[-1] if model.levels else None

    def sum_by_context(
        ngrams: WordIdColumns,
        counts: np.ndarray,
        lower_totals: np.ndarray,
        lower_discounted: np.ndarray,
    ):
        context_keys = hash_word_ids(ngrams[:-1])
        reserved = counts * UNITS_PER_COUNT - level.discounts.kept(counts)
        first_rows, totals, reserved, lower_discounted = sum_by_key(
            context_keys, counts, reserved, lower_discounted
        )
        records = [
            *take(ngrams[:-1], first_rows),
            totals,
            reserved,
            lower_totals[first_rows],
            lower_discounted,
        ]
        sort_order = _argsort_contexts(records)
        return pack_messages(
            CONTEXTS,
            level.layout.home(context_keys[first_rows[sort_order]]),
            take(records, sort_order),
        )

    def aggregate_with_unigrams(message: pa.Table) -> pa.Table:
        *ngrams, counts = unpack_messages(message, NGRAMS, level.order + 1)
        return sum_by_context(
            ngrams,
            counts,
            np.full(len(counts), unigrams.total),
            unigrams.kept(ngrams[-1]),
        )

    def route_to_lower_order(wave: range, message: pa.Table) -> pa.Table:
        records = unpack_messages(message, NGRAMS, level.order + 1)
        shards = lower_level.layout.route(*compute_ngram_keys(records[1:-1]))
        wave_rows = select_wave_rows(shards, wave)
        return pack_messages(_HIGHER_ORDER, shards[wave_rows], take(records, wave_rows))

    def aggregate_with_lower_order(_: int, messages: pa.Table) -> pa.Table:
        *ngrams, counts = unpack_messages(messages, _HIGHER_ORDER, level.order + 1)
        lower_discounted, lower_totals, _ = lookup_ngrams(
            messages, lower_level, ngrams[1:]
        )
        return sum_by_context(ngrams, counts, lower_totals, lower_discounted)

    def merge_partial_sums(_: int, messages: pa.Table) -> pa.Table:
        *ids, totals, reserved, lower_totals, lower_discounted = unpack_messages(
            messages, CONTEXTS, level.order + 3
        )
        context_keys = hash_word_ids(ids)
        first_rows, totals, reserved, lower_discounted = sum_by_key(
            context_keys, totals, reserved, lower_discounted
        )
        records = [
            *take(ids, first_rows),
            *reserve_mass(totals, reserved),
            lower_totals[first_rows],
            lower_discounted,
        ]
        sort_order = _argsort_contexts(records)
        replica_rows, replica_shards = level.layout.context_copies(
            context_keys[first_rows[sort_order]]
        )
        return pack_messages(
            CONTEXTS, replica_shards, take(records, sort_order[replica_rows])
        )

    def aggregate_wave(wave: range) -> DataFrame:
        requests = map_messages(
            ngram_counts, NGRAMS, partial(route_to_lower_order, wave)
        )
        return run_wave(
            requests.union(model.tables[-1]), wave, aggregate_with_lower_order
        )

    waves = model.waves(level)
    partial_sums = (
        list(map(aggregate_wave, waves))
        if lower_level
        else [map_messages(ngram_counts, NGRAMS, aggregate_with_unigrams)]
    )
    contexts = union_all(
        [run_wave(union_all(partial_sums), wave, merge_partial_sums) for wave in waves]
    )
    release_materialized(*partial_sums)
    return contexts


def _argsort_contexts(records: WordIdColumns) -> np.ndarray:
    """Return indices that sort context records for better compression.

    Contexts with the same last word and lower-order mass have nearly identical records.
    """
    *ids, _, _, _, lower_discounted = records
    return argsort_for_compression([ids[-1], lower_discounted, ids[0]])
