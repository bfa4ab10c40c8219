"""Scoring: look up each token's n-gram, backing off to lower orders until it is found."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tablewarden.frames import union_all
from tablewarden.llm.arrays import sum_by_key
from tablewarden.llm.katz.fitting import fit
from tablewarden.llm.katz.model import (
    DEFAULT_SHARDING,
    KatzModel,
    NgramLevel,
    Sharding,
    build_ngrams,
    select_wave_rows,
    lookup_ngrams,
    run_wave,
    take,
)
from tablewarden.llm.katz.tables import (
    UNITS_PER_COUNT,
    WordIdColumns,
    compute_ngram_keys,
)
from tablewarden.llm.katz.vocabulary import (
    DOCS,
    TOKENS,
    build_vocabulary,
    encode,
    tokenize_documents,
)
from tablewarden.llm.parcels import (
    map_messages,
    map_shards,
    pack_messages,
    concat_messages,
    unpack_messages,
)
from tablewarden.llm.words import ROW_BITS
from tablewarden.sources.scratch import release_materialized

# Additional message kinds used during scoring.
_LOOKUP_REQUESTS = "wanted"  # a token's n-gram and the key of its source row
_PARTIAL_SUMS = (
    "sums"  # a row's index within its block and a partial score for that row
)

_SCORES_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, unigram_score double, score double"

# Log probabilities are summed as integer multiples of this step, so sums are order-independent.
_LOG_QUANTIZATION_STEP = 2.0**-30


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    discount_up_to: int = 5,
    sharding: Sharding = DEFAULT_SHARDING,
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the rows where `is_training` is true, then score all rows with it.

    Tokens are the words of `text` with ASCII letters lowercased, followed by an end token. A null
    or empty text yields only the end token. Every row is counted and scored independently,
    including duplicates and rows with a null `doc_id`. If there are no training rows, every score
    is 0. Extra columns are ignored.

    Returns:
        The model and a DataFrame with one row per input row: `doc_id`, `trained` (whether the row
        was used for training), `n_tokens`, `n_known` (the number of in-vocabulary tokens), and the
        log10 probabilities `unigram_score` (add-one smoothing) and `score` (the Katz model).
    """
    if order < 2:
        raise ValueError("A backoff model needs an order of at least 2")
    blocks = tokenize_documents(docs, is_training, sharding.block_bytes)
    vocabulary = build_vocabulary(blocks, sharding.block_bytes)
    corpus = encode(blocks, vocabulary, sharding.block_bytes)
    release_materialized(blocks)
    model = fit(corpus, vocabulary, order, discount_up_to, sharding)
    return model, _score(corpus, model)


def score_texts(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Score new texts with a fitted model, in the same way as `fit_and_score`.

    Shards are sized for the corpus used during fitting, so score a much larger one in batches.
    """
    blocks = tokenize_documents(docs, lit(False), model.sharding.block_bytes)
    return _score(encode(blocks, model.vocabulary, model.sharding.block_bytes), model)


def _score(corpus: DataFrame, model: KatzModel) -> DataFrame:
    unigrams, levels = model.unigrams, model.levels

    def build_requests(
        level: NgramLevel, wave: range, ngrams: WordIdColumns, row_keys: np.ndarray
    ) -> pa.Table:
        shards = level.layout.route(
            *compute_ngram_keys(ngrams), copy=row_keys + (row_keys >> ROW_BITS)
        )
        wave_rows = select_wave_rows(shards, wave)
        return pack_messages(
            _LOOKUP_REQUESTS, shards[wave_rows], take([*ngrams, row_keys], wave_rows)
        )

    def build_initial_requests(wave: range, message: pa.Table) -> pa.Table:
        ids, rows, _ = unpack_messages(message, TOKENS, 3)
        ngrams = build_ngrams(ids, rows, levels[-1].order, unigrams.start_id)
        return build_requests(
            levels[-1], wave, ngrams, message["shard"][0].as_py() << ROW_BITS | rows
        )

    def score_shard(level: NgramLevel, _: int, messages: pa.Table) -> pa.Table:
        *ngrams, row_keys = unpack_messages(messages, _LOOKUP_REQUESTS, level.order + 1)
        discounted, totals, weights = lookup_ngrams(messages, level, ngrams)
        factors = np.where(
            discounted > 0, discounted / UNITS_PER_COUNT / totals, weights
        )
        unseen = np.flatnonzero(discounted == 0)
        backoff_requests = []
        if level.order == 2:
            factors[unseen] *= (
                unigrams.kept(ngrams[-1][unseen]) / UNITS_PER_COUNT / unigrams.total
            )
        else:
            lower_level = levels[level.order - 3]
            all_shards = range(level.layout.shards)
            backoff_requests = [
                build_requests(
                    lower_level, all_shards, take(ngrams[1:], unseen), row_keys[unseen]
                )
            ]
        first_rows, quantized_scores = sum_by_key(
            row_keys,
            np.rint(-np.log10(factors) / _LOG_QUANTIZATION_STEP).astype(np.int64),
        )
        block_ids, rows = np.divmod(row_keys[first_rows], 1 << ROW_BITS)
        return concat_messages(
            [
                pack_messages(_PARTIAL_SUMS, block_ids, [rows, quantized_scores]),
                *backoff_requests,
            ]
        )

    def score_level(
        level: NgramLevel, get_requests: Callable[[range], DataFrame]
    ) -> DataFrame:
        """Compute the partial scores for this order and, recursively, all lower orders."""
        table = model.tables[level.order - 2]
        shard_func = partial(score_shard, level)
        waves = model.waves(level)
        results = union_all(
            run_wave(get_requests(wave).union(table), wave, shard_func)
            for wave in waves
        )
        if level.order == 2:
            return results
        backoff_requests = results.where(col("kind") == _LOOKUP_REQUESTS)
        return results.union(
            score_level(levels[level.order - 3], lambda _: backoff_requests)
        )

    partial_scores = score_level(
        levels[-1],
        lambda wave: map_messages(
            corpus, TOKENS, partial(build_initial_requests, wave)
        ),
    )
    block_messages = corpus.union(partial_scores).where(
        col("kind").isin(DOCS, _PARTIAL_SUMS)
    )
    return map_shards(block_messages, _aggregate_scores, _SCORES_SCHEMA)


def _aggregate_scores(_: int, block: pa.Table) -> pa.Table:
    doc_ids, is_null_id, is_training, n_tokens, n_known, unigram_bits = unpack_messages(
        block, DOCS, 6
    )
    quantized_scores = np.zeros(len(doc_ids), np.int64)
    np.add.at(quantized_scores, *unpack_messages(block, _PARTIAL_SUMS, 2))
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, mask=is_null_id > 0),
            "trained": is_training > 0,
            "n_tokens": n_tokens,
            "n_known": n_known,
            "unigram_score": unigram_bits.view(np.float64),
            "score": -quantized_scores * _LOG_QUANTIZATION_STEP,
        }
    )
