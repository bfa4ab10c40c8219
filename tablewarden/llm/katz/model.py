"""Data structures of a fitted model, and helpers shared by fitting and scoring."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewarden.llm.arrays import find
from tablewarden.llm.corpus import store
from tablewarden.llm.katz.tables import (
    Discounts,
    WordIdColumns,
    ShardLayout,
    compute_backoff_weights,
    hash_word_ids,
    compute_ngram_keys,
)
from tablewarden.llm.katz.vocabulary import Vocabulary, WordCounts
from tablewarden.llm.parcels import map_shards, unpack_messages
from tablewarden.llm.words import BLOCK_BYTES

# Message kinds stored in each order's table. Every record starts with word ids, followed by:
NGRAMS = "grams"  # the n-gram's count
HOT_NGRAMS = "hot"  # the n-gram's count, for a replica of a hot n-gram
CONTEXTS = "contexts"  # c(h), its reserved units, c(h'), and the units h' gives words seen after h


@dataclass(frozen=True)
class Sharding:
    """Partitioning settings. Neither affects the scores.

    Attributes:
        block_bytes: Approximate amount of text per block or shard, which bounds task size.
        waves: Number of sequential passes over the shards for orders above bigrams. Each wave
            rereads its input, but only one wave's shuffle files are on disk at a time.
    """

    block_bytes: int = BLOCK_BYTES
    waves: int = 3


DEFAULT_SHARDING = Sharding()


class NgramLevel(NamedTuple):
    """Metadata that tasks need for one n-gram `order`: its shard layout and discounts."""

    order: int
    layout: ShardLayout
    discounts: Discounts = Discounts()


class UnigramModel(NamedTuple):
    """The lowest-order model, which terminates every backoff chain."""

    counts: WordCounts
    discounts: Discounts
    total: int
    spare: int

    def kept(self, ids: np.ndarray) -> np.ndarray:
        """Return discounted counts in fixed-point units. Unknown words get all the reserved mass."""
        counts = self.counts.of(ids)
        return np.where(counts > 0, self.discounts.kept(counts), self.spare)

    @property
    def start_id(self) -> int:
        """The start-of-text sentinel, an unused id between the known and unknown word ids."""
        return self.counts.n_words


class KatzModel(NamedTuple):
    """A fitted model, with one level and one message table per order from bigrams upwards."""

    vocabulary: Vocabulary
    unigrams: UnigramModel
    levels: list[NgramLevel]
    tables: list[DataFrame]
    sharding: Sharding

    def waves(self, level: NgramLevel) -> list[range]:
        """Return the shard range of each wave. Bigrams are few enough to fit in a single wave."""
        n_shards = level.layout.shards
        shards_per_wave = math.ceil(
            n_shards / (self.sharding.waves if level.order > 2 else 1)
        )
        return [
            range(start, start + shards_per_wave)
            for start in range(0, n_shards, shards_per_wave)
        ]


def lookup_ngrams(
    messages: pa.Table, level: NgramLevel, ngrams: WordIdColumns
) -> tuple[np.ndarray, ...]:
    """Look up n-grams in a single shard.

    Returns:
        Each n-gram's discounted count in fixed-point units (0 if unseen), its context's total
        count, and its context's backoff weight.
    """
    *known_ngrams, counts = np.hstack(
        [
            unpack_messages(messages, kind, level.order + 1)
            for kind in (NGRAMS, HOT_NGRAMS)
        ]
    )
    *context_ids, totals, reserved, lower_totals, lower_discounted = unpack_messages(
        messages, CONTEXTS, level.order + 3
    )
    weights = compute_backoff_weights(totals, reserved, lower_totals, lower_discounted)
    context_keys, ngram_keys = compute_ngram_keys(ngrams)
    discounted = np.append(level.discounts.kept(counts), 0)[
        find(hash_word_ids(known_ngrams), ngram_keys)
    ]
    # An unseen context gets a backoff weight of 1, passing all its mass to the lower order.
    context_rows = find(hash_word_ids(context_ids), context_keys)
    return (
        discounted,
        np.append(totals, 1)[context_rows],
        np.append(weights, 1.0)[context_rows],
    )


def build_ngrams(
    ids: np.ndarray, rows: np.ndarray, order: int, start_id: int
) -> WordIdColumns:
    """Build the n-gram ending at each token, left-padding every text with `start_id`."""
    positions = np.arange(len(ids)) + rows * (order - 1)
    padded = np.full(positions.max(initial=0) + order, start_id)
    padded[positions + order - 1] = ids
    return [*(padded[shift:][positions] for shift in range(order - 1)), ids]


def take(columns: WordIdColumns, rows: np.ndarray) -> list[np.ndarray]:
    """Select the given rows from every column."""
    return [column[rows] for column in columns]


def select_wave_rows(shards: np.ndarray, wave: range) -> np.ndarray:
    """Return the indices of the rows whose target shard is in the wave."""
    return np.flatnonzero((shards >= wave.start) & (shards < wave.stop))


def run_wave(
    messages: DataFrame, wave: range, shard_func: Callable[[int, pa.Table], pa.Table]
) -> DataFrame:
    """Apply `shard_func` to each shard in the wave and materialize the result."""
    return store(
        map_shards(messages.where(col("shard").between(wave[0], wave[-1])), shard_func)
    )
