"""Discounting and shard assignment for the n-gram table of a single order."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from tablewarden.llm.arrays import (
    assign_hash_buckets,
    find_known_hashes,
    rank_within_runs,
)

# Discounted counts are fixed-point integers in units of 1 / UNITS_PER_COUNT. This keeps their sums
# exact in any order, as well as the small mass that a context reserves for unseen words.
UNITS_PER_COUNT = 1 << 16

# A multiplier with good spectral properties (Steele and Vigna, 2022).
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)

WordIdColumns = Sequence[np.ndarray]


def hash_word_ids(ids: WordIdColumns) -> np.ndarray:
    """Compute a 64-bit hash per row from one or more word id columns."""
    return reduce(_extend_keys, ids, _HASH_MULTIPLIER)


def compute_ngram_keys(ngrams: WordIdColumns) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash keys of the contexts and of the full n-grams."""
    context_keys = hash_word_ids(ngrams[:-1])
    return context_keys, _extend_keys(context_keys, ngrams[-1])


def argsort_for_compression(ids: WordIdColumns) -> np.ndarray:
    """Return indices that sort rows with common prefixes together, for better compression."""
    bits_per_column = 63 // len(ids)
    sort_keys = np.zeros(len(ids[0]), np.int64)
    for column in ids:
        sort_keys = sort_keys << bits_per_column | np.minimum(
            column, (1 << bits_per_column) - 1
        )
    return np.argsort(sort_keys)


class Discounts(NamedTuple):
    """Discount table, where `lost[r]` is the number of units subtracted from a count of r.

    The last entry is 0 and applies to all higher counts.
    """

    lost: np.ndarray = np.zeros(1, np.int64)

    @classmethod
    def good_turing(
        cls, count_of_counts: Mapping[int, int], discount_up_to: int
    ) -> "Discounts":
        """Compute Katz (1987) discounts from the number of n-grams that have each count.

        A count is left undiscounted if the statistics are too noisy to give a factor in (0, 1).
        """
        discount_units = np.zeros(discount_up_to + 2, np.int64)
        cutoff_ratio = (
            (discount_up_to + 1)
            * count_of_counts.get(discount_up_to + 1, 0)
            / count_of_counts[1]
            if count_of_counts.get(1)
            else 1
        )
        for count in range(1, discount_up_to + 1):
            if count_of_counts.get(count) and cutoff_ratio < 1:
                turing_ratio = (
                    (count + 1)
                    * count_of_counts.get(count + 1, 0)
                    / (count * count_of_counts[count])
                )
                if (
                    0
                    < (factor := (turing_ratio - cutoff_ratio) / (1 - cutoff_ratio))
                    < 1
                ):
                    discount_units[count] = count * UNITS_PER_COUNT - max(
                        1, round(factor * count * UNITS_PER_COUNT)
                    )
        return cls(discount_units)

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts in fixed-point units."""
        return (
            counts * UNITS_PER_COUNT - self.lost[np.minimum(counts, len(self.lost) - 1)]
        )


def reserve_mass(
    totals: np.ndarray, reserved: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a pseudocount to contexts with no reserved mass, so no word has zero probability."""
    return totals + (reserved == 0), np.where(reserved == 0, UNITS_PER_COUNT, reserved)


def compute_backoff_weights(
    totals: np.ndarray,
    reserved: np.ndarray,
    lower_totals: np.ndarray,
    lower_discounted: np.ndarray,
) -> np.ndarray:
    """Divide each context's reserved mass by the lower-order mass of its unseen words."""
    return (reserved / totals) / (
        (lower_totals * UNITS_PER_COUNT - lower_discounted) / lower_totals
    )


class Hot(NamedTuple):
    """The `keys` of very frequent n-grams and the number of shards each is spread across."""

    keys: np.ndarray = np.empty(0, np.uint64)
    spreads: np.ndarray = np.empty(0, np.int64)

    @classmethod
    def of(
        cls,
        ngrams: WordIdColumns,
        counts: np.ndarray,
        tokens_per_shard: int,
        n_shards: int,
    ) -> "Hot":
        """Allocate each n-gram one shard per `tokens_per_shard` occurrences, up to `n_shards`."""
        keys, first_rows = np.unique(hash_word_ids(ngrams), return_index=True)
        return cls(
            keys, (counts[first_rows] // tokens_per_shard + 1).clip(max=n_shards)
        )

    def spread(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of shards for each key, which is 1 unless the key is hot."""
        shard_counts = np.ones(len(keys), np.int64)
        hot_rows, hot_indices = find_known_hashes(self.keys, keys)
        shard_counts[hot_rows] = self.spreads[hot_indices]
        return shard_counts


class ShardLayout(NamedTuple):
    """Skew-aware hash partitioning of n-grams by context.

    An n-gram is stored in its context's home shard unless the context is in `hot_contexts`. The
    n-grams of a hot context are hashed across consecutive shards starting at its home shard, and the
    context's weights are replicated to each of them. The `hot_grams` are replicated to some of those
    shards, and any replica can serve a lookup. Each shard allocated to a hot key represents a fixed
    share of all tokens, so both hot-key lists and all replicas total only a few entries per shard.
    """

    shards: int
    hot_contexts: Hot
    hot_grams: Hot = Hot()

    def home(self, context_keys: np.ndarray) -> np.ndarray:
        """Return the home (first) shard of each context."""
        return assign_hash_buckets(context_keys, self.shards)

    def route(
        self,
        context_keys: np.ndarray,
        ngram_keys: np.ndarray,
        copy: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each n-gram's shard. `copy` is an arbitrary salt that picks a hot n-gram's replica."""
        shards = self.home(context_keys)
        hot_rows, hot_indices = find_known_hashes(self.hot_contexts.keys, context_keys)
        offsets = assign_hash_buckets(ngram_keys[hot_rows], 1 << 31)
        if copy is not None:
            offsets += copy[hot_rows] % self.hot_grams.spread(ngram_keys[hot_rows])
        shards[hot_rows] = (
            shards[hot_rows] + offsets % self.hot_contexts.spreads[hot_indices]
        ) % self.shards
        return shards

    def context_copies(self, context_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and target shard of every replica of each context."""
        replica_counts = self.hot_contexts.spread(context_keys)
        rows = np.repeat(np.arange(len(context_keys)), replica_counts)
        return (
            rows,
            (self.home(context_keys)[rows] + rank_within_runs(replica_counts))
            % self.shards,
        )

    def gram_copies(
        self, context_keys: np.ndarray, ngram_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and target shard of every replica of each n-gram."""
        replica_counts = self.hot_grams.spread(ngram_keys)
        rows = np.repeat(np.arange(len(ngram_keys)), replica_counts)
        return rows, self.route(
            context_keys[rows], ngram_keys[rows], rank_within_runs(replica_counts)
        )


def _extend_keys(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Update each sequence's hash key with one more word id."""
    extended = keys + ids.view(np.uint64)
    extended *= _HASH_MULTIPLIER
    extended ^= extended >> np.uint64(32)
    return extended
