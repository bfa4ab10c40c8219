"""Skew-aware lookup joins, for data where a single key may account for a third of the rows.

Adaptive query execution (AQE) can also split a hot key, but it measures compressed bytes, so it
misses skew in repetitive rows, and it skips a join if the next step relies on its partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tablewarden.session import get_shuffle_partitions

# A key is hot if it exceeds one share of the rows. A share is half a partition, capped at 1%.
_SHARES_PER_PARTITION = 2
_MIN_SHARES = 100
_SAMPLED_ROWS_PER_SHARE = 200

# Size estimates come from compressed files; arrays of repeated values are far larger in memory.
_COLLECTION_HEADROOM = 20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    to: str | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one or a few rows per key (inner, left, semi or anti).

    The lookup table is broadcast if it fits Spark's broadcast threshold. Otherwise the join is
    shuffled: each hot key is salted across as many partitions as its rows need, and the matching
    lookup rows are replicated for each salt.

    Args:
        on: the join key columns. They must use binary comparison, not a collation.
        to: the name of a single join key in `lookup_df`, if it differs. It is kept in the result.
        keys_from: a cheaper DataFrame to sample for hot keys, such as the source table of `df`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    condition = col(keys[0]) == col(to) if to else keys
    has_collections = any(
        "array<" in dtype or "map<" in dtype for _, dtype in lookup_df.dtypes
    )
    if _fits_broadcast(lookup_df, _COLLECTION_HEADROOM if has_collections else 1):
        return df.join(broadcast(lookup_df), condition, how)
    if has_collections:
        lookup_df = lookup_df.hint("merge")
    if not (
        hot_hashes := _find_skewed_key_hashes(
            df if keys_from is None else keys_from, keys
        )
    ):
        return df.join(lookup_df, condition, how)

    def get_salt_count(columns: Sequence[str]) -> Column:
        cast_keys = (
            col(name).cast(df.schema[key].dataType) for name, key in zip(columns, keys)
        )
        key_hash = xxhash64(*cast_keys)
        return coalesce(
            *(when(key_hash.isin(hot_hashes[count]), count) for count in hot_hashes),
            lit(1),
        )

    # Salt by source partition ID because, unlike a random number, it is stable across task retries.
    salted_df = df.withColumn("_salt", spark_partition_id() % get_salt_count(keys))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), get_salt_count([to] if to else keys) - 1))
    )
    salted_condition = (
        condition & (salted_df["_salt"] == replicated_df["_salt"])
        if to
        else [*keys, "_salt"]
    )
    return salted_df.join(replicated_df, salted_condition, how).drop("_salt")


def with_membership_flag(
    df: DataFrame,
    column: str,
    values_df: DataFrame,
    output_col: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean `output_col` indicating whether the value of `column` is in `values_df`.

    `values_df` must have a single column with no duplicates.
    """
    joined_df = lookup_join(
        df, values_df.toDF(output_col), column, to=output_col, keys_from=keys_from
    )
    return joined_df.withColumn(output_col, isnotnull(output_col))


def _fits_broadcast(df: DataFrame, headroom: int) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() * headroom
        <= threshold
    )


def _find_skewed_key_hashes(df: DataFrame, keys: Sequence[str]) -> dict[int, list[int]]:
    """Return the hashes of hot keys, grouped by the number of salts they need (a power of four).

    There are fewer hot keys than shares. They are detected by sampling, and sampling errors affect
    performance but never the result.
    """
    num_shares = max(
        _MIN_SHARES, _SHARES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    row_count = max(df.count(), 1)
    sample_size = min(row_count, _SAMPLED_ROWS_PER_SHARE * num_shares)
    rows_per_share = max(sample_size / num_shares, 1)
    sample_df = df.select(xxhash64(*keys).alias("key_hash")).sample(
        sample_size / row_count, seed=0
    )
    hot_hashes = defaultdict(list)
    for key_hash, count in (
        sample_df.groupBy("key_hash")
        .count()
        .where(f"count > {rows_per_share}")
        .collect()
    ):
        hot_hashes[4 ** math.ceil(math.log(count / rows_per_share, 4))].append(key_hash)
    return hot_hashes
