"""A mergeable quantile sketch stored as DataFrame rows: DDSketch (Masson, Rim and Lee, 2019).

Values are assigned to buckets whose bounds grow by a fixed factor, and a sketch is the count per
bucket. Merging sums the counts, so sketches are partially aggregated before the shuffle, finer
groups roll up into coarser ones, and results don't depend on row order.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    log,
    sort_array,
    struct,
    when,
)

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_MIN_POSITIVE_VALUE = 1e-9
_ZERO_BUCKET = math.floor(math.log(_MIN_POSITIVE_VALUE, _BUCKET_GROWTH_FACTOR))


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of the non-negative `value_col` per key, as `bucket` and `n` rows. Skips nulls."""
    bucket = when(
        col(value_col) > _MIN_POSITIVE_VALUE,
        ceil(log(_BUCKET_GROWTH_FACTOR, value_col)),
    ).otherwise(_ZERO_BUCKET)
    non_null_df = df.where(isnotnull(value_col))
    return non_null_df.groupBy(*keys, bucket.alias("bucket")).agg(count("*").alias("n"))


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches that have the same values for `keys`."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return, per key, the value count `n` and one named quantile column per probability.

    The quantile for probability p is the smallest value with a cumulative frequency of at least p,
    within the relative error. Each sketch is collected into one row, which is safe because it has
    at most a few thousand buckets.
    """
    buckets = sort_array(collect_list(struct("bucket", "n"))).alias("buckets")
    collected_df = sketches_df.groupBy(*keys).agg(F.sum("n").alias("n"), buckets)
    return collected_df.select(
        *keys,
        "n",
        *(_quantile_value(p).alias(name) for name, p in probabilities.items()),
    )


def _quantile_value(probability: float) -> Column:
    """Return the value of the first bucket whose cumulative count reaches `probability` * `n`."""
    initial_sql = f"struct({_ZERO_BUCKET}L AS bucket, 0L AS n)"
    merge_sql = f"if(done.n / n < {probability}, struct(next.bucket, done.n + next.n AS n), done)"
    bucket = expr(
        f"aggregate(buckets, {initial_sql}, (done, next) -> {merge_sql}).bucket"
    )
    return when(
        bucket > _ZERO_BUCKET,
        2 * _BUCKET_GROWTH_FACTOR**bucket / (_BUCKET_GROWTH_FACTOR + 1),
    ).otherwise(0.0)
