"""Resample a corpus to target shares of sources, languages and topics using only Spark SQL.

Token counts are aggregated per cell, i.e. per combination of dimension values. Iterative
proportional fitting (raking) then fits a weight per cell: for each dimension in turn, the weights
of each value are rescaled so that its token count meets the target. A weight is the expected number
of times a document from that cell appears in the mixture, and documents are sampled accordingly.

The cells remain a distributed table, so this scales to millions of sources.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    struct,
    transform,
    try_divide,
    when,
)

from tablewarden.llm.corpus import store, deterministic_uniform, get_unique_column_name
from tablewarden.operators.joins import lookup_join
from tablewarden.sources.scratch import release_materialized

log = logging.getLogger(__name__)

# Lowercase keywords for coarse topic classification when a corpus has no topic column.
TOPIC_KEYWORDS = {
    "contact": ("@", "contact", "phone"),
    "legal": ("copyright", "license", "rights reserved"),
    "technical": ("function", "password", "server", "token"),
}
DEFAULT_TOPIC = "general"


@dataclass(frozen=True)
class MixtureTarget:
    """Target shares for the values of one dimension.

    Values listed in `shares` use the given share. All others, including null, use their corpus
    share raised to `exponent`: 1 preserves their proportions and 0 makes them uniform. The shares
    of the values present in the corpus are then normalized to sum to one.
    """

    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0


def classify_topic(keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS) -> Column:
    """Return the topic matching the most keywords in `text` (ties by name), or `DEFAULT_TOPIC`."""

    def find_best_topic(text: Column) -> Column:
        def negated_match_count(topic: str) -> Column:
            return -sum(
                text.contains(keyword).cast("int") for keyword in keywords[topic]
            )

        return array_min(
            array(*(struct(negated_match_count(name), lit(name)) for name in keywords))
        )

    # Bind the text to a lambda variable so it is lowercased once rather than once per keyword.
    best_matches = F.filter(
        transform(array(lower("text")), find_best_topic), lambda x: x["col1"] < 0
    )
    return coalesce(get(best_matches, 0)["col2"], lit(DEFAULT_TOPIC))


def fit_sampling_rates(
    docs: DataFrame,
    tokens: Column,
    targets: Mapping[str, MixtureTarget],
    budget: float = 0.5,
    max_rate: float = 1.0,
    tolerance: float = 1e-3,
    max_sweeps: int = 50,
) -> DataFrame:
    """Fit a sampling `rate` for each `cell`, a struct of the columns named in `targets`.

    Null is treated as a regular value. Null or negative `tokens` count as 0, and duplicate rows are
    counted separately. A value with too few tokens is capped at `max_rate` and misses its target;
    the other dimensions then meet their own targets using the remaining values.

    Args:
        budget: size of the mixture, as a multiple of the corpus token count.
        max_rate: maximum expected number of copies per document. Values above 1 allow upsampling.
        tolerance: stop once a sweep changes less than this fraction of the mixture's tokens.
        max_sweeps: stop with a warning if the fit has not converged after this many sweeps.
    """
    cell = struct(*targets).alias("cell")
    cells = store(
        docs.groupBy(cell).agg(F.sum(greatest(tokens, lit(0))).alias("tokens"))
    )
    total_tokens = cells.agg(F.sum("tokens")).first()[0] or 0
    rate = least("weight", lit(float(max_rate)))

    weights = cells.withColumn("weight", lit(float(budget)))
    for i, (dimension, target) in enumerate(targets.items()):
        token_targets = _compute_token_targets(
            cells, dimension, target, total_tokens, budget
        ).toDF("value", f"goal_{i}")
        weights = lookup_join(
            weights.select("*", _null_safe_dimension_key(dimension)),
            token_targets,
            "value",
        ).drop("value")

    for _ in range(max_sweeps):
        for i, dimension in enumerate(targets):
            input_df = weights if i else weights.withColumn("rate_before", rate)
            previous = weights
            weights = store(_rescale_weights(input_df, dimension, f"goal_{i}", rate))
            release_materialized(previous)
        token_delta = weights.agg(
            F.sum(col("tokens") * F.abs(rate - col("rate_before")))
        ).first()[0]
        if (token_delta or 0) <= tolerance * budget * total_tokens:
            break
    else:
        log.warning("The targets were not met within %d sweeps", max_sweeps)
    return weights.select("cell", "tokens", rate.alias("rate"))


def with_sample_counts(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add or overwrite each document's sampling `rate` and number of sampled `copies`.

    The random value depends only on `doc_id` and the seed, so rows with the same id, or a null id,
    share it. Documents whose cell has no rate get zero copies.
    """
    rate_col = get_unique_column_name(docs, "fitted")
    sample_columns = {"rate": col(rate_col), "copies": _num_copies(rate_col, seed)}
    return (
        _with_sampling_rate(docs, rates, rate_col, {})
        .withColumns(sample_columns)
        .drop(rate_col)
    )


def sample_mixture(
    docs: DataFrame, rates: DataFrame, seed: int = 0, **derived: Column
) -> DataFrame:
    """Return each row of `docs` once per copy, as computed by `with_sample_counts`.

    `derived` supplies expressions for dimensions missing from `docs`.
    """
    rate_col = get_unique_column_name(docs, "fitted")
    repeats = explode(array_repeat(lit(0), _num_copies(rate_col, seed).cast("int")))
    return (
        _with_sampling_rate(docs, rates, rate_col, derived)
        .withColumn(rate_col, repeats)
        .drop(rate_col)
    )


def _with_sampling_rate(
    docs: DataFrame, rates: DataFrame, rate_col: str, derived: Mapping[str, Column]
) -> DataFrame:
    cell_col = get_unique_column_name(docs, "cell")
    dimensions = rates.schema["cell"].dataType.names
    values = (
        derived.get(dimension, col(dimension)).alias(dimension)
        for dimension in dimensions
    )
    keyed_df = docs.withColumn(cell_col, struct(*values))
    joined_df = lookup_join(
        keyed_df, rates.select("cell", "rate").toDF(cell_col, rate_col), cell_col
    ).drop(cell_col)
    return joined_df.withColumn(rate_col, coalesce(rate_col, lit(0.0)))


def _num_copies(rate_col: str, seed: int) -> Column:
    return floor(col(rate_col) + deterministic_uniform("doc_id", seed=seed))


def _compute_token_targets(
    cells: DataFrame,
    dimension: str,
    target: MixtureTarget,
    total_tokens: int,
    budget: float,
) -> DataFrame:
    """Compute the target token count for each value of a dimension."""
    default_share = F.pow(col("tokens") / max(total_tokens, 1), target.exponent)
    explicit_shares = (
        when(col("value")[dimension] == key, share)
        for key, share in target.shares.items()
    )
    share = when(col("tokens") > 0, coalesce(*explicit_shares, default_share))
    value_totals = cells.groupBy(_null_safe_dimension_key(dimension)).agg(
        F.sum("tokens").alias("tokens")
    )
    target_tokens = try_divide(
        share * (budget * total_tokens), value_totals.select(F.sum(share)).scalar()
    )
    return store(value_totals.select("value", target_tokens.alias("goal")))


def _rescale_weights(
    weights: DataFrame, dimension: str, target_col: str, rate: Column
) -> DataFrame:
    """Scale each value's weights by the ratio of its target to its current expected token count."""
    keyed_df = weights.select("*", _null_safe_dimension_key(dimension))
    factor = coalesce(
        try_divide(F.max(target_col), F.sum(col("tokens") * rate)), lit(1.0)
    )
    factors = keyed_df.groupBy("value").agg(factor.alias("factor"))
    scaled_df = keyed_df.join(factors, "value").withColumn(
        "weight", expr("weight * factor")
    )
    return scaled_df.select(*weights.columns)


def _null_safe_dimension_key(dimension: str) -> Column:
    """Wrap one dimension of the cell in a struct to make a null-safe join key."""
    return struct(col("cell")[dimension].alias(dimension)).alias("value")
