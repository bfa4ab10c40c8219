"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are hash-partitioned into blocks, and a task scores one tile: a query block
against a candidate block. Scores are never materialized or shuffled. Instead, each pass aggregates
a histogram per query over all tiles and narrows the query's score range to the bin containing its
k-th highest score. Once that cutoff is found, a final pass selects the candidates that reach it.
Integer vectors guarantee that every pass computes identical scores.

The total work is O(queries * candidates), but a task's memory depends only on the block sizes.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    expr,
    floor,
    lit,
    row_number,
    transform,
    when,
)

from tablewarden.frames import union_all
from tablewarden.llm.corpus import store
from tablewarden.session import get_shuffle_partitions

# Up to this squared norm, every score and the width of every score range fits in a long.
MAX_SQUARED_NORM = 2.0**61

_MAX_EXACT_DOUBLE_INT = 2**53


@dataclass(frozen=True)
class TilingConfig:
    """The approximate number of `queries` and `candidates` per tile, and of `bins` per histogram."""

    queries: int = 1024
    candidates: int = 2048
    bins: int = 256


DEFAULT_TILING_CONFIG = TilingConfig()


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), or to null if that doesn't fit in a long."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(embedding, quantize_component)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    tiling: TilingConfig = DEFAULT_TILING_CONFIG,
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query, excluding those with the query's own ID.

    Both DataFrames need a long `vec_id` and an integer array `vector`; other columns are ignored. A
    row is skipped if its ID, its vector or any component is null, or if its squared norm exceeds
    `MAX_SQUARED_NORM`. Shorter vectors are treated as zero-padded. Duplicate candidates are ranked
    separately, whereas queries are deduplicated by ID, keeping the smallest vector.

    Returns:
        `query_id`, 1-based `rank`, `vec_id` and `score`. Ties are broken by ascending `vec_id`.
    """
    if k < 1 or tiling.bins < 2:
        raise ValueError("The search needs k of at least 1 and at least two bins")
    candidates = store(_filter_valid_vectors(candidates))
    n_candidates, max_norm = candidates.selectExpr(
        "count(*)", "coalesce(max(norm), 0D)"
    ).first()
    n_candidate_blocks = max(1, math.ceil(n_candidates / tiling.candidates))

    # A query's k-th score is in [`low`, `high`], and `wanted` is the number of results needed from that range.
    queries_df = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(expr("min(struct(vector, norm)) AS query"))
    )
    score_bound = ceil(col("query.norm") * max_norm * 1.001)
    initial_state = {
        "low": -score_bound,
        "high": score_bound,
        "wanted": lit(k).cast("long"),
        "done": lit(False),
    }
    queries_df = queries_df.withColumns(initial_state).selectExpr(
        "vec_id AS query_id", "query.vector", *initial_state
    )
    pending_df = store(queries_df)

    def map_tiles(
        df: DataFrame, n_rows: int, kernel: Callable, schema: str
    ) -> DataFrame:
        n_query_blocks = max(1, math.ceil(n_rows / tiling.queries))
        n_partitions = min(
            n_query_blocks * n_candidate_blocks, get_shuffle_partitions(df.sparkSession)
        )
        tile_keys = ["query_block", "candidate_block"]
        left = _replicate_across_blocks(
            df, "query_id", *tile_keys, n_query_blocks, n_candidate_blocks
        )
        right = _replicate_across_blocks(
            candidates,
            "vec_id",
            *reversed(tile_keys),
            n_candidate_blocks,
            n_query_blocks,
        )
        left, right = (
            side.repartition(n_partitions, *tile_keys).groupBy(*tile_keys)
            for side in (left, right)
        )
        return left.cogroup(right).applyInArrow(
            lambda query_block, candidate_block: kernel(query_block, candidate_block),
            schema,
        )

    n_queries = n_pending = pending_df.count()
    converged_dfs = [pending_df.where("done")]
    while n_pending:
        compute_histograms = partial(_compute_score_histograms, bins=tiling.bins)
        bin_counts_df = map_tiles(
            pending_df, n_pending, compute_histograms, "query_id long, bin long, n long"
        )
        narrowed_df = store(
            _narrow_score_ranges(pending_df, bin_counts_df, tiling.bins)
        )
        converged_dfs.append(narrowed_df.where("done"))
        pending_df = narrowed_df.where("NOT done")
        n_pending = pending_df.count()

    schema = "query_id long, vec_id long, score long"
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_candidates_df = map_tiles(
        union_all(converged_dfs), n_queries, _select_top_candidates, schema
    )
    return top_candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(f"rank <= {k}")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm_sql = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    return df.selectExpr(
        "bigint(vec_id)",
        "cast(vector AS array<long>)",
        f"sqrt({squared_norm_sql}) AS norm",
    ).where(f"vec_id IS NOT NULL AND norm <= {math.sqrt(MAX_SQUARED_NORM)}")


def _replicate_across_blocks(
    df: DataFrame,
    key_col: str,
    block_col: str,
    other_block_col: str,
    n_blocks: int,
    n_other_blocks: int,
) -> DataFrame:
    """Hash each row into one block and replicate it for every block on the other side."""
    return df.selectExpr(
        "*",
        f"pmod(xxhash64({key_col}), {n_blocks}) AS {block_col}",
        f"explode(sequence(0L, {n_other_blocks - 1}L)) AS {other_block_col}",
    )


def _narrow_score_ranges(
    queries: DataFrame, bin_counts_df: DataFrame, bins: int
) -> DataFrame:
    """Narrow each query's score range to the lowest bin that still contains a top-k result."""
    descending_window = Window.partitionBy("query_id").orderBy(desc("bin"))
    histograms_df = bin_counts_df.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
    cumulative_df = histograms_df.withColumn(
        "above", F.sum("n").over(descending_window) - col("n")
    )
    collected_df = cumulative_df.groupBy("query_id").agg(
        expr("collect_list(struct(bin, n, above)) AS steps")
    )
    return (
        queries.join(collected_df, "query_id")
        .withColumn(
            "step", expr("array_min(filter(steps, step -> step.above < wanted))")
        )
        .withColumn("width", expr(f"(high - low) DIV {bins} + 1"))
        .selectExpr(
            "query_id",
            "vector",
            "low + step.bin * width AS low",
            "least(high, low + (step.bin + 1) * width - 1) AS high",
            "wanted - step.above AS wanted",
            "width = 1 OR step.above + step.n <= wanted AS done",
        )
    )


def _compute_score_histograms(
    queries: pa.Table, candidates: pa.Table, bins: int
) -> pa.Table:
    scores, low, high, n_needed = _score_tile(queries, candidates)
    in_range = (scores >= low) & (scores <= high)
    bin_indices = (scores.clip(low, high) - low) // ((high - low) // bins + 1)
    bin_indices += bins * np.arange(len(queries))[:, None]
    counts = np.bincount(bin_indices[in_range], minlength=bins * len(queries)).reshape(
        -1, bins
    )

    # Prune bins that can't contain the k-th score because this tile alone has enough higher scores.
    n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bin_ids = np.nonzero((counts > 0) & (n_above < n_needed))
    columns = [queries["query_id"].take(rows), bin_ids, counts[rows, bin_ids]]
    return pa.table(columns, ["query_id", "bin", "n"])


def _select_top_candidates(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    scores, low, high, n_needed = _score_tile(queries, candidates)
    # Ties at the cutoff are broken by ID, so only the `n_needed` smallest IDs can be in the top k.
    is_tied = (scores >= low) & (scores <= high)
    rows, columns = np.nonzero(
        (scores > high) | (is_tied & (is_tied.cumsum(axis=1) <= n_needed))
    )
    ids = [queries["query_id"].take(rows), candidates["vec_id"].take(columns)]
    return pa.table([*ids, scores[rows, columns]], ["query_id", "vec_id", "score"])


def _score_tile(queries: pa.Table, candidates: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the score matrix and the queries' `low`, `high` and `wanted` as column vectors.

    Self-matches get the minimum int64 score, so they fall below every score range.
    """
    left = _to_matrix(queries)
    right = _to_matrix(candidates)
    n_dims = min(left.shape[1], right.shape[1])
    score_bound = (
        n_dims * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    )
    dtype = np.float64 if score_bound < _MAX_EXACT_DOUBLE_INT else np.int64
    scores = (
        left[:, :n_dims].astype(dtype) @ right[:, :n_dims].astype(dtype).T
    ).astype(np.int64)
    is_self_match = np.equal.outer(
        queries["query_id"].to_numpy(), candidates["vec_id"].to_numpy()
    )
    scores[is_self_match] = np.iinfo(np.int64).min
    return scores, *(
        queries[name].to_numpy()[:, None] for name in ("low", "high", "wanted")
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    )
    return matrix
