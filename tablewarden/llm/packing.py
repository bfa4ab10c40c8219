"""Best-fit decreasing bin packing of documents into training sequences of several allowed lengths.

Document pieces are placed longest first, each into the open sequence with the tightest fit. If none
has room, a new sequence is opened at the length with the lowest cost per token. Finally, each
sequence is shrunk to the cheapest length that holds its contents.

Best fit is sequential, so pieces are hash-partitioned into bounded shards that are packed in
parallel. Each shard is a random sample of the lengths and wastes about one extra sequence compared
with a single global run. Skew in sources or lengths cannot overload a shard.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from types import MappingProxyType

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    expr,
    flatten,
    lit,
    pmod,
    xxhash64,
)

from tablewarden.llm.corpus import store

_PLACEMENTS_SCHEMA = (
    "doc_id long, token_start long, n_tokens long, "
    "bin_id long, bin_offset long, bin_tokens long, bin_capacity long"
)
_BIN_BITS = 24


def training_cost(
    capacity: int, overhead: float = 64, attention_span: float = 131_072
) -> float:
    """Estimate a sequence's cost in tokens: fixed overhead, length and quadratic attention."""
    return overhead + capacity + capacity**2 / attention_span


DEFAULT_COSTS = MappingProxyType(
    {n: training_cost(n) for n in (512, 1024, 2048, 4096, 8192)}
)


def pack_documents(
    docs: DataFrame,
    length: Column,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pieces_per_shard: int = 4096,
) -> DataFrame:
    """Assign every token of every document to exactly one sequence (bin).

    A document is split only if it exceeds the largest capacity. Documents with a null or
    non-positive length produce no rows. Rows with a null or duplicate `doc_id` are packed normally,
    and other columns are ignored. Length ties are broken by `doc_id`, so the result is independent
    of input order and partitioning.

    Args:
        length: the document's token count, from any tokenizer.
        costs: maps each allowed capacity to the cost of one sequence of that length.
        pieces_per_shard: approximate number of pieces packed in each shard.

    Returns:
        One row per piece. The `n_tokens` tokens of `doc_id` starting at `token_start` are placed at
        `bin_offset` in `bin_id`, which uses `bin_tokens` of its `bin_capacity`.
    """
    if not costs or min(costs) < 1:
        raise ValueError("At least one capacity is needed, and all must be positive")
    costs, max_capacity = dict(costs), max(costs)
    lengths_df = docs.select(
        col("doc_id").cast("long"), length.cast("long").alias("length")
    )
    counts_df = store(lengths_df.groupBy("doc_id", "length").count()).where(
        "length > 0"
    )
    pieces = counts_df.selectExpr(
        "doc_id",
        "length",
        "count",
        f"explode(sequence(0L, length - 1, {max_capacity}L)) AS token_start",
    ).selectExpr(
        "doc_id",
        "token_start",
        f"least(length - token_start, {max_capacity}) AS n_tokens",
        "explode(sequence(1L, count)) AS copy",
    )
    num_shards = max(1, math.ceil(pieces.count() / pieces_per_shard))
    shard = pmod(xxhash64(*pieces.columns), lit(num_shards)).alias("shard")

    def pack_shard(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("token_start", "ascending"),
        ]
        table = table.select(["doc_id", "token_start", "n_tokens"]).sort_by(sort_keys)
        bins, offsets, loads = pack_best_fit(table["n_tokens"].to_pylist(), costs)
        capacities = [find_cheapest_capacity(load, costs) for load in loads]
        bin_columns = {
            "bin_id": [key[0].as_py() << _BIN_BITS | bin_idx for bin_idx in bins],
            "bin_offset": offsets,
            "bin_tokens": [loads[bin_idx] for bin_idx in bins],
            "bin_capacity": [capacities[bin_idx] for bin_idx in bins],
        }
        for name, values in bin_columns.items():
            table = table.append_column(name, pa.array(values, pa.int64()))
        return table

    return (
        pieces.select("*", shard)
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENTS_SCHEMA)
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack `sizes` in the given order. Return each item's bin and offset, and each bin's load."""
    bins, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        if (best_fit_idx := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free_space, bin_idx = open_bins.pop(best_fit_idx)
        else:
            # Amortize cost only over space the remaining pieces can fill, so final bins are smaller.
            candidates = (
                (costs[n] / min(n, remaining_tokens), n) for n in costs if n >= size
            )
            free_space = min(candidates)[1]
            bin_idx = len(loads)
            loads.append(0)
        bins.append(bin_idx)
        offsets.append(loads[bin_idx])
        loads[bin_idx] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_idx))
    return bins, offsets, loads


def find_cheapest_capacity(load: int, costs: Mapping[int, float]) -> int:
    """Return the lowest-cost capacity that fits `load` tokens."""
    return min(
        (cost, capacity) for capacity, cost in costs.items() if capacity >= load
    )[1]


def build_sequences(
    placements: DataFrame, tokenized: DataFrame, pad_token: Column
) -> DataFrame:
    """Assemble packed sequences from `tokenized`, which has one `tokens` array per `doc_id`.

    Returns `bin_id`, its `tokens` padded to capacity, and the `piece_starts` offsets at which the
    attention mask should reset. Each group is one bin, so it never exceeds the largest capacity.
    """
    pieces = placements.join(tokenized.select("doc_id", "tokens"), "doc_id").selectExpr(
        "bin_id",
        "bin_capacity - bin_tokens AS room",
        "struct(bin_offset, slice(tokens, int(token_start) + 1, int(n_tokens)) AS tokens) AS piece",
    )
    bins = pieces.groupBy("bin_id", "room").agg(
        expr("sort_array(collect_list(piece)) AS pieces")
    )
    padding = array_repeat(pad_token, col("room").cast("int"))
    return bins.select(
        "bin_id",
        concat(flatten("pieces.tokens"), padding).alias("tokens"),
        col("pieces.bin_offset").alias("piece_starts"),
    )
