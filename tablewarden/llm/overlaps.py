"""Compare sets that share a posting list, one pair of size-bounded tiles at a time.

Sets that share posting lists tend to be assigned to the same tile. Posting lists are aggregated to
tile level, and each candidate pair of tiles is compared once, in a single task. This avoids n * n
rows for a list of n sets, and skips tile pairs already known to be in the same connected component.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from tablewarden.llm.corpus import store
from tablewarden.operators.joins import lookup_join

# Target shingles per tile. Small sets get a minimum weight, which also bounds the sets per tile.
TILE_SHINGLES = 1 << 18
_MIN_SET_WEIGHT = 512
_LISTS_PER_BATCH = 4096


def compare_in_tiles(
    sets: DataFrame, postings: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Compare at least all pairs of sets that share a posting list but not a known `component`.

    Returns:
        One row per tile pair and `set_id` with a match in that pair. `root` is the smallest set id
        reachable within the tile pair, and `links` is the number of documents matched there.
    """
    tiles = _assign_tiles(postings, tile_shingles)
    tile_pairs = store(
        _find_tile_pairs(lookup_join(postings, tiles, "set_id", "inner"))
    )
    members = store(
        sets.join(tiles, "set_id").select("tile", "set_id", "size", "copies", "shared")
    )
    exploded_pairs = tile_pairs.selectExpr(
        "*", "explode(array_distinct(array(first, second))) AS tile"
    )

    def compare_tile_pair(key: tuple[pa.Scalar, pa.Scalar], rows: pa.Table) -> pa.Table:
        left, right = (rows.filter(pc.equal(rows["tile"], tile)) for tile in key)
        overlap = count_overlaps(
            left["shared"].combine_chunks(), right["shared"].combine_chunks()
        )
        union = (
            np.add.outer(left["size"].to_numpy(), right["size"].to_numpy()) - overlap
        )
        adjacency = overlap * threshold.denominator >= union * threshold.numerator
        if same_tile := key[0] == key[1]:
            np.fill_diagonal(adjacency, False)
        left_ids = left["set_id"].to_numpy()
        right_ids = right["set_id"].to_numpy()
        left_roots, right_roots = _propagate_min_ids(adjacency, left_ids, right_ids)
        result = np.array(
            [left_ids, left_roots, adjacency @ right["copies"].to_numpy()]
        )
        if not same_tile:
            result = np.hstack(
                [
                    result,
                    [right_ids, right_roots, left["copies"].to_numpy() @ adjacency],
                ]
            )
        return pa.table(list(result[:, result[2] > 0]), ["set_id", "root", "links"])

    grouped = lookup_join(exploded_pairs, members, "tile", "inner").groupBy(
        "first", "second"
    )
    return grouped.applyInArrow(compare_tile_pair, "set_id long, root long, links long")


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Count the posting lists shared by each pair of left and right sets.

    Lists present on both sides are processed in batches, as a product of binary matrices.
    """
    shingles = np.concatenate([left.flatten().to_numpy(), right.flatten().to_numpy()])
    distinct, list_ids = np.unique(shingles, return_inverse=True)
    sides = np.split(list_ids, [len(left.flatten())])
    is_shared = np.logical_and(
        *(np.bincount(side, minlength=len(distinct)) for side in sides)
    )
    column_indices = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    num_shared = int(is_shared.sum())
    postings = [
        (len(sets), pc.list_parent_indices(sets).to_numpy(), column_indices[side])
        for sets, side in zip((left, right), sides, strict=True)
    ]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, num_shared, _LISTS_PER_BATCH):
        stop = min(start + _LISTS_PER_BATCH, num_shared)
        matrices = []
        for n_sets, rows, columns in postings:
            in_batch = (columns >= start) & (columns < stop)
            matrices.append(np.zeros((n_sets, stop - start), np.float32))
            matrices[-1][rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _assign_tiles(postings: DataFrame, tile_shingles: int) -> DataFrame:
    """Group sets into pools by minimum signature, then hash-partition each pool into tiles.

    A component large enough to fill a significant fraction of a tile gets its own pool.
    """
    weight = greatest(F.max("size"), lit(_MIN_SET_WEIGHT)).alias("weight")
    set_stats = postings.groupBy("set_id", "component").agg(
        F.min("signature").alias("home"), weight
    )
    set_stats = store(set_stats)
    is_large = 8 * F.sum("weight") >= tile_shingles
    pool = xxhash64("home", when(is_large, col("component"))).alias("pool")
    groups = store(
        set_stats.groupBy("home", "component").agg(
            pool, F.sum("weight").alias("weight")
        )
    )
    tile_counts = groups.groupBy("pool").agg(
        ceil(F.sum("weight") / tile_shingles).alias("tiles")
    )
    group_pools = store(
        lookup_join(groups.drop("weight"), store(tile_counts), "pool", "inner")
    )
    tile_expr = "xxhash64(pool, pmod(xxhash64(set_id), tiles)) AS tile"
    return store(
        lookup_join(set_stats, group_pools, ["home", "component"], "inner").selectExpr(
            "set_id", tile_expr
        )
    )


def _find_tile_pairs(postings: DataFrame) -> DataFrame:
    """Return the tile pairs (`first`, `second`) for which a posting list could yield a new edge."""
    tile_postings = postings.groupBy("signature", "tile").agg(
        F.min("size").alias("size"),
        F.max("max_partner").alias("max_partner"),
        bool_or("probes").alias("probes"),
        expr("if(min(component) = max(component), min(component), NULL) AS component"),
    )
    tile_postings = store(tile_postings)

    # Every new edge has an endpoint outside the component with the most tiles in the posting list.
    tile_counts = (
        tile_postings.where("component IS NOT NULL")
        .groupBy("signature", "component")
        .count()
    )
    largest = max_by("component", struct("count", "component")).alias("largest")
    outside_largest = (
        lookup_join(
            tile_postings,
            store(tile_counts.groupBy("signature").agg(largest)),
            "signature",
        )
        .where("(component = largest) IS NOT TRUE")
        .select("signature", struct(*tile_postings.columns).alias("other"))
    )
    return (
        lookup_join(tile_postings, store(outside_largest), "signature", "inner")
        .where("(component = other.component) IS NOT TRUE AND (probes OR other.probes)")
        .where("size <= other.max_partner AND other.size <= max_partner")
        .selectExpr(
            "least(tile, other.tile) AS first", "greatest(tile, other.tile) AS second"
        )
        .distinct()
    )


def _propagate_min_ids(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the minimum id along the edges of a bipartite graph until convergence."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        new_left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        if (new_left == left).all():
            return left, right
        left = new_left
