"""Exact, size-aware Jaccard self-join on word shingles, based on Deng, Tao and Li (2018).

Documents with identical shingle sets are deduplicated before the join. Each set is sorted by
ascending shingle frequency for prefix filtering: two sets can reach the threshold only if their
prefixes overlap. Candidate generation then depends on set size:

- A small set emits every fixed-size subset of its prefix as a signature, and is paired only with
  small sets that emit the same subset.
- A large set probes the posting lists of its prefix shingles, which contain sets of any size.

The size boundary between the two is chosen to minimize the estimated total cost.

Nearly all sets in a near-duplicate cluster share the same posting lists. Each set is therefore
first compared with one leader per list, which connects most of a cluster in linear time. Lists that
still span multiple components are then compared exhaustively, in bounded tiles. No link that
affects the result is skipped.
"""

import logging
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    expr,
    first,
    log2,
    max_by,
    struct,
    when,
)

from tablewarden.llm.components import connected_components
from tablewarden.llm.corpus import store, get_unique_column_name
from tablewarden.llm.overlaps import TILE_SHINGLES, compare_in_tiles
from tablewarden.llm.shingles import build_shingle_sets
from tablewarden.llm.words import BLOCK_BYTES
from tablewarden.operators.joins import lookup_join
from tablewarden.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

_DIGEST_COLUMNS = ["size", "digest_a", "digest_b"]


@dataclass(frozen=True)
class JoinConfig:
    """Performance settings for the join. None of them affect the result.

    Attributes:
        subset_size: Number of shingles in each subset signature of a small set.
        thinning: Fraction of a posting list that the cost model expects to remain after each
            additional shingle.
        boundary: Minimum size of a large set. Chosen by the cost model by default.
        tile_shingles: Approximate number of shingles per task on each side of a comparison.
        block_bytes: Approximate amount of text a task processes at once when building or
            counting shingles.
    """

    subset_size: int = 2
    thinning: float = 0.1
    boundary: int | None = None
    tile_shingles: int = TILE_SHINGLES
    block_bytes: int = BLOCK_BYTES


DEFAULT_JOIN_CONFIG = JoinConfig()


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    count_links: bool = False,
    plan: JoinConfig = DEFAULT_JOIN_CONFIG,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle set contains the distinct sequences of `width` consecutive words in a text, with ASCII
    letters lowercased. A shorter text yields a single shingle. A text that is null or has no words
    yields an empty set and is never linked.

    Rows with a null `doc_id` are excluded. Every other row appears in the output, including
    duplicates. If two texts share an id and both have links, their components are merged. Extra
    columns are ignored.

    Args:
        count_links: Also return `n_links`, the number of other rows each row is linked to. This
            costs one comparison per pair of near duplicates, whereas finding components only
            costs one per duplicate.

    Returns:
        `doc_id`, `n_shingles` (the size of its shingle set) and `component_id` (the smallest id in
        its connected component, which may be its own).
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    with scratch_scope() as keep:
        doc_sets = build_shingle_sets(docs, width, ratio, plan.block_bytes)
        set_results = _join_sets(
            store(_deduplicate_sets(doc_sets, ratio)), ratio, count_links, plan
        )
        result = lookup_join(
            doc_sets.select("doc_id", *_DIGEST_COLUMNS),
            store(set_results),
            _DIGEST_COLUMNS,
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, doc_id) AS component_id",
            "coalesce(links, 0) AS n_links",
        )
        return keep(store(result if count_links else result.drop("n_links")))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows with a null id belong to no component and are always kept. Rows that share an id are
    deduplicated to the first one ordered by text.
    """
    temp_col = get_unique_column_name(docs, "first")
    canonical_ids = (
        jaccard_join(docs, width, threshold)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    canonical_docs = docs.join(
        canonical_ids.toDF(temp_col), col("doc_id") == col(temp_col), "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    deduplicated = (
        canonical_docs.withColumn(temp_col, row_number)
        .where(col(temp_col) == 1)
        .drop(temp_col)
    )
    return deduplicated.union(docs.where("doc_id IS NULL"))


def choose_size_boundary(sets: DataFrame, plan: JoinConfig) -> int:
    """Return the set size from which probing lists is cheaper overall than enumerating subsets.

    Each posting costs one, plus one for every other document on its list. Costs are aggregated
    into size buckets of half a power of two, so fewer than 128 rows are collected to the driver.
    """
    n_subsets = math.prod(
        (col("prefix") + n) / (n + 1) for n in range(plan.subset_size)
    )
    subset_list_length = expr("rivals / prefix") * plan.thinning ** (
        plan.subset_size - 1
    )
    extra_cost_if_small = F.sum(
        n_subsets * (1 + subset_list_length) - expr("prefix + rivals")
    )
    costs_by_size = sets.groupBy(ceil(2 * log2("size"))).agg(
        F.max("size"), extra_cost_if_small
    )
    size_buckets = sorted(costs_by_size.collect())
    cumulative_costs = accumulate(extra_cost for _, _, extra_cost in size_buckets)
    return min(
        [
            (0, 0),
            *zip(
                cumulative_costs, (size + 1 for _, size, _ in size_buckets), strict=True
            ),
        ]
    )[1]


def _deduplicate_sets(doc_sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return one row per distinct shingle set that could have a link.

    `rivals` counts the other documents on the posting lists of the set's prefix.
    """
    min_overlap = (
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )
    return (
        doc_sets.where("list_entries > 0")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(
            F.min("doc_id").alias("set_id"),
            count("*").alias("copies"),
            first("shared").alias("shared"),
            first("list_entries").alias("list_entries"),
        )
        .withColumn("min_overlap", expr(min_overlap))
        .withColumn("prefix", expr("size(shared) - min_overlap + 1"))
        .withColumn("rivals", expr("list_entries - copies * prefix"))
    )


def _join_sets(
    distinct_sets: DataFrame, ratio: Fraction, count_links: bool, plan: JoinConfig
) -> DataFrame:
    """Compute each set's `component` and `links`. Link counts are complete only with `count_links`."""
    sets = distinct_sets.where("rivals > 0")
    boundary = (
        choose_size_boundary(sets, plan) if plan.boundary is None else plan.boundary
    )
    log.info("Sets of %d or more shingles scan lists", boundary)
    postings = _with_leaders(
        store(_build_postings(sets, ratio, plan.subset_size, boundary))
    )

    # Counting links requires every comparison, so start without any known components in that case.
    leader_links = _link_to_leaders(
        sets, postings.limit(0) if count_links else postings, ratio
    )
    initial_components = connected_components(leader_links)
    tile_matches = store(
        compare_in_tiles(
            sets,
            _get_cross_component_postings(postings, initial_components),
            ratio,
            plan.tile_shingles,
        )
    )
    components = connected_components(
        initial_components.union(tile_matches.select("set_id", "root"))
    )

    link_counts = tile_matches.groupBy("set_id").agg(F.sum("links").alias("links"))
    return (
        distinct_sets.join(components.toDF("set_id", "component"), "set_id", "left")
        .join(link_counts, "set_id", "left")
        .selectExpr(
            *_DIGEST_COLUMNS,
            "coalesce(component, set_id) AS component",
            "copies - 1 + coalesce(links, 0) AS links",
        )
    )


def _build_postings(
    sets: DataFrame, ratio: Fraction, subset_size: int, boundary: int
) -> DataFrame:
    """Build the inverted index, keyed by `signature`.

    Two sets on a posting list are a candidate pair if at least one of them `probes` it.

    `max_partner` is a positional filter. If this is the first list two sets share, their overlap is
    at most `room`, the number of shingles from this position on, which bounds the other set's size.
    """
    is_small = f"size < {boundary} AND min_overlap >= {subset_size}"
    shingle_postings = sets.selectExpr(
        "set_id",
        "size",
        f"NOT ({is_small}) AS probes",
        "size(shared) AS n_shared",
        "posexplode(slice(shared, 1, int(prefix))) AS (place, signature)",
    ).selectExpr("signature", "set_id", "size", "probes", "n_shared - place AS room")

    extended_prefix = f"slice(shared, 1, int(prefix) + {subset_size - 1}) AS rest"
    subset_postings = sets.where(is_small).selectExpr(
        "0L AS signature",
        "set_id",
        "size",
        "true AS probes",
        "size(shared) AS room",
        extended_prefix,
    )
    for _ in range(subset_size):
        subset_postings = subset_postings.selectExpr(
            "*", "posexplode(rest) AS (place, shingle)"
        ).selectExpr(
            "xxhash64(signature, shingle) AS signature",
            *shingle_postings.columns[1:],
            "slice(rest, place + 2, size(rest)) AS rest",
        )

    overlap_factor = ratio.numerator + ratio.denominator
    max_partner = expr(f"bigint(room) * {overlap_factor} DIV {ratio.numerator} - size")
    return shingle_postings.union(subset_postings.drop("rest")).withColumn(
        "max_partner", max_partner
    )


def _with_leaders(postings: DataFrame) -> DataFrame:
    """Add each posting list's `leader` and prune postings that cannot match.

    The leader is the probing set in which the signature occurs earliest. A posting is pruned if its
    size or `room` rules out every set on the list. In a near-duplicate cluster, these are the texts
    that have diverged too far and would otherwise be compared with all the others.
    """
    leader_priority = when(col("probes"), struct(expr("room / size"), -col("set_id")))
    list_stats = postings.groupBy("signature").agg(
        max_by(struct("set_id", "size", "max_partner"), leader_priority).alias(
            "leader"
        ),
        F.min("size").alias("smallest"),
        F.max("max_partner").alias("largest"),
    )
    with_leader = lookup_join(
        postings, store(list_stats.where("leader IS NOT NULL")), "signature", "inner"
    )
    candidates = with_leader.where("size <= largest AND smallest <= max_partner")
    return store(candidates.drop("smallest", "largest", "room"))


def _link_to_leaders(
    sets: DataFrame, postings: DataFrame, ratio: Fraction
) -> DataFrame:
    """Compare each set with the leaders of its posting lists and return the matching pairs."""
    candidate_pairs = store(
        postings.where("set_id != leader.set_id")
        .where("size <= leader.max_partner AND leader.size <= max_partner")
        .selectExpr("set_id", "leader.set_id AS leader_id")
        .distinct()
    )
    set_shingles = sets.select("set_id", "size", "shared")
    pairs_with_shingles = lookup_join(
        candidate_pairs.join(set_shingles, "set_id"),
        set_shingles.toDF("leader_id", "leader_size", "leader_shared"),
        "leader_id",
        "inner",
        keys_from=candidate_pairs,
    )
    overlap = F.size(array_intersect("shared", "leader_shared")).cast("long")
    min_scaled_overlap = ratio.numerator * expr("size + leader_size")
    matches = pairs_with_shingles.where(
        overlap * (ratio.numerator + ratio.denominator) >= min_scaled_overlap
    )
    return matches.select("set_id", "leader_id")


def _get_cross_component_postings(
    postings: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the postings of probed lists that span multiple components, with `component` added."""
    labelled = lookup_join(
        postings.drop("leader"), components.toDF("set_id", "component"), "set_id"
    )
    labelled = store(labelled.withColumn("component", coalesce("component", "set_id")))
    needs_comparison = expr(
        "bool_or(probes) AND min(component) != max(component) AS is_open"
    )
    signatures = (
        labelled.groupBy("signature")
        .agg(needs_comparison)
        .where("is_open")
        .select("signature")
    )
    return store(lookup_join(labelled, store(signatures), "signature", "left_semi"))
