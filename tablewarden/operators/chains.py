"""Resolve ids through an ordered log of id changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tablewarden.frames import union_all
from tablewarden.operators.dedup import get_first_per_key
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.ordering import with_previous_value
from tablewarden.sources.scratch import release_materialized, materialize


def resolve_id_chains(id_changes: DataFrame) -> DataFrame:
    """Map each initial `old_id` to its final `new_id`, with the number of changes as `moves`.

    Each input row has a unique `seq` and reassigns whichever record has `old_id` at that point to
    `new_id`. A change's successor is the next change from its target id, so chains are acyclic
    even when ids are reused. Each iteration links a change to its successor's successor (pointer
    jumping), which resolves a chain of n changes in about log2(n) iterations.
    """
    links = materialize(_with_successors(id_changes))
    while not (unresolved := links.where("next_seq IS NOT NULL")).isEmpty():
        successors = links.selectExpr(
            "seq AS next_seq", "struct(new_id, moves, next_seq) AS ahead"
        )
        advanced = lookup_join(unresolved, successors, "next_seq", "inner").selectExpr(
            "seq",
            "old_id",
            "ahead.new_id",
            "moves + ahead.moves AS moves",
            "ahead.next_seq",
        )
        previous = links
        links = materialize(union_all([links.where("next_seq IS NULL"), advanced]))
        release_materialized(previous)
    return get_first_per_key(links, ["old_id"], "seq").select(
        "old_id", "new_id", "moves"
    )


def _with_successors(id_changes: DataFrame) -> DataFrame:
    """Add `next_seq` by unpivoting source and target ids and looking ahead from each target."""
    endpoints = id_changes.selectExpr(
        "seq",
        "old_id",
        "new_id",
        "stack(2, old_id, true, new_id, false) AS (place, leaves)",
    )
    # Sort by descending `seq`, target row before source row, so no change is its own successor.
    reverse_order = [desc("seq"), "leaves"]
    return (
        with_previous_value(
            endpoints, "place", reverse_order, expr("if(leaves, seq, NULL)"), "next_seq"
        )
        .where("NOT leaves")
        .selectExpr("seq", "old_id", "new_id", "1L AS moves", "next_seq")
    )
