"""Replay statements on bookings and cascade their effects to booking lines.

A booking keeps its identity across a rekey, so the replay tracks which `booking` occupies each id.
Sequential processing is needed only for statements that occupy or free an id referenced by a rekey,
and only within each connected component of such ids. Once every statement is matched to a booking,
a single aggregation yields each booking's final values, final id and deletion point.

An insert without an id gets an auto-increment id, one above the highest stored so far. A rekey
raises that high-water mark only if it is applied. Ids are therefore generated by fixed-point
iteration: assume which rekeys apply, then re-evaluate them until the generated ids they reference
stop changing. Each iteration corrects at least the earliest wrong id. All other statements are
evaluated once, after convergence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from tablewarden.frames import Tables, union_all
from tablewarden.llm.components import connected_components
from tablewarden.operators.joins import with_membership_flag, lookup_join
from tablewarden.operators.ordering import (
    as_of_join,
    with_previous_value,
    with_running_max,
    with_running_total,
)
from tablewarden.operators.sequential import (
    SliceConfig,
    latest_change,
    process_sequentially_by_group,
)
from tablewarden.plans.replay.parents import ParentReplay
from tablewarden.plans.replay.verdicts import (
    IS_APPLIED,
    STATEMENT_COLUMNS,
    flag_missing_parent,
    have_same_rows,
    with_verdict,
)
from tablewarden.schema import codes
from tablewarden.schema.hostel import BOOKINGS, STAY_ORDER
from tablewarden.schema.model import Rule
from tablewarden.sources.scratch import release_materialized, materialize

# Listed in the order a database checks them: trigger, NOT NULL, primary key, foreign key.
_RULES = (
    Rule("stay_order", "bad_stay", STAY_ORDER.code),
    Rule("null_id", "op = 'rekey' AND new_booking_id IS NULL", codes.NULL_VALUE),
    Rule("id_taken", "op = 'insert' AND source_state IS NOT NULL", codes.DUPLICATE_KEY),
    Rule(
        "new_id_taken",
        "target != source AND target_state IS NOT NULL",
        codes.DUPLICATE_KEY,
    ),
    Rule("unknown_parent", "lacks_parent", codes.UNKNOWN_PARENT),
)
_IS_VALID_INSERT = "op = 'insert' AND NOT bad_stay AND NOT lacks_parent"


def evaluate_booking_statements(
    statements: DataFrame, tables: Tables, parents: ParentReplay, slicing: SliceConfig
) -> DataFrame:
    """Return each booking statement with its verdict and the `booking` it matched or created."""
    booking_statements = statements.where(f"target_table = '{BOOKINGS.name}'").select(
        *STATEMENT_COLUMNS, *BOOKINGS.columns, "new_booking_id"
    )
    booking_statements = materialize(
        _flag_row_violations(booking_statements, tables, parents)
    )
    stored = tables[BOOKINGS.name]
    max_id = stored.selectExpr(
        f"greatest(max(booking_id), {BOOKINGS.first_id - 1})"
    ).first()[0]
    rekeyed_ids = _group_rekeyed_ids(booking_statements)
    initial_states = materialize(
        stored.selectExpr("booking_id AS key", "'stored ' || key AS state").join(
            rekeyed_ids.select("key"), "key", "left_semi"
        )
    )

    def filter_rekeyed(ids: DataFrame) -> DataFrame:
        return ids.join(rekeyed_ids, col("given_id") == col("key"), "left_semi")

    is_dependent = expr("key IS NOT NULL AND argument IS NOT NULL")
    auto_ids = _generate_auto_ids(
        booking_statements, booking_statements.where("op = 'rekey'"), max_id
    )
    source_ids = booking_statements.selectExpr("booking_id AS source")
    while True:
        events = lookup_join(
            _build_events(booking_statements, auto_ids),
            rekeyed_ids,
            "source",
            to="key",
            keys_from=source_ids,
        )
        matched = _run_dependent_events(
            events.where(is_dependent).drop("key"), initial_states, slicing
        )
        dependent_results = materialize(_judged(matched))
        previous_ids = auto_ids
        auto_ids = _generate_auto_ids(
            booking_statements,
            dependent_results.where(f"{IS_APPLIED} AND op = 'rekey'"),
            max_id,
        )
        if have_same_rows(filter_rekeyed(previous_ids), filter_rekeyed(auto_ids)):
            break
        release_materialized(previous_ids, dependent_results)

    independent_events = _build_events(booking_statements, auto_ids).join(
        dependent_results.select("seq"), "seq", "left_anti"
    )
    matched = _lookup_prior_occupants(
        independent_events,
        _build_occupancy_history(dependent_results.where(IS_APPLIED)),
        stored,
        source_ids,
    )
    return dependent_results.unionByName(materialize(_judged(matched)))


@dataclass(frozen=True)
class BookingFinalStates:
    """Final state (`last_id`, `last_values`, `gone_at`) of each booking with an applied statement.

    Rows stored under an id take the final state of the first booking to occupy that id, so orphaned
    lines attach to a booking that is later inserted or rekeyed to it. `cascades` holds the small
    subset of first ids whose booking was rekeyed or deleted; only these affect lines.
    """

    by_booking: DataFrame
    by_first_id: DataFrame
    cascades: DataFrame
    occupancy: DataFrame

    @classmethod
    def after(cls, evaluated: DataFrame) -> BookingFinalStates:
        """Aggregate evaluated statements into final booking states."""
        applied = evaluated.where(IS_APPLIED)
        last_write = (
            f"max_by(struct({', '.join(BOOKINGS.values)}, seq AS written_at), seq)"
        )
        by_booking = materialize(
            applied.groupBy("booking").agg(
                expr("any(op = 'insert') AS is_new"),
                expr("max_by(target, seq) AS last_id"),
                expr(
                    f"{last_write} FILTER (WHERE op IN ('insert', 'update')) AS last_values"
                ),
                expr("max(seq) FILTER (WHERE op = 'delete') AS gone_at"),
            )
        )
        first_occupants = (
            applied.selectExpr(
                "explode(array(source, target)) AS booking_id", "booking", "seq"
            )
            .groupBy("booking_id")
            .agg(expr("min_by(booking, seq) AS booking"))
        )
        by_first_id = materialize(first_occupants.join(by_booking, "booking"))
        deleted_or_rekeyed = by_first_id.where(
            "gone_at IS NOT NULL OR last_id != booking_id"
        )
        cascades = materialize(
            deleted_or_rekeyed.select("booking_id", "last_id", "gone_at")
        )
        return cls(by_booking, by_first_id, cascades, _build_occupancy_history(applied))

    def final_bookings(self, stored: DataFrame) -> DataFrame:
        """Return all stored and inserted bookings that were not deleted, with their latest values."""
        stored_values = struct(
            *BOOKINGS.values, lit(None).cast("long").alias("written_at")
        )
        final_values = coalesce("last_values", stored_values).alias("last_values")
        retained = lookup_join(stored, self.by_first_id, "booking_id").where(
            "gone_at IS NULL"
        )
        existing = retained.select(
            coalesce("last_id", "booking_id").alias("booking_id"), final_values
        )
        inserted = self.by_booking.where("is_new AND gone_at IS NULL").select(
            "last_id", "last_values"
        )
        return existing.union(inserted).select("booking_id", "last_values.*")

    def follow(self, stored: DataFrame) -> DataFrame:
        """Remap stored rows to their final booking id and add the delete's `seq` as `gone_at`."""
        joined = lookup_join(stored, self.cascades, "booking_id")
        return joined.withColumn("booking_id", coalesce("last_id", "booking_id"))

    def meet(
        self, statements: DataFrame, stored: DataFrame, missing_col: str
    ) -> DataFrame:
        """Like `follow`, but use the booking that holds each statement's id as of its `seq`.

        The `missing_col` flag is true where the id is non-null and no booking holds it.
        """
        referenced = (
            statements.select("booking_id").distinct().join(stored, "booking_id")
        )
        matched = as_of_join(statements, self.occupancy, "booking_id", "seq", "booking")
        matched = with_membership_flag(
            matched,
            "booking_id",
            materialize(referenced.select("booking_id")),
            "_stored",
        )
        booking_expr = (
            "nullif(coalesce(booking, if(_stored, 'stored ' || booking_id, '')), '')"
        )
        joined = lookup_join(
            matched.withColumn("booking", expr(booking_expr)),
            self.by_booking,
            "booking",
        )
        return joined.withColumns(
            {
                missing_col: expr("booking_id IS NOT NULL AND booking IS NULL"),
                "booking_id": coalesce("last_id", "booking_id"),
            }
        ).select(*statements.columns, missing_col, "gone_at")


def _flag_row_violations(
    statements: DataFrame, tables: Tables, parents: ParentReplay
) -> DataFrame:
    """Flag writes with invalid stay dates or a parent that is missing as of their `seq`."""
    flagged = statements
    for fk in BOOKINGS.foreign_keys:
        flagged = flag_missing_parent(flagged, fk, tables, parents.applied(fk.parent))
    is_write = "op IN ('insert', 'update')"
    has_missing_parent = " OR ".join(fk.name for fk in BOOKINGS.foreign_keys)
    return flagged.selectExpr(
        *statements.columns,
        f"{is_write} AND ({STAY_ORDER.broken_when}) IS TRUE AS bad_stay",
        f"{is_write} AND ({has_missing_parent}) AS lacks_parent",
    )


def _generate_auto_ids(
    statements: DataFrame, rekeys: DataFrame, max_id: int
) -> DataFrame:
    """Generate a `given_id` for each valid insert without an id, assuming exactly `rekeys` apply.

    The n-th such insert gets n plus the largest offset so far between an id and the running count
    of these inserts. After a valid insert its id always exists, whether or not it was a duplicate.
    """
    inserts = statements.where(_IS_VALID_INSERT).selectExpr(
        "seq", "booking_id", "int(booking_id IS NULL) AS asks"
    )
    id_events = inserts.union(rekeys.selectExpr("seq", "new_booking_id", "0"))
    with_counts = with_running_total(id_events, ["seq"], "asks", "asked")
    offset = expr(f"greatest(try_subtract(booking_id, asked), {max_id})")
    with_max_offset = with_running_max(
        with_counts.withColumn("ahead", offset), ["seq"], "ahead", "furthest"
    )
    return materialize(
        with_max_offset.where("asks = 1").selectExpr(
            "seq", "furthest + asked AS given_id"
        )
    )


def _group_rekeyed_ids(statements: DataFrame) -> DataFrame:
    """Return each id referenced by a rekey as `key`, with its connected component as `chain`."""
    edges = statements.where("op = 'rekey'").select("booking_id", "new_booking_id")
    ids = connected_components(edges).selectExpr(
        "explode(array(node, component)) AS key", "component AS chain"
    )
    return materialize(ids.distinct())


def _build_events(statements: DataFrame, auto_ids: DataFrame) -> DataFrame:
    """Fill in the auto-increment ids and add the `source`, `target` and `argument` columns."""
    with_ids = statements.join(auto_ids, "seq", "left")
    # A valid insert's argument identifies the new booking. It is null for invalid inserts and updates.
    argument = f"""CASE
        WHEN {_IS_VALID_INSERT} THEN 'new ' || seq
        WHEN op IN ('delete', 'rekey') THEN op END"""
    return with_ids.withColumn(
        "booking_id", coalesce("booking_id", "given_id")
    ).selectExpr(
        *statements.columns,
        "booking_id AS source",
        "if(op = 'rekey', coalesce(new_booking_id, booking_id), booking_id) AS target",
        f"{argument} AS argument",
    )


def _run_dependent_events(
    events: DataFrame, initial_states: DataFrame, slicing: SliceConfig
) -> DataFrame:
    """Process each component in order, adding the prior booking at each source and target id."""

    def transition(
        source_state: str | None, target_state: str | None, action: str | None
    ) -> tuple[str | None, ...]:
        if action == "delete":
            return None, None
        if action == "rekey":
            return (
                (None, source_state)
                if target_state is None
                else (source_state, target_state)
            )
        return source_state or action, target_state or action

    return process_sequentially_by_group(
        events, "chain", initial_states, transition, latest_change(), slicing
    )


def _lookup_prior_occupants(
    events: DataFrame, occupancy: DataFrame, stored: DataFrame, keys_from: DataFrame
) -> DataFrame:
    """Add the prior booking at each id, for events that need no sequential processing.

    Ids referenced by a rekey are looked up in `occupancy`. Any other id is occupied if its latest
    valid insert or delete was an insert. Its occupant is then the insert that found the id free.
    """
    timeline = union_all([events, occupancy.toDF("source", "seq", "placed")])
    timeline = with_membership_flag(
        timeline, "source", stored.select("booking_id"), "is_stored", keys_from
    )
    occupied_after = expr("if(op = 'rekey', NULL, argument != 'delete')")
    timeline = with_previous_value(
        timeline, "source", ["seq"], occupied_after, "occupied", keys_from=keys_from
    )
    new_occupant = """CASE
        WHEN op = 'delete' THEN ''
        WHEN op = 'insert' AND NOT coalesce(occupied, is_stored) THEN argument
        ELSE placed END"""
    matched = with_previous_value(
        timeline, "source", ["seq"], expr(new_occupant), "occupant", keys_from=keys_from
    )
    state_expr = (
        "nullif(coalesce(occupant, if(is_stored, 'stored ' || source, '')), '')"
    )
    state_columns = (f"{state_expr} AS {side}_state" for side in ("source", "target"))
    return matched.where("placed IS NULL").selectExpr(*events.columns, *state_columns)


def _judged(matched: DataFrame) -> DataFrame:
    """Add the verdict and the matched or created `booking` to events with known prior state."""
    return with_verdict(matched, "source_state IS NOT NULL", _RULES).selectExpr(
        *STATEMENT_COLUMNS,
        *BOOKINGS.columns,
        *("new_booking_id", "source", "target", "verdict", "error_code"),
        "coalesce(source_state, argument) AS booking",
    )


def _build_occupancy_history(applied: DataFrame) -> DataFrame:
    """Return the `booking` holding a `booking_id` after each `seq`, or an empty string if none."""
    occupied = applied.where("op IN ('insert', 'rekey')").select(
        "target", "seq", "booking"
    )
    freed = applied.where("op = 'delete' OR source != target").selectExpr(
        "source", "seq", "''"
    )
    return occupied.union(freed).toDF("booking_id", "seq", "booking")
