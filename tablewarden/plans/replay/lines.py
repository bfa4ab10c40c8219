"""Replay statements on booking lines.

A line version is valid until a statement replaces it or its booking is deleted. Bookings are
resolved first, so the `seq` of that cascading delete is known up front for every write. The only
state that needs sequential processing is each line's valid-until `seq`.

The stored lines are scanned twice, regardless of how many iterations lines and staff need to
converge: once to compute the initial state and once to write the output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from tablewarden.frames import Tables, union_all
from tablewarden.operators.constraints import (
    first_error_code_sql,
    build_foreign_key_rules,
)
from tablewarden.operators.dedup import get_last_per_key
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.ordering import with_previous_value
from tablewarden.operators.sequential import (
    SliceConfig,
    latest_change,
    process_sequentially_by_group,
)
from tablewarden.plans.replay.bookings import BookingFinalStates
from tablewarden.plans.replay.parents import ParentReplay
from tablewarden.plans.replay.verdicts import flag_missing_parent
from tablewarden.schema.hostel import BOOKING_LINES, BOOKINGS, SERVICES
from tablewarden.schema.model import not_null
from tablewarden.sources.scratch import materialize

_TO_BOOKING, _TO_STAFF, _TO_SERVICE = BOOKING_LINES.foreign_keys
_NOT_NULL_RULE = not_null(
    "null_value", *(f.name for f in BOOKING_LINES.fields if f.required)
)
_FIRST_ERROR_CODE = first_error_code_sql(
    [_NOT_NULL_RULE, *BOOKING_LINES.rules, *build_foreign_key_rules(BOOKING_LINES)]
)

# The `seq` until which a line is valid, unless a statement modifies it first.
_VALID_UNTIL = f"coalesce(gone_at, {2**63 - 1})"


class BookingLineHistory:
    """Stored and logged lines, each mapped to its booking's final id and `gone_at`."""

    def __init__(
        self,
        statements: DataFrame,
        tables: Tables,
        parents: ParentReplay,
        booking_states: BookingFinalStates,
    ):
        self._tables = tables
        self._stored = booking_states.follow(tables[BOOKING_LINES.name])
        line_statements = statements.where(
            f"target_table = '{BOOKING_LINES.name}' AND line_id IS NOT NULL"
        )
        line_statements = line_statements.select("seq", "op", *BOOKING_LINES.columns)
        self.nothing_applied = line_statements.limit(0).withColumn(
            "gone_at", lit(None).cast("long")
        )
        self.any_logged = not line_statements.isEmpty()
        if self.any_logged:
            line_statements = flag_missing_parent(
                line_statements, _TO_SERVICE, tables, parents.applied(SERVICES)
            )
            self._logged = materialize(
                booking_states.meet(
                    line_statements, tables[BOOKINGS.name], _TO_BOOKING.name
                )
            )

        # One row per stored line that a statement references; the rest are aggregated by staff id.
        referenced_ids = materialize(
            line_statements.selectExpr("line_id AS key").distinct()
        )
        self._lives = materialize(
            self._stored.join(referenced_ids, col("line_id") == col("key"), "left")
            .groupBy("staff_id", "key")
            .agg(expr(f"max({_VALID_UNTIL}) AS state"))
        )

    def apply(self, staff_events: DataFrame, slicing: SliceConfig) -> DataFrame:
        """Return the line statements that take effect, given the staff inserts and deletes."""
        return materialize(self._run(self._logged, staff_events, slicing))

    def revise(
        self,
        applied: DataFrame,
        changed_staff_ids: DataFrame,
        staff_events: DataFrame,
        slicing: SliceConfig,
    ) -> DataFrame:
        """Incrementally update `applied`, assuming events changed only for `changed_staff_ids`."""
        referencing_statements = lookup_join(
            self._logged, changed_staff_ids, "staff_id", "left_semi"
        )
        affected_ids = materialize(referencing_statements.select("line_id").distinct())
        to_reprocess = materialize(
            lookup_join(self._logged, affected_ids, "line_id", "left_semi")
        )
        unaffected = lookup_join(applied, affected_ids, "line_id", "left_anti")
        return materialize(
            self._run(to_reprocess, staff_events, slicing).unionByName(unaffected)
        )

    def staff_uses(self, applied: DataFrame) -> DataFrame:
        """Return the intervals (`seq` to `until`) during which lines reference each `staff_id`.

        A null `seq` means the reference predates the replay.
        """
        first_changes = (
            applied.groupBy("line_id").agg(F.min("seq")).toDF("key", "replaced_at")
        )
        stored_versions = self._lives.join(first_changes, "key", "left")
        logged_versions = with_previous_value(
            applied, "line_id", [desc("seq")], col("seq"), "replaced_at"
        )
        until_expr = f"least({_VALID_UNTIL}, replaced_at) AS until"
        return union_all(
            [
                logged_versions.where("op != 'delete'").selectExpr(
                    "staff_id", "seq", until_expr
                ),
                stored_versions.selectExpr(
                    "staff_id", "least(state, replaced_at) AS until"
                ),
            ]
        )

    def remaining(self, applied: DataFrame) -> DataFrame:
        """Return the final lines, with `written_at` set on those written by a statement."""
        changed_ids = materialize(applied.select("line_id").distinct())
        unchanged = self._stored.join(changed_ids, "line_id", "left_anti")
        latest = get_last_per_key(applied, BOOKING_LINES.key, "seq").where(
            "op != 'delete'"
        )
        line_dfs = [
            unchanged.select(*BOOKING_LINES.columns, "gone_at"),
            latest.withColumnRenamed("seq", "written_at"),
        ]
        return union_all(line_dfs).where("gone_at IS NULL")

    def _run(
        self, statements: DataFrame, staff_events: DataFrame, slicing: SliceConfig
    ) -> DataFrame:
        """Return the statements that take effect, given all statements for a set of lines."""

        def transition(
            valid_until: int | None, _: int | None, action: dict
        ) -> tuple[int | None, ...]:
            exists = valid_until is not None and valid_until > action["seq"]
            new_state = action["until"] if exists != action["inserts"] else valid_until
            return new_state, new_state

        flagged = flag_missing_parent(statements, _TO_STAFF, self._tables, staff_events)
        until_expr = f"if(op = 'delete', seq, {_VALID_UNTIL}) AS until"
        events = flagged.where(
            f"op = 'delete' OR {_FIRST_ERROR_CODE} IS NULL"
        ).selectExpr(
            *self.nothing_applied.columns,
            "line_id AS source",
            "line_id AS target",
            f"struct(seq, op = 'insert' AS inserts, {until_expr}) AS argument",
        )
        initial_states = self._lives.where("key IS NOT NULL").select("key", "state")
        processed = process_sequentially_by_group(
            events, "line_id", initial_states, transition, latest_change(), slicing
        )
        applied = processed.where(
            "coalesce(source_state > seq, false) != argument.inserts"
        )
        return applied.select(*self.nothing_applied.columns)
