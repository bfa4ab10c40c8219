"""Replay statements on staff.

An id always exists after an insert with all required fields, even one rejected as a duplicate. It
never exists after a delete that no line blocks, whether or not it existed before. The previous such
statement therefore determines whether a row exists, so no sequential processing is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, expr

from tablewarden.frames import union_all
from tablewarden.operators.changes import with_defaults
from tablewarden.operators.joins import with_membership_flag, lookup_join
from tablewarden.operators.ordering import with_previous_value, with_running_total
from tablewarden.plans.changes.audit import build_audit_entries
from tablewarden.plans.replay.verdicts import (
    IS_APPLIED,
    STATEMENT_COLUMNS,
    with_verdict,
)
from tablewarden.schema import codes
from tablewarden.schema.hostel import STAFF
from tablewarden.schema.model import Rule
from tablewarden.sources.scratch import materialize

_HAS_REQUIRED_FIELDS = "staff_id IS NOT NULL AND new.login_name IS NOT NULL"
_ROW_EXISTS = "coalesce(existed, stored IS NOT NULL)"
_RULES = (
    Rule(
        "null_value",
        f"op != 'delete' AND NOT ({_HAS_REQUIRED_FIELDS})",
        codes.NULL_VALUE,
    ),
    Rule("id_taken", f"op = 'insert' AND {_ROW_EXISTS}", codes.DUPLICATE_KEY),
    Rule("has_lines", "op = 'delete' AND has_lines", codes.PARENT_IN_USE),
)


def find_blocked_deletes(
    statements: DataFrame, reference_intervals: DataFrame
) -> DataFrame:
    """Return the `seq` and `staff_id` of each staff delete blocked by a referencing line.

    Each interval contributes +1 at its start and -1 at its end. The deltas for each id sum to zero,
    so a global running total gives the reference count of the current id.
    """
    deletes = statements.where(f"target_table = '{STAFF.name}' AND op = 'delete'")
    delete_ids = materialize(deletes.select("staff_id").distinct())
    relevant_intervals = lookup_join(
        reference_intervals, delete_ids, "staff_id", "left_semi"
    )
    deltas = relevant_intervals.selectExpr(
        "staff_id", "stack(2, seq, 1, until, -1) AS (seq, step)", "false asks"
    )
    net_deltas = (
        deltas.union(deletes.selectExpr("staff_id", "seq", "0 AS step", "true AS asks"))
        .groupBy("staff_id", "seq")
        .agg(F.sum("step").alias("step"), bool_or("asks").alias("asks"))
    )
    reference_counts = with_running_total(
        net_deltas, ["staff_id", "seq"], "step", "lines"
    )
    return materialize(
        reference_counts.where("asks AND lines > 0").select("seq", "staff_id")
    )


def get_staff_lifecycle_events(
    statements: DataFrame, blocked_deletes: DataFrame
) -> DataFrame:
    """Return the valid inserts and unblocked deletes, which determine when a `staff_id` exists."""
    staff_statements = statements.where(
        f"target_table = '{STAFF.name}' AND staff_id IS NOT NULL"
    )
    events = staff_statements.where(
        "op = 'delete' OR (op = 'insert' AND login_name IS NOT NULL)"
    )
    return events.select("seq", "op", "staff_id").join(
        blocked_deletes.select("seq"), "seq", "left_anti"
    )


def evaluate_staff_statements(
    statements: DataFrame, staff: DataFrame, blocked_deletes: DataFrame
) -> DataFrame:
    """Return each staff statement with its verdict and the `old` and `new` login and secret."""
    staff_statements = statements.where(f"target_table = '{STAFF.name}'").selectExpr(
        *STATEMENT_COLUMNS,
        "logged_at",
        "staff_id",
        "struct(login_name, new_secret AS secret_value) AS new",
    )
    stored = staff.selectExpr("staff_id", "struct(login_name, secret_value) AS stored")
    flagged = with_membership_flag(
        staff_statements, "seq", blocked_deletes.select("seq"), "has_lines"
    )
    joined = lookup_join(flagged, stored, "staff_id", keys_from=staff_statements)
    exists_after = f"""CASE
        WHEN op = 'insert' AND {_HAS_REQUIRED_FIELDS} THEN true
        WHEN op = 'delete' AND NOT has_lines THEN false END"""
    with_prior_state = with_previous_value(
        joined,
        "staff_id",
        ["seq"],
        expr(exists_after),
        "existed",
        keys_from=staff_statements,
    )
    evaluated = with_verdict(with_prior_state, _ROW_EXISTS, _RULES)
    applied_values = expr(f"if({IS_APPLIED}, new, NULL)")
    with_old_values = with_previous_value(
        evaluated,
        "staff_id",
        ["seq"],
        applied_values,
        "old",
        keys_from=staff_statements,
    )
    return materialize(
        with_old_values.withColumn("old", coalesce("old", "stored")).drop("stored")
    )


def build_final_staff(evaluated: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the staff table after the replay. No-op updates leave `updated_at` unchanged."""
    changes = evaluated.where(f"{IS_APPLIED} AND NOT (op = 'update' AND new <=> old)")
    latest_changes = changes.groupBy("staff_id").agg(
        expr("max_by(op, seq) = 'delete' AS gone"),
        expr("any(op = 'insert') AS is_new"),
        expr("max_by(struct(new.*, logged_at AS updated_at), seq) AS written"),
    )
    assignments = {
        name: expr(f"if(written IS NULL, {name}, written.{name})")
        for name in ("login_name", "secret_value", "updated_at")
    }
    retained = stored.join(latest_changes, "staff_id", "left").where(
        "(gone OR is_new) IS NOT TRUE"
    )
    inserted = with_defaults(
        latest_changes.where("is_new AND NOT gone").select("staff_id", "written.*"),
        STAFF,
    )
    return union_all([retained.withColumns(assignments), inserted]).select(
        *STAFF.columns
    )


def secret_changes(evaluated: DataFrame) -> DataFrame:
    """Return an audit entry for each applied update that changed the row's actual prior secret."""
    updates = evaluated.where(f"{IS_APPLIED} AND op = 'update'").selectExpr(
        "*", "old.secret_value AS old_secret", "new.secret_value AS new_secret"
    )
    return build_audit_entries(updates)
