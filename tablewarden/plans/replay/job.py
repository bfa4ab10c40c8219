"""Orchestrate the log replay across all tables.

Dependencies mostly run one way: guests and countries determine which bookings are valid, bookings
determine which lines remain, and lines determine which staff can be deleted. The tables can
therefore be replayed one after another, each in parallel, with the same result as a serial run.

The exception is that a logged line also requires its staff member to exist. Lines and staff are
therefore evaluated alternately until the set of blocked deletes converges. Each iteration resolves
at least the earliest unresolved delete, and reprocesses only the lines that reference a staff
member whose delete changed status.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from tablewarden.frames import Tables, create_local_dataframe, union_all
from tablewarden.functions.dates import wall_clock
from tablewarden.operators.joins import with_membership_flag
from tablewarden.operators.ordering import with_row_number
from tablewarden.operators.sequential import DEFAULT_SLICE_CONFIG, SliceConfig
from tablewarden.plans.changes.audit import get_new_audit_entries
from tablewarden.plans.changes.log import filter_committed
from tablewarden.plans.replay.bookings import (
    BookingFinalStates,
    evaluate_booking_statements,
)
from tablewarden.plans.replay.lines import BookingLineHistory
from tablewarden.plans.replay.parents import PARENT_TABLES, ParentReplay
from tablewarden.plans.replay.staff import (
    find_blocked_deletes,
    build_final_staff,
    evaluate_staff_statements,
    secret_changes,
    get_staff_lifecycle_events,
)
from tablewarden.plans.replay.verdicts import (
    STATEMENT_COLUMNS,
    symmetric_difference,
    outcomes,
)
from tablewarden.schema.hostel import (
    AUDIT_LOG,
    BOOKING_LINES,
    BOOKINGS,
    GUESTS,
    HOSTEL_TABLES,
    STAFF,
)
from tablewarden.schema.logs import CHANGE_LOG, DESK_LOG
from tablewarden.schema.model import Table
from tablewarden.sources.scratch import release_materialized, materialize
from tablewarden.sources.store import (
    TableStore,
    get_output_store,
    get_separate_output_store,
)

# The operations, per table, for which each log records the values needed for replay.
_SUPPORTED_OPS = {
    CHANGE_LOG: {
        BOOKINGS: ("insert", "update", "delete", "rekey"),
        STAFF: ("insert", "update", "delete"),
        **dict.fromkeys(PARENT_TABLES, ("delete",)),
    },
    DESK_LOG: {
        GUESTS: ("insert", "update"),
        BOOKING_LINES: ("insert", "update", "delete"),
    },
}

# Data columns returned for each row of a recovered database.
_OUTPUT_COLUMNS = (
    *(
        "booking_id",
        "guest_id",
        "country_id",
        "service_id",
        "staff_id",
        "arrival",
        "departure",
    ),
    *(
        "quantity",
        "price",
        "discount_pct",
        "street",
        "phone",
        "login_name",
        "secret_value",
    ),
)


class ReplayResult(NamedTuple):
    """The six final `tables`, statement `outcomes` (excluding lines), and `secret_changes`."""

    tables: Tables
    outcomes: DataFrame
    secret_changes: DataFrame


def constrained_log_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    slicing: SliceConfig = DEFAULT_SLICE_CONFIG,
) -> DataFrame:
    """Replay the change log in order on all hostel tables, enforcing keys, cascades and triggers.

    Writes the six final tables, appends password changes to `audit_log`, and writes and returns
    `statement_outcomes`, which has one row per `seq` with one of these verdicts:

    - `rolled_back`: a row in its transaction did not commit, so the statement has no effect.
    - `unsupported`: the log does not support this operation on this table.
    - `no_match`: the row to update, delete or rekey did not exist at that point.
    - `refused`: it violated the constraint given by `error_code`. Its transaction continues.
    - `applied`: it took effect. A booking inserted without an id gets one above the highest id
      stored so far, reported as its `record_id`.

    Stored rows are not validated; only the full row written by an insert or update is.
    """
    input_store = TableStore(spark, data_dir)
    output_store = get_output_store(spark, out_dir)
    log = _flag_skipped_statements(input_store.read(CHANGE_LOG))
    statements = union_all(
        [log.where("verdict IS NULL"), create_local_dataframe(spark, [], DESK_LOG.ddl)]
    )
    result = replay_statements(
        statements.drop("verdict"), input_store.read_all(HOSTEL_TABLES), slicing
    )

    skipped = log.where("verdict IS NOT NULL").select(*STATEMENT_COLUMNS, "verdict")
    audit_log = (
        output_store if output_store.find(AUDIT_LOG.name) else input_store
    ).read_or_empty(AUDIT_LOG)
    written = output_store.write_all(
        {
            **result.tables,
            AUDIT_LOG.name: audit_log.union(
                get_new_audit_entries(result.secret_changes, audit_log, "seq")
            ),
            "statement_outcomes": union_all([result.outcomes, skipped]),
        }
    )
    return written["statement_outcomes"]


def database_point_in_time_recovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    until: datetime = datetime(2026, 6, 8, 14),
    logs_dir: str | None = None,
    slicing: SliceConfig = DEFAULT_SLICE_CONFIG,
) -> DataFrame:
    """Restore the hostel database to its state just before `until` and return all its rows.

    The backup is read from `data_dir`, and both logs from `logs_dir` (default: `data_dir`).
    Statements committed before `until` are replayed in order with all constraints and cascades
    enforced. If both logs share a `seq`, the change log goes first. The six tables are published
    together, to a location separate from the backup.
    """
    backup_store = TableStore(spark, data_dir)
    log_store = TableStore(spark, logs_dir or data_dir)
    output_store = get_separate_output_store(backup_store, out_dir)
    combined_log = union_all(
        filter_committed(log_store.read(log))
        .where(_is_supported(log) & (col("logged_at") < wall_clock(until)))
        .drop("old_secret")
        .distinct()
        .withColumn("log_no", lit(log_index))
        for log_index, log in enumerate(_SUPPORTED_OPS)
    )
    statements = with_row_number(combined_log, ["seq", "log_no"]).withColumn(
        "seq", col("pos")
    )
    recovered = replay_statements(
        materialize(statements.drop("pos")),
        backup_store.read_all(HOSTEL_TABLES),
        slicing,
    ).tables
    written = output_store.write_all(recovered)
    all_rows = union_all(
        written[table.name].withColumns(
            {"table_name": lit(table.name), "record_id": col(table.id)}
        )
        for table in HOSTEL_TABLES
    )
    return all_rows.select("table_name", "record_id", *_OUTPUT_COLUMNS)


def replay_statements(
    statements: DataFrame, tables: Tables, slicing: SliceConfig
) -> ReplayResult:
    """Replay supported statements, which must have both logs' columns and a unique `seq`."""
    parents = ParentReplay(statements, tables)
    evaluated_bookings = evaluate_booking_statements(
        statements, tables, parents, slicing
    )
    booking_states = BookingFinalStates.after(evaluated_bookings)
    line_history = BookingLineHistory(statements, tables, parents, booking_states)
    applied_lines, blocked_deletes = _resolve_line_and_staff_dependencies(
        statements, line_history, slicing
    )
    evaluated_staff = evaluate_staff_statements(
        statements, tables[STAFF.name], blocked_deletes
    )

    final_tables = {
        **{table.name: parents.remaining(table) for table in PARENT_TABLES},
        STAFF.name: build_final_staff(evaluated_staff, tables[STAFF.name]),
        BOOKINGS.name: parents.cleared(
            booking_states.final_bookings(tables[BOOKINGS.name]), BOOKINGS
        ),
        BOOKING_LINES.name: parents.cleared(
            line_history.remaining(applied_lines), BOOKING_LINES
        ),
    }
    outcome_dfs = [
        outcomes(evaluated_bookings, "booking_id"),
        outcomes(evaluated_staff, "staff_id"),
    ]
    return ReplayResult(
        final_tables,
        union_all([parents.outcomes(), *outcome_dfs]),
        secret_changes(evaluated_staff),
    )


def _resolve_line_and_staff_dependencies(
    statements: DataFrame, line_history: BookingLineHistory, slicing: SliceConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the applied line statements and the staff deletes blocked by referencing lines."""
    blocked = find_blocked_deletes(
        statements, line_history.staff_uses(line_history.nothing_applied)
    )
    if not line_history.any_logged:
        return line_history.nothing_applied, blocked
    applied = line_history.apply(
        get_staff_lifecycle_events(statements, blocked), slicing
    )
    while True:
        previous_blocked = blocked
        blocked = find_blocked_deletes(statements, line_history.staff_uses(applied))
        changed_staff_ids = materialize(
            symmetric_difference(previous_blocked, blocked)
            .select("staff_id")
            .distinct()
        )
        if changed_staff_ids.isEmpty():
            return applied, blocked
        previous_applied = applied
        applied = line_history.revise(
            previous_applied,
            changed_staff_ids,
            get_staff_lifecycle_events(statements, blocked),
            slicing,
        )
        release_materialized(previous_applied, previous_blocked, changed_staff_ids)


def _is_supported(log: Table) -> Column:
    table_ops = [
        f"{table.name}/{op}" for table, ops in _SUPPORTED_OPS[log].items() for op in ops
    ]
    return concat_ws("/", "target_table", "op").isin(table_ops)


def _flag_skipped_statements(log: DataFrame) -> DataFrame:
    """Deduplicate the log and set a `verdict` on rolled-back and unsupported statements."""
    rolled_back_txns = materialize(
        log.where("NOT (outcome <=> 'commit')").select("txn_id").distinct()
    )
    verdict = when(col("undone"), "rolled_back").when(
        ~_is_supported(CHANGE_LOG), "unsupported"
    )
    flagged = with_membership_flag(log, "txn_id", rolled_back_txns, "undone").distinct()
    return materialize(
        flagged.withColumn("verdict", verdict).drop("undone", "old_secret")
    )
