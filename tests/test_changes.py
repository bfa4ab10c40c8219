"""Tests for the output and idempotency of insert, update and delete jobs."""

import shutil
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit

from tablewarden.frames import create_local_dataframe
from tablewarden.operators.changes import alter_column, update
from tablewarden.operators.referential import delete_with_referential_actions
from tablewarden.plans.changes import audit, deletes, inserts, recovery, updates
from tablewarden.schema.hostel import (
    BOOKING_LINES,
    BOOKINGS,
    GUESTS,
    HOSTEL_TABLES,
    SERVICES,
    STAFF,
)
from tablewarden.schema.model import Field, ForeignKey, OnDelete, Table
from tablewarden.schema.registry import ADDRESSES, PERSONS
from tablewarden.sources.folder import Folder
from tablewarden.sources.store import TableStore
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_rows_equal, to_multiset
from tests.support.tables import NOON, make_change, make_import_lines, make_booking_line

# The logins and passwords in this module are fake test data.
STAFF_ROW = (1, "ann", "old", "Ann", "Lee", 1, NOON, None, 0)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (inserts.service_catalog_seed, SERVICES),
        (inserts.staff_insert_defaults, STAFF),
        (inserts.guests_insert_ignore, GUESTS),
        (inserts.guests_upsert, GUESTS),
        (inserts.persons_checked_insert, PERSONS),
        (updates.departure_bulk_update, BOOKINGS),
        (updates.stamp_inactive_staff, STAFF),
        (deletes.booking_delete_cascade, BOOKING_LINES),
        (deletes.parent_delete_set_null, BOOKINGS),
        (deletes.unused_addresses_delete, ADDRESSES),
        (recovery.booking_point_in_time_recovery, BOOKINGS),
    ],
)
def test_job_is_idempotent_and_preserves_schema(spark, database, job, table):
    data_dir = database(**generate_edge_case_tables())
    db = TableStore(spark, data_dir)
    original_df = db.read(table.name)

    job(spark, data_dir, data_dir)
    first_run_df = db.read(table.name)
    job(spark, data_dir, data_dir)

    assert first_run_df.dtypes == original_df.dtypes
    assert (
        to_multiset(original_df)
        != to_multiset(first_run_df)
        == to_multiset(db.read(table))
    )


def test_update_uses_original_values_and_stamps_only_changed_rows(spark):
    df = create_local_dataframe(
        spark, [(1, 2, 0), (3, 3, 0), (None, 5, 0)], "a int, b int, stamp int"
    )
    swapped_df = update(
        df, expr("a > 0"), {"a": col("b"), "b": col("a")}, {"stamp": lit(1)}
    )
    expected = [
        (2, 1, 1, True, True),
        (3, 3, 0, True, False),
        (None, 5, 0, False, False),
    ]
    assert_rows_equal(swapped_df, expected)


def test_update_does_not_evaluate_assignments_on_unmatched_rows(spark):
    updated_df = update(spark.range(3), expr("id != 0"), {"id": expr("6 DIV id")})
    assert_rows_equal(updated_df.select("id"), [(0,), (6,), (3,)])


def test_alter_column_flags_lossy_casts_instead_of_rounding(spark):
    df = create_local_dataframe(
        spark, [(Decimal("1.50"),), (Decimal("1.55"),), (None,)], "x decimal(5,2)"
    )
    altered_df = alter_column(df, Field("x", "decimal(5,1)")).select("x", "verdict")
    assert_rows_equal(
        altered_df, [(Decimal("1.5"), "ok"), (None, "does_not_fit"), (None, "ok")]
    )


def test_delete_cascades_transitively_unless_a_descendant_restricts_it(spark):
    def make_child_table(name, parent, on_delete):
        fields = (Field(f"{name}_id", "int"), Field("parent", "int"))
        foreign_key = ForeignKey(f"{name}_parent", "parent", parent, on_delete)
        return Table(name, fields, (f"{name}_id",), (foreign_key,))

    house = Table("house", (Field("house_id", "int"),), ("house_id",))
    room = make_child_table("room", house, OnDelete.CASCADE)
    bed = make_child_table("bed", room, OnDelete.CASCADE)
    lease = make_child_table("lease", room, OnDelete.RESTRICT)
    rows_by_table = {
        house: [(1,), (2,)],
        room: [(10, 1), (20, 2)],
        bed: [(11, 10), (21, 20)],
        lease: [(5, 20)],
    }
    table_dfs = {
        table.name: create_local_dataframe(spark, rows, table.ddl)
        for table, rows in rows_by_table.items()
    }

    result = delete_with_referential_actions(
        list(rows_by_table), table_dfs, {"house": spark.range(1, 4).toDF("house_id")}
    )

    expected = [(1, 0, "deleted"), (2, 1, "blocked"), (3, 0, "unknown")]
    assert_rows_equal(result.verdicts["house"], expected)
    assert list(result.remaining) == ["house", "room", "bed"]
    assert_rows_equal(result.remaining["bed"], [(21, 20)])


def test_rekey_quarantines_conflicting_bookings_and_their_lines(spark, database, out):
    data_dir = database(
        bookings=[(1,), (2,), (3,)],
        booking_lines=[
            make_booking_line(10, 1),
            make_booking_line(20, 2),
            make_booking_line(30, 3),
            make_booking_line(40, 4),
        ],
        change_log=[
            make_change(1, "bookings", "rekey", booking_id=1, new_booking_id=4),
            make_change(2, "bookings", "rekey", booking_id=4, new_booking_id=5),
            make_change(3, "bookings", "rekey", booking_id=2, new_booking_id=3),
        ],
    )

    deletes.booking_rekey_cascade(spark, data_dir, out.root.path)

    assert_rows_equal(out.read(BOOKINGS).select("booking_id"), [(5,), (3,)])
    lines_df = out.read(BOOKING_LINES)
    assert_rows_equal(
        lines_df.select("line_id", "booking_id"), [(10, 5), (30, 3), (40, 4)]
    )
    assert_rows_equal(
        out.read("bookings_clashing").select("old_id", "booking_id"), [(2, 3)]
    )
    assert_rows_equal(out.read("booking_lines_clashing").select("line_id"), [(20,)])


def test_rejected_transactions_are_reported_with_their_first_error(
    spark, database, out
):
    change_log = [
        make_change(1, "bookings", "insert", booking_id=1),
        make_change(2, "bookings", "insert", booking_id=2),
        make_change(3, "bookings", "insert", booking_id=3, guest_id=9, txn_id=2),
        make_change(4, "bookings", "insert", booking_id=4),
        make_change(5, "staff", "update", txn_id=4, outcome=None),
    ]

    recovery.committed_transactions_apply(
        spark, database(change_log=change_log), out.root.path
    )

    assert_rows_equal(out.read(BOOKINGS).select("booking_id"), [(1,)])
    expected_rejects = [(2, 3, "booking_guest"), (4, 5, "not_committed")]
    assert_rows_equal(out.read("refused_transactions"), expected_rejects)


def test_rejected_staff_inserts_are_quarantined_without_secrets(spark, database, out):
    change_log = [
        make_change(
            1, "staff", "insert", staff_id=1, login_name="taken", new_secret="sesame"
        ),
        make_change(2, "staff", "insert", staff_id=2, new_secret="sesame"),
        make_change(3, "staff", "insert", staff_id=2, login_name="bo"),
    ]
    inserts.staff_insert_defaults(
        spark, database(staff=[STAFF_ROW], change_log=change_log * 2), out.root.path
    )
    assert_rows_equal(
        out.read("refused_inserts"), [(1, 1, "taken", 1062), (2, 2, None, 1048)]
    )


def test_insert_report_counts_inserted_and_ignored_lines(spark, database, out):
    lines = make_import_lines(
        guests=[f"{guest_id};;;;;;;;;;" for guest_id in (1, 2, 2)] + ["cut"]
    )
    inserts.guests_insert_ignore(
        spark, database(guests=[(1,)], import_lines=lines), out.root.path
    )
    assert_rows_equal(out.read("insert_report"), [(1, 2)])
    assert_rows_equal(out.read("guest_insert_rejects").select("line_text"), [("cut",)])


def test_update_timestamp_defaults_to_run_start_time(spark, database):
    updated_row = updates.stamp_inactive_staff(
        spark, database(staff=[STAFF_ROW])
    ).first()
    assert abs(updated_row.updated_at - datetime.now()) < timedelta(days=1)
    assert updated_row.deactivated_on == updated_row.updated_at.date()


def test_audit_returns_current_batch_entries_and_appends_idempotently(
    spark, database, out
):
    for seq in (1, 1, 2):
        change_log = [
            make_change(seq, "staff", "update", staff_id=1, new_secret=f"new {seq}")
        ]
        data_dir = database(staff=[STAFF_ROW], change_log=change_log)
        audit_df = audit.secret_audit_from_snapshots(spark, data_dir, out.root.path)
        assert_rows_equal(
            audit_df, [(seq, "staff", 1, "PASSWORD_CHANGED", None, None, NOON)]
        )
    assert_rows_equal(out.read("audit_log").select("log_id", "seq"), [(1, 1), (2, 2)])


@pytest.mark.parametrize(
    "job",
    [
        deletes.booking_delete_cascade,
        deletes.parent_delete_set_null,
        deletes.booking_rekey_cascade,
    ],
)
def test_rerun_recovers_from_a_crash_at_any_publish_step(
    spark, database, monkeypatch, job
):
    tables = {
        "guests": [(9,)],
        "bookings": [(1, 9), (2, 9), (3, 9)],
        "booking_lines": [
            make_booking_line(10, 1),
            make_booking_line(20, 2),
            make_booking_line(30, 3),
        ],
        "change_log": [
            make_change(1, "bookings", "delete", booking_id=1),
            make_change(2, "guests", "delete", guest_id=9),
            make_change(3, "bookings", "rekey", booking_id=3, new_booking_id=4),
            make_change(4, "bookings", "rekey", booking_id=2, new_booking_id=3),
        ],
    }

    def collect_tables(data_dir):
        return [
            to_multiset(df)
            for df in TableStore(spark, data_dir).read_all(HOSTEL_TABLES[2:]).values()
        ]

    # Snapshot the directory just before each marker is written to simulate a crash at that step.
    data_dir = database(**tables)
    snapshot_dirs = []
    original_mark = Folder.mark

    def snapshot_then_mark(folder, marker):
        snapshot_dirs.append(
            shutil.copytree(data_dir, f"{data_dir}-stop-{len(snapshot_dirs)}")
        )
        original_mark(folder, marker)

    before = collect_tables(data_dir)
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "mark", snapshot_then_mark)
        job(spark, data_dir, data_dir)
    after = collect_tables(data_dir)

    assert len(snapshot_dirs) > 2
    assert before != after
    for snapshot_dir in snapshot_dirs:
        assert collect_tables(snapshot_dir) in (before, after)
        job(spark, snapshot_dir, snapshot_dir)
        assert collect_tables(snapshot_dir) == after


def test_update_report_counts_matched_and_changed_rows_separately(spark, database, out):
    bookings = [
        (1, None, NOON, None),
        (2, None, None, None),
        (3, None, NOON, NOON + timedelta(1)),
    ]
    updates.departure_bulk_update(spark, database(bookings=bookings), out.root.path)
    assert_rows_equal(out.read("update_report"), [(2, 1)])


def test_rejected_persons_are_quarantined_with_error_codes(spark, database, out):
    input_lines = [
        "1,A,B,a@b.c,\r",
        "2,A,B,plain,\r",
        "3,A,B,a@b.c,8\r",
        "4,A,B,a@b.c,\r",
    ]
    data_dir = database(
        persons=[(1,)], import_lines=make_import_lines(persons=input_lines)
    )
    inserts.persons_checked_insert(spark, data_dir, out.root.path)
    rejected_df = out.read("refused_persons").select("person_id", "error_code")
    assert_rows_equal(rejected_df, [(1, 1062), (2, 4025), (3, 1452)])
    assert_rows_equal(out.read(PERSONS).select("person_id"), [(1,), (4,)])
