"""Tests that constrained log replay matches a serial reference implementation."""

from datetime import datetime, timedelta

import pytest

from tablewarden.operators.sequential import SliceConfig
from tablewarden.plans.replay.job import (
    constrained_log_replay,
    database_point_in_time_recovery,
)
from tablewarden.schema.hostel import AUDIT_LOG, BOOKING_LINES, HOSTEL_TABLES
from tests.support.compare import assert_rows_equal
from tests.support.serial import HostelReferenceModel
from tests.support.tables import NOON, make_change, make_booking_line


def assert_tables_match_reference(store, reference):
    for table in HOSTEL_TABLES:
        rows = [
            tuple(map(row.get, table.columns))
            for row in reference.tables[table.name].values()
        ]
        assert_rows_equal(store.read(table), rows)


def make_staff_row(staff_id):
    """Return a staff row with dummy credentials."""
    return {
        "staff_id": staff_id,
        "login_name": "ann",
        "secret_value": "old",
        "updated_at": NOON,
    }


@pytest.mark.parametrize(
    ("data", "slicing"),
    [
        ("sample_dir", SliceConfig()),
        ("awkward_dir", SliceConfig(70, at_once=3)),
        ("empty_dir", SliceConfig()),
    ],
)
def test_replay_matches_reference_model(request, spark, out, data, slicing):
    data_dir = request.getfixturevalue(data)
    reference = HostelReferenceModel(data_dir)

    outcomes_df = constrained_log_replay(
        spark, data_dir, out.root.path, slicing=slicing
    )

    assert_rows_equal(outcomes_df, reference.outcomes)
    assert_rows_equal(
        out.read(AUDIT_LOG).select("log_id", "record_id", "changed_at"), reference.audit
    )
    assert_tables_match_reference(out, reference)


@pytest.mark.parametrize(
    ("data", "until"),
    [
        ("sample_dir", datetime(2026, 6, 8, 14)),
        ("awkward_dir", datetime(2026, 6, 10, 2)),
    ],
)
def test_recovery_from_both_logs_matches_reference_model(
    request, spark, out, data, until
):
    data_dir = request.getfixturevalue(data)
    reference = HostelReferenceModel(data_dir, until)

    recovered_df = database_point_in_time_recovery(
        spark, data_dir, out.root.path, until=until
    )

    assert_tables_match_reference(out, reference)
    assert_rows_equal(
        recovered_df.select("table_name", "record_id"),
        [(name, key) for name, rows in reference.tables.items() for key in rows],
    )


@pytest.mark.parametrize(("lines", "takes_passes"), [(30, False), (2, True)])
def test_only_skewed_line_keys_require_multiple_passes(
    spark, database, out, caplog, lines, takes_passes
):
    ops = ("delete", "insert", "update")
    log = [
        make_change(
            seq,
            "booking_lines",
            ops[seq // lines % 3],
            **make_booking_line(seq % lines, None, quantity=seq)
        )
        for seq in range(90)
    ]
    log.append(
        make_change(90, "booking_lines", "insert", **make_booking_line(99, None))
    )
    data_dir = database(
        staff=[make_staff_row(0)],
        booking_lines=[make_booking_line(1, None)],
        desk_log=log,
    )
    until = NOON + timedelta(hours=1)

    with caplog.at_level("INFO", "tablewarden.operators.sequential"):
        database_point_in_time_recovery(
            spark, data_dir, out.root.path, until=until, slicing=SliceConfig(30)
        )

    assert_tables_match_reference(out, HostelReferenceModel(data_dir, until))
    assert ("Running" in caplog.text) == takes_passes


def test_edge_case_log_covers_all_verdicts_and_error_codes(awkward_dir):
    *_, verdicts, error_codes = map(
        set, zip(*HostelReferenceModel(awkward_dir).outcomes, strict=True)
    )
    assert verdicts == {"applied", "refused", "no_match", "rolled_back", "unsupported"}
    assert error_codes == {None, 1048, 1062, 1451, 1452, 1644}


def test_each_statement_sees_effects_of_earlier_statements(spark, database, out):
    cases = [
        (make_change(1, "staff", "delete", staff_id=5), "refused", 1451),
        (
            make_change(2, "bookings", "rekey", booking_id=1, new_booking_id=2),
            "refused",
            1062,
        ),
        (
            make_change(3, "bookings", "delete", booking_id=2, outcome="rollback"),
            "rolled_back",
            None,
        ),
        (make_change(4, "bookings", "delete", booking_id=2), "applied", None),
        (make_change(5, "staff", "delete", staff_id=5), "applied", None),
        (
            make_change(6, "bookings", "rekey", booking_id=1, new_booking_id=2),
            "applied",
            None,
        ),
        (make_change(7, "bookings", "update", booking_id=1), "no_match", None),
        (make_change(8, "guests", "delete", guest_id=9), "applied", None),
        (
            make_change(9, "bookings", "update", booking_id=2, guest_id=9),
            "refused",
            1452,
        ),
        (
            make_change(10, "bookings", "insert", arrival=NOON, departure=NOON),
            "refused",
            1644,
        ),
    ]
    data_dir = database(
        guests=[(9,)],
        staff=[{"staff_id": 5, "login_name": "ann", "updated_at": NOON}],
        bookings=[(1, 9), (2, 9)],
        booking_lines=[make_booking_line(1, 1), make_booking_line(2, 2, staff_id=5)],
        change_log=[change for change, *_ in cases],
    )

    outcomes_df = constrained_log_replay(
        spark, data_dir, out.root.path, slicing=SliceConfig(events=2)
    )

    expected = [(change["seq"], *outcome) for change, *outcome in cases]
    assert_rows_equal(outcomes_df.select("seq", "verdict", "error_code"), expected)
    assert_rows_equal(out.read("bookings"), [(2, None, None, None, None)])
    assert_rows_equal(out.read(BOOKING_LINES).select("line_id", "booking_id"), [(1, 2)])


def test_auto_increment_ids_do_not_depend_on_later_changes(spark, database):
    cases = [
        (make_change(1, "bookings", "insert"), 2001, "applied"),
        (make_change(2, "bookings", "update", booking_id=2001), 2001, "applied"),
        (
            make_change(3, "bookings", "rekey", booking_id=77, new_booking_id=9000),
            77,
            "no_match",
        ),
        (make_change(4, "bookings", "insert"), 2002, "applied"),
        (
            make_change(5, "bookings", "rekey", booking_id=2002, new_booking_id=3000),
            2002,
            "applied",
        ),
        (make_change(6, "bookings", "delete", booking_id=3000), 3000, "applied"),
        (make_change(7, "bookings", "insert"), 3001, "applied"),
    ]
    for prefix in (cases, cases[:1]):
        data_dir = database(
            bookings=[(2000,)], change_log=[change for change, *_ in prefix]
        )
        outcomes_df = constrained_log_replay(spark, data_dir).select(
            "seq", "record_id", "verdict"
        )
        assert_rows_equal(
            outcomes_df, [(change["seq"], *outcome) for change, *outcome in prefix]
        )


def test_independent_rekey_chains_do_not_require_multiple_passes(
    spark, database, out, caplog
):
    ids = range(1, 31)
    rekeys = [
        make_change(
            old_id, "bookings", "rekey", booking_id=old_id, new_booking_id=old_id + 100
        )
        for old_id in (key + offset for offset in (0, 100, 200) for key in ids)
    ]
    updates = [
        make_change(
            seq,
            "bookings",
            "update",
            booking_id=101,
            arrival=NOON + timedelta(days=seq),
        )
        for seq in (0, *range(40, 90), 140)
    ]
    data_dir = database(bookings=[(key,) for key in ids], change_log=rekeys + updates)
    reference = HostelReferenceModel(data_dir)

    with caplog.at_level("INFO", "tablewarden.operators.sequential"):
        outcomes_df = constrained_log_replay(
            spark, data_dir, out.root.path, slicing=SliceConfig(30)
        )

    assert_rows_equal(outcomes_df, reference.outcomes)
    assert_tables_match_reference(out, reference)
    assert "Running" not in caplog.text


def test_replay_preserves_existing_audit_entries(spark, database, out):
    for seq in (1, 2):
        update = make_change(
            seq, "staff", "update", staff_id=5, login_name="ann", new_secret="new"
        )
        data_dir = database(staff=[make_staff_row(5)], change_log=[update])
        constrained_log_replay(spark, data_dir, out.root.path)
    assert_rows_equal(out.read(AUDIT_LOG).select("log_id", "seq"), [(1, 1), (2, 2)])


def test_recovery_enforces_staff_foreign_key_across_logs_until_cutoff(spark, database):
    def make_line_change(seq, op, line_id, staff_id, **kwargs):
        return make_change(
            seq,
            "booking_lines",
            op,
            **make_booking_line(line_id, None, staff_id=staff_id),
            **kwargs
        )

    cutoff = NOON + timedelta(hours=1)
    data_dir = database(
        staff=[make_staff_row(5), make_staff_row(6), make_staff_row(7)],
        booking_lines=[
            make_booking_line(1, None, staff_id=5),
            make_booking_line(2, None, staff_id=6),
        ],
        change_log=[
            make_change(seq, "staff", "delete", staff_id=seq + 3) for seq in (2, 3, 4)
        ],
        desk_log=[
            make_line_change(1, "update", 1, staff_id=7),
            make_line_change(2, "update", 2, staff_id=5),
            make_line_change(9, "insert", 3, staff_id=7, logged_at=cutoff),
        ],
    )

    recovered_df = database_point_in_time_recovery(spark, data_dir, until=cutoff)

    assert_rows_equal(
        recovered_df.select("table_name", "record_id", "staff_id"),
        [
            ("staff", 6, 6),
            ("staff", 7, 7),
            ("booking_lines", 1, 7),
            ("booking_lines", 2, 6),
        ],
    )
    with pytest.raises(ValueError, match="must not be the source"):
        database_point_in_time_recovery(spark, data_dir, data_dir)
