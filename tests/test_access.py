"""Tests for the access control jobs, with hand-computed expected results. All users are fictional."""

import pytest

from tablewarden.plans.access import history, privileges, reports, requests
from tests.support.compare import assert_rows_equal
from tests.support.tables import NOON, write_database


def make_access_log(*rows):
    """Yield log rows from (verb, principal, role) or (verb, principal, privilege, object, *columns)."""
    for seq, (verb, principal, *rest) in enumerate(rows):
        detail_fields = (
            rest
            if "role" in verb
            else [None, rest[0], "hostel", rest[1], list(rest[2:])]
        )
        yield (seq, NOON, verb, principal, *detail_fields)


ACCESS_RULES = [
    ("grant", "front_desk", "SELECT", "staff", "staff_id", "login_name"),
    ("grant", "management", "SELECT", "*"),
    ("revoke", "management", "SELECT", "staff"),
    ("grant", "ann", "UPDATE", "countries"),
    ("add_role", "ann", "front_desk"),
    ("default_role", "ann", "front_desk"),
    ("add_role", "bo", "management"),
    ("add_role", "cy", "management"),
    ("request", "ann", "SELECT", "staff", "login_name"),
    ("request", "ann", "SELECT", "staff", "login_name", "secret_value"),
    ("request", "ann", "DELETE", "staff"),
    ("request", "bo", "SELECT", "staff", "staff_id"),
    ("request", "cy", "SELECT", "staff", "secret_value"),
    ("default_role", "cy", "management"),
]
EXPECTED_DECISIONS = [
    (8, "ann", "allowed", None),
    (9, "ann", "column_denied", 1143),
    (10, "ann", "table_denied", 1142),
    (11, "bo", "table_denied", 1142),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {
        "access_log": [*make_access_log(*ACCESS_RULES)],
        "staff": [(1, "ann", "sesame", "A", "L", 1, NOON)],
    }
    return write_database(tmp_path_factory.mktemp("access"), tables)


def test_audit_ignores_revoke_at_different_scope_and_inactive_role(spark, data_dir):
    audit_df = requests.access_request_audit(spark, data_dir)
    assert_rows_equal(audit_df, [*EXPECTED_DECISIONS, (12, "cy", "allowed", None)])


def test_point_in_time_audit_applies_role_only_after_activation(spark, data_dir):
    audit_df = history.access_request_audit_at_time(spark, data_dir)
    assert_rows_equal(audit_df, [*EXPECTED_DECISIONS, (12, "cy", "table_denied", 1142)])


def test_effective_privileges_distinguish_direct_and_inherited_grants(spark, data_dir):
    privileges_df = privileges.effective_privileges(spark, data_dir).where(
        "principal IN ('ann', 'bo')"
    )
    assert_rows_equal(
        privileges_df.drop("principal", "db_name"),
        [
            ("staff", "staff_id", "SELECT", True),
            ("staff", "login_name", "SELECT", True),
            ("countries", "country_id", "UPDATE", False),
            ("countries", "country_name", "UPDATE", False),
        ],
    )


def test_lists_active_and_unused_grants(spark, data_dir):
    unused_grant = ("ann", "UPDATE", "hostel", "countries", None)
    assert_rows_equal(
        requests.unused_grants(spark, data_dir),
        [unused_grant, ("front_desk", "SELECT", "hostel", "staff", "staff_id")],
    )
    assert_rows_equal(
        privileges.granted_privileges(spark, data_dir),
        [
            unused_grant,
            ("front_desk", "SELECT", "hostel", "staff", "login_name, staff_id"),
            ("management", "SELECT", "hostel", "*", None),
        ],
    )


def test_front_desk_extract_excludes_secret_column(spark, data_dir, out):
    privileges.staff_role_extract(spark, data_dir, out.root.path)
    assert out.read("staff_for_front_desk").columns == [
        "role_name",
        "staff_id",
        "login_name",
    ]
    assert out.read("staff_for_management").first().secret_value == "sesame"


def test_views_require_select_and_routines_require_execute(spark, database):
    log_rows = [
        ("grant", "desk", "ALL", "booking_net"),
        ("grant", "desk", "ALL", "top_services"),
        ("grant", "desk", "ALL", "month_detail"),
        ("default_role", "ann", "desk"),
    ]
    event_rows = [
        ("revoke", "desk", "EXECUTE", "month_detail"),
        ("add_role", "ann", "desk"),
        ("grant", "ann", "SELECT", "revenue_summary"),
        ("grant", "ann", "SELECT", "top_services", "net"),
        ("grant", "ann", "SELECT", "booking_revenue", "net"),
    ]
    data_dir = database(
        access_log=[*make_access_log(*log_rows)],
        access_events=[*make_access_log(*event_rows)],
    )
    assert_rows_equal(
        reports.view_routine_privileges(spark, data_dir),
        [
            ("desk", "booking_net", None, "EXECUTE", False),
            ("desk", "top_services", None, "SELECT", False),
            ("ann", "booking_net", None, "EXECUTE", True),
            ("ann", "top_services", None, "SELECT", True),
            ("ann", "booking_revenue", "net", "SELECT", False),
        ],
    )
