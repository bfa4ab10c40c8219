"""Tests for altering text columns, adding a unique constraint, and regex search."""

import pytest

from tablewarden.errors import VerificationError
from tablewarden.frames import create_local_dataframe
from tablewarden.operators.changes import alter_column
from tablewarden.operators.constraints import verify_constraints
from tablewarden.operators.sequential import SliceConfig
from tablewarden.plans.changes.alter import (
    STAFF_WITH_UNIQUE_LOGIN,
    alter_text_column,
    staff_unique_login,
)
from tablewarden.plans.names.patterns import search_column
from tablewarden.plans.quality.keys import composite_key_check
from tablewarden.plans.sql_parts import unicode_key
from tablewarden.schema.hostel import STAFF
from tablewarden.schema.model import Field
from tablewarden.sources.store import TableStore
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.tables import NOON, make_change


def test_alter_column_enforces_varchar_length(spark):
    df = create_local_dataframe(
        spark, [("🎲" * 10,), ("12345678901",), (None,)], "postcode string"
    )
    altered_df = alter_column(df, Field("postcode", "varchar(10)", required=True))
    expected = [("🎲" * 10, None), (None, 1406), (None, 1048)]
    assert_rows_equal(altered_df.select("postcode", "error_code"), expected)


def test_new_collation_is_persisted_with_table(spark, database, out):
    names = ["Müller", "MUELLER ", "Muller", "Müller-Lüdenscheidt", None]
    data_dir = database(
        guests=[(key, None, None, name) for key, name in enumerate(names)]
    )
    options = {
        "table": "guests",
        "column": "last_name",
        "max_length": 9,
        "collation": "phonebook",
    }

    result_df = alter_text_column(spark, data_dir, out.root.path, **options)

    expected = [
        (0, 2, None),
        (1, 2, None),
        (2, 1, None),
        (3, None, 1406),
        (4, None, None),
    ]
    assert_rows_equal(
        result_df.select("guest_id", "equal_rows", "error_code"), expected
    )
    assert out.read("guests_last_name_quarantine").first().old_value == names[3]
    conflicts_df = composite_key_check(
        spark, out.root.path, table="guests", key=["last_name"]
    )
    assert_rows_equal(
        conflicts_df.where("breaks_unique").select("last_name", "row_count"),
        [(names[1], 2)],
    )


def test_rejected_insert_does_not_reserve_id_or_login(spark, database, out):
    inserts = [
        (2, "Bo"),
        (3, "BO "),
        (3, "Cy"),
        (1, "Di"),
        (4, "di"),
        (None, "Ed"),
        (5, None),
    ]
    data_dir = database(
        staff=[(1, "Ann", *[None] * 4, NOON), (2, "ann ", *[None] * 4, NOON)],
        change_log=[
            make_change(seq, "staff", "insert", staff_id=key, login_name=login)
            for seq, (key, login) in enumerate(inserts, start=10)
        ],
    )

    result_df = staff_unique_login(
        spark, data_dir, out.root.path, slicing=SliceConfig(events=2)
    )

    assert_rows_equal(
        result_df.where("verdict != 'stored'").select(
            "offer_id", "verdict", "holder_id"
        ),
        [
            *(
                (2, "repeated_login", 1),
                (11, "repeated_login", 2),
                (13, "repeated_id", 1),
            ),
            *((15, "null_value", None), (16, "null_value", None)),
        ],
    )
    assert_rows_equal(
        out.read(STAFF).select("staff_id", "login_name", "is_active"),
        [(1, "Ann", None), (2, "Bo", 1), (3, "Cy", 1), (4, "di", 1)],
    )
    assert_rows_equal(
        out.read("refused_staff").groupBy("error_code").count(), [(1048, 2), (1062, 3)]
    )
    with pytest.raises(VerificationError, match="repeated_login_name"):
        verify_constraints(
            TableStore(spark, data_dir).read_all([STAFF]), [STAFF_WITH_UNIQUE_LOGIN]
        )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_unique_login_matches_row_by_row_inserts(request, spark, data):
    data_dir = request.getfixturevalue(data)
    candidates_sql = f"""
        SELECT *, {unicode_key("login_name")} FROM (
            SELECT 'staff', staff_id AS offer_id, staff_id, login_name FROM staff
            UNION SELECT 'change_log', seq, staff_id, login_name FROM change_log
            WHERE target_table = 'staff' AND op = 'insert' AND outcome = 'commit')
        ORDER BY 1 DESC, 2"""
    staff_id_by_login, expected = {}, []
    for *candidate, login_key in (
        row.values() for row in run_sql(candidates_sql, data_dir).to_pylist()
    ):
        if None in candidate:
            expected.append((*candidate, "null_value", None))
        elif candidate[2] in staff_id_by_login.values():
            expected.append((*candidate, "repeated_id", candidate[2]))
        elif login_key in staff_id_by_login:
            expected.append(
                (*candidate, "repeated_login", staff_id_by_login[login_key])
            )
        else:
            expected.append((*candidate, "stored", None))
            staff_id_by_login[login_key] = candidate[2]
    assert_rows_equal(staff_unique_login(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("pattern", "found"),
    [
        ("^öl", ["ÖLWEG"]),
        ("aß", ["STRAẞE"]),
        ("a.b", ["a\rb"]),
        ("i", ["I"]),
        (r"^\D$", [*"Iİı"]),
    ],
)
def test_search_uses_per_character_case_folding(spark, database, pattern, found):
    streets = [
        "ÖLWEG",
        "o\u0308l",
        "x\nöl",
        "Strasse",
        "STRAẞE",
        "a\rb",
        "a\nb",
        *"Iİı",
        None,
    ]
    data_dir = database(addresses=list(enumerate(streets)))
    matches_df = search_column(spark, data_dir, column="street", pattern=pattern)
    assert_rows_equal(matches_df.select("street"), [(street,) for street in found])
