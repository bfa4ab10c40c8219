"""Tests for the output of data quality checks and repairs, and for repair idempotency."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewarden.errors import ConstraintViolationError, VerificationError
from tablewarden.plans.quality import (
    addresses,
    hostel_checks,
    keyed_registry,
    keys,
    repair,
)
from tablewarden.plans.quality.sql import ADDRESS_KEEP_FIRST
from tablewarden.schema.hostel import BOOKING_LINES, BOOKINGS, STAFF
from tablewarden.schema.registry import ADDRESSES, PERSONS
from tablewarden.sources.store import TableStore
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_rows_equal, to_multiset
from tests.support.tables import NOON, make_booking_line


def test_booking_tables_cleanup_is_idempotent(spark, database):
    data_dir = database(**generate_edge_case_tables())
    db = TableStore(spark, data_dir)

    def collect_tables():
        return [
            to_multiset(db.read(table)) for table in (STAFF, BOOKINGS, BOOKING_LINES)
        ]

    dirty = collect_tables()
    repair.booking_tables_cleanup(spark, data_dir, data_dir)
    clean = collect_tables()
    repair.booking_tables_cleanup(spark, data_dir, data_dir)

    assert [rows.total() for rows in clean] == [rows.total() for rows in dirty]
    assert dirty != clean == collect_tables()


def test_registry_cleanup_creates_no_orphans_and_rerun_remaps_nothing(
    spark, awkward_dir, out
):
    first_run_df = addresses.registry_cleanup(spark, awkward_dir, out.root.path)

    assert not first_run_df.where("remapped").isEmpty()
    unknown_address_df = out.read("remaining_violations").where(
        "rule_name = 'unknown_address'"
    )
    assert unknown_address_df.count() == out.read("orphaned_persons").count()
    assert (
        dict(out.read("row_counts").collect())["addresses"]
        == out.read(ADDRESSES).count()
    )
    assert addresses.registry_cleanup(spark, out.root.path).where("remapped").isEmpty()


def test_deduplicated_addresses_are_queryable_in_sql(spark, database):
    rows = [
        (3, "Straße"),
        (None, "STRASSE "),
        (2, "strasse"),
        (2, "Strasse"),
        (2, "Weg"),
    ]
    addresses.address_survivors(spark, database(addresses=rows))
    deduplicated_df = spark.sql(
        "SELECT address_id, street, merged_rows FROM address_survivors"
    )
    assert_rows_equal(deduplicated_df, [(2, "Strasse", 4), (2, "Weg", 1)])


@pytest.mark.usefixtures("many_partitions")
def test_exact_duplicates_are_numbered_across_partitions(spark, database, out):
    duplicates = [(1, "Weg")] * 150 + [(2, "WEG")] * 50
    data_dir = database(addresses=[*duplicates, (3, "Hof"), (None, "Zeile")])

    numbered_df = addresses.address_keep_first(spark, data_dir, out.root.path)

    assert_matches_sql(numbered_df, ADDRESS_KEEP_FIRST, data_dir)
    assert_rows_equal(out.read(ADDRESSES).select("address_id"), [(1,), (3,), (None,)])


def test_valid_and_quarantined_rows_reconcile_with_input(spark, awkward_dir, out):
    hostel_checks.hostel_constraint_violations(spark, awkward_dir, out.root.path)

    for table in (BOOKINGS, BOOKING_LINES):
        quarantined_df = out.read(f"{table.name}_quarantine").drop("violations")
        original_df = TableStore(spark, awkward_dir).read(table)
        assert to_multiset(out.read(table)) + to_multiset(
            quarantined_df
        ) == to_multiset(original_df)


def test_strict_validation_raises_without_writing(spark, database, out):
    data_dir = database(booking_lines=[make_booking_line(4, None, "-10")])
    with pytest.raises(ConstraintViolationError, match="4025: row 4 of booking_lines"):
        hostel_checks.hostel_constraint_violations(
            spark, data_dir, out.root.path, strict=True
        )
    assert not out.root.exists()


def test_strict_acceptance_checks_write_results_before_raising(spark, database, out):
    data_dir = database(booking_lines=[make_booking_line(1, 9, "-10")])
    with pytest.raises(VerificationError, match="line_booking, negative_price$"):
        hostel_checks.database_acceptance_checks(
            spark, data_dir, out.root.path, strict=True
        )
    assert (out.read("check_results").count(), out.read("row_counts").count()) == (
        11,
        6,
    )


def test_acceptance_checks_allow_line_with_placeholder_staff_id(spark, database):
    data_dir = database(
        bookings=[(1,)], booking_lines=[make_booking_line(1, 1, staff_id=0)]
    )
    assert hostel_checks.database_is_acceptable(spark, data_dir)


def test_acceptance_checks_raise_on_schema_mismatch(spark, database):
    data_dir = database()
    pq.write_table(
        pa.table({"country_id": ["1"]}), f"{data_dir}/countries.parquet/0.parquet"
    )
    with pytest.raises(
        VerificationError, match="country_id: declared bigint, stored string"
    ):
        hostel_checks.database_acceptance_checks(spark, data_dir)


def test_key_profile_counts_duplicate_ids(spark, database):
    profile_df = keys.key_profile(
        spark,
        database(
            booking_lines=[
                make_booking_line(1, 1),
                make_booking_line(1, 2),
                make_booking_line(2, 3),
            ]
        ),
    )
    line_id_stats_df = profile_df.where("column_name = 'line_id'").select(
        "distinct_count", "top_count"
    )
    assert_rows_equal(line_id_stats_df, [(2, 2)])


def test_string_keys_conflict_under_their_collation(spark, database):
    logins = enumerate(["Ann", "ann ", " ann"])
    staff = [
        {"staff_id": staff_id, "login_name": login, "updated_at": NOON}
        for staff_id, login in logins
    ]
    data_dir = database(staff=staff)
    conflicts_df = keys.composite_key_check(
        spark, data_dir, table="staff", key=["login_name"]
    )
    assert_rows_equal(conflicts_df, [("Ann", 2, 1062, True)])


def test_hashing_report_counts_previously_unhashed_secrets(spark, database, out):
    # These passwords are fake test data.
    secrets = enumerate(["sesame", None, "0f" * 32])
    staff = [
        (staff_id, "ann", secret, None, None, 1, NOON) for staff_id, secret in secrets
    ]
    repair.staff_secret_hashing(spark, database(staff=staff), out.root.path)
    assert_rows_equal(out.read("hashing_report"), [("unhashed_secret", 2)])


def test_keyed_registry_accounts_for_every_row_and_is_idempotent(spark, database):
    address_fields = ("Hofstraße", "1", "0123", "Köln", None)
    data_dir = database(
        addresses=[
            (2, *address_fields),
            (2, *address_fields),
            (3, "HOFSTRASSE ", *address_fields[1:]),
            (4, "Weg", "1", "1" * 11),
        ],
        persons=[
            (1, "A", "B", "a@b.c", 3),
            (1, None, "B", "a@b.c", 2),
            (2, "A", "B", "a@b.c", 4),
        ],
    )
    db = TableStore(spark, data_dir)

    assert_rows_equal(
        keyed_registry.registry_keyed_publish(spark, data_dir, data_dir),
        [
            ("addresses", 2, "stored", None, 2),
            ("addresses", 2, "quarantined", 1062, None),
            ("addresses", 3, "merged", None, 2),
            ("addresses", 4, "quarantined", 1406, None),
            ("persons", 1, "stored", None, 2),
            ("persons", 1, "quarantined", 1062, None),
            ("persons", 2, "quarantined", 1452, None),
        ],
    )
    assert_rows_equal(
        db.read("keying_report"), [("addresses", 4, 1, 1, 2), ("persons", 3, 1, 0, 2)]
    )

    keyed_registry.registry_keyed_publish(spark, data_dir, data_dir)
    assert_rows_equal(db.read(ADDRESSES), [(2, *address_fields)])
    assert_rows_equal(db.read(PERSONS), [(1, "A", "B", "a@b.c", 2)])
