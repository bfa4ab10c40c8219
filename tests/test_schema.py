"""Tests for schema definitions and constraint validation on user-defined tables."""

import pytest

from tablewarden.frames import create_local_dataframe
from tablewarden.operators.constraints import with_violations
from tablewarden.schema.hostel import HOSTEL_TABLES
from tablewarden.schema.model import (
    Field,
    ForeignKey,
    Rule,
    Table,
    not_null,
    topological_sort,
)
from tests.support.compare import assert_rows_equal

ROOMS = Table("rooms", (Field("room", "string"),), key=("room",))
BEDS = Table(
    "beds",
    (Field("room", "string"), Field("bed_no", "int"), Field("width", "int")),
    key=("room", "bed_no"),
    foreign_keys=(ForeignKey("bed_room", "room", ROOMS),),
    rules=(Rule("too_narrow", "width < 70"), not_null("null_key", "room", "bed_no")),
)


def test_primary_key_must_reference_declared_columns():
    with pytest.raises(ValueError, match="no column number"):
        Table("rooms", ROOMS.fields, key=("number",))


def test_topological_sort_orders_parents_before_children():
    sorted_tables = topological_sort(reversed(HOSTEL_TABLES))
    for index, table in enumerate(sorted_tables):
        assert all(fk.parent in sorted_tables[:index] for fk in table.foreign_keys)
    assert set(sorted_tables) == set(HOSTEL_TABLES)


def test_reports_all_violations_with_composite_key_and_string_foreign_key(spark):
    beds = [
        ("A", 1, 90),
        ("A", 1, 60),
        ("A", 2, None),
        ("B", 1, 90),
        *[(None, 1, 90)] * 2,
    ]
    parents = {"rooms": create_local_dataframe(spark, [("A",)], ROOMS.ddl)}

    validated_df = with_violations(
        create_local_dataframe(spark, beds, BEDS.ddl), BEDS, parents, check_key=True
    )

    assert_rows_equal(
        validated_df.selectExpr("room", "width", "inline(violations)"),
        [
            ("A", 90, "repeated_id", 1062),
            ("A", 60, "repeated_id", 1062),
            ("A", 60, "too_narrow", 4025),
            ("B", 90, "bed_room", 1452),
            *[(None, 90, "null_key", 1048)] * 2,
        ],
    )
