"""Shared data quality checks for auditing the hostel database.

Counts are returned as `check_name` and `violations` rows, and cover only the tables passed in.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablewarden.frames import Tables, union_all
from tablewarden.functions.secrets import is_unhashed
from tablewarden.operators.constraints import (
    count_rule_violations,
    count_orphans,
    flag_orphans,
    is_orphan,
    tally,
)
from tablewarden.operators.dedup import find_duplicates
from tablewarden.schema.hostel import BOOKING_LINES, HOSTEL_TABLES


def orphan_findings(tables: Tables) -> DataFrame:
    """Count the orphaned rows for each foreign key."""
    return union_all(
        count_orphans(tables[table.name], foreign_keys, tables)
        for table in HOSTEL_TABLES
        if table.name in tables and (foreign_keys := table.links_into(tables))
    )


def rule_findings(tables: Tables) -> DataFrame:
    """Count the rows that violate each declared rule."""
    return union_all(
        count_rule_violations(tables[table.name], table.rules)
        for table in HOSTEL_TABLES
        if table.name in tables and table.rules
    )


def count_unhashed_secrets(staff: DataFrame) -> DataFrame:
    """Count the staff whose secret is missing or not hashed."""
    flags = staff.select(is_unhashed("secret_value").alias("unhashed"))
    return tally(flags, {"unhashed_secret": "count_if(unhashed)"})


def dangling_lines(tables: Tables) -> DataFrame:
    """Return booking lines with an unknown booking or staff member, with a flag per foreign key."""
    foreign_keys = [fk for fk in BOOKING_LINES.foreign_keys if not fk.clearable]
    flagged = flag_orphans(tables[BOOKING_LINES.name], foreign_keys, tables)
    return flagged.where(" OR ".join(map(is_orphan, foreign_keys))).selectExpr(
        BOOKING_LINES.id,
        *(fk.column for fk in foreign_keys),
        *(f"{is_orphan(fk)} AS {fk.name}" for fk in foreign_keys),
    )


def find_duplicate_logins(staff: DataFrame) -> DataFrame:
    """Return one row per login name shared by multiple staff members."""
    return find_duplicates(
        staff, ["login_name"], expr("min(staff_id) AS first_staff_id")
    ).selectExpr("first_staff_id", "login_name", "row_count AS staff_count")
