"""Hostel database repairs: nullify orphaned references and hash plaintext secrets.

Only foreign keys with ON DELETE SET NULL semantics are nullified. A booking line with an unknown
booking or staff member needs manual review, so it is only reported. Repairs are idempotent and
never drop rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewarden.frames import Tables, run_concurrently, get_spark_session, union_all
from tablewarden.functions.secrets import (
    HASHED_ON_LOAD,
    hash_plaintext,
    is_plaintext,
    is_unhashed,
)
from tablewarden.operators.constraints import (
    nullify_orphan_references,
    count_rule_violations,
    flag_orphans,
    tally,
)
from tablewarden.plans.quality.findings import (
    dangling_lines,
    orphan_findings,
    count_unhashed_secrets,
    find_duplicate_logins,
)
from tablewarden.schema.hostel import (
    BOOKING_LINES,
    BOOKINGS,
    COUNTRIES,
    GUESTS,
    HOSTEL_TABLES,
    STAFF,
)
from tablewarden.schema.model import Table
from tablewarden.sources.store import TableStore, get_output_store


def booking_tables_cleanup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write repaired staff, bookings and lines, and return violation counts before and after.

    Booking lines that can't be repaired are reported in `dangling_lines`.
    """
    tables = TableStore(spark, data_dir).read_all(HOSTEL_TABLES)
    repaired_tables = repair_tables(tables)
    outputs = {
        table.name: repaired_tables[table.name].select(*table.columns)
        for table in (STAFF, BOOKINGS, BOOKING_LINES)
    }
    written_tables = get_output_store(spark, out_dir).write_all(
        {**outputs, "dangling_lines": dangling_lines(tables)}
    )
    counts_before = _run_quality_checks(tables).toDF("check_name", "found_before")
    counts_after = _run_quality_checks({**tables, **written_tables}).toDF(
        "check_name", "found_after"
    )
    return counts_before.join(counts_after, "check_name")


def bookings_orphan_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write bookings with orphaned guest and country IDs set to null; `cleared` counts them."""
    tables = TableStore(spark, data_dir).read_all([BOOKINGS, GUESTS, COUNTRIES])
    repaired = repair_table(BOOKINGS, tables)
    get_output_store(spark, out_dir).write(
        BOOKINGS.name, repaired.select(*BOOKINGS.columns)
    )
    return repaired.select(*BOOKINGS.columns, "cleared")


def staff_secret_hashing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write staff with plaintext secrets hashed, and flag the secrets that remain unhashed.

    `hashing_report` holds the number of unhashed secrets before the change.
    """
    staff = TableStore(spark, data_dir).read(STAFF)
    repaired = repair_table(STAFF, {STAFF.name: staff})
    get_output_store(spark, out_dir).write_all(
        {
            STAFF.name: repaired.select(*STAFF.columns),
            "hashing_report": count_unhashed_secrets(staff),
        }
    )
    return repaired.selectExpr(
        "staff_id", "secret_value", "repaired AS hashed_now"
    ).withColumn("still_unhashed", is_unhashed("secret_value"))


def repair_table(table: Table, tables: Tables) -> DataFrame:
    """Repair one table, checking foreign keys only against the parent tables in `tables`.

    Adds a `repaired` flag and a `cleared` count of nullified references to each row.
    """
    foreign_keys = [fk for fk in table.links_into(tables) if fk.clearable]
    df = nullify_orphan_references(
        flag_orphans(tables[table.name], foreign_keys, tables), foreign_keys
    )
    column_updates = {"repaired": col("cleared") > 0}
    if HASHED_ON_LOAD in df.columns:
        column_updates["repaired"] |= col(HASHED_ON_LOAD)
    for secret_column in (field.name for field in table.fields if field.secret):
        column_updates["repaired"] |= is_plaintext(secret_column)
        column_updates[secret_column] = hash_plaintext(secret_column)
    return df.withColumns(column_updates)


def repair_tables(tables: Tables) -> dict[str, DataFrame]:
    """Apply `repair_table` to all six hostel tables and return the results by table name."""
    repaired_dfs = run_concurrently(
        get_spark_session(tables),
        lambda table: repair_table(table, tables),
        HOSTEL_TABLES,
    )
    return {
        table.name: df for table, df in zip(HOSTEL_TABLES, repaired_dfs, strict=True)
    }


def _run_quality_checks(tables: Tables) -> DataFrame:
    staff = tables[STAFF.name]
    return union_all(
        [
            orphan_findings(tables),
            count_rule_violations(tables[BOOKING_LINES.name], BOOKING_LINES.rules),
            count_unhashed_secrets(staff),
            tally(find_duplicate_logins(staff), {"repeated_login": "count(*)"}),
        ]
    )
