"""Delete and rekey rows that may be referenced by foreign keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tablewarden.frames import union_all
from tablewarden.operators.chains import resolve_id_chains
from tablewarden.operators.changes import with_not_in
from tablewarden.operators.joins import with_membership_flag
from tablewarden.operators.referential import (
    DeleteResult,
    delete_with_referential_actions,
    remap_ids,
)
from tablewarden.plans.changes.log import get_committed_statements
from tablewarden.schema.hostel import (
    BOOKING_LINES,
    BOOKINGS,
    COUNTRIES,
    GUESTS,
    HOSTEL_TABLES,
    SERVICES,
    STAFF,
)
from tablewarden.schema.logs import CHANGE_LOG
from tablewarden.schema.model import Field, Table
from tablewarden.schema.registry import ADDRESSES, PERSONS
from tablewarden.sources.scratch import materialize
from tablewarden.sources.store import TableStore, get_output_store

APPLIED_REKEYS = Table(
    "applied_rekeys", (Field("seq", "bigint", required=True),), key=("seq",)
)


def booking_delete_cascade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the requested bookings, cascade to their lines, and list every deleted row."""
    removed = _apply_logged_deletes(spark, data_dir, out_dir, [BOOKINGS]).removed
    return union_all(
        removed[table.name].selectExpr(
            f"'{table.name}' AS table_name", f"{table.id} AS record_id", "booking_id"
        )
        for table in (BOOKINGS, BOOKING_LINES)
    )


def parent_delete_set_null(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the requested guests, countries and services, and list each reference set to null."""
    cleared = _apply_logged_deletes(
        spark, data_dir, out_dir, [GUESTS, COUNTRIES, SERVICES]
    ).cleared
    return union_all(
        df.toDF("child_id", "old_id").selectExpr(f"'{name}' AS reference_name", "*")
        for name, df in cleared.items()
    )


def staff_delete_restrict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the requested staff logins, except those still referenced by booking lines."""
    verdicts = _apply_logged_deletes(spark, data_dir, out_dir, [STAFF]).verdicts[
        STAFF.name
    ]
    return verdicts.withColumnRenamed("blockers", "line_count")


def unused_addresses_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the addresses that no person references.

    `not_listed` shows the result of a plain SQL NOT IN. If any person has a null address, it is
    null for every unreferenced address, so a delete based on it would remove nothing.
    """
    db = TableStore(spark, data_dir)
    referenced_ids = db.read(PERSONS).select(ADDRESSES.id)
    flagged = with_not_in(db.read(ADDRESSES), ADDRESSES.id, referenced_ids).withColumn(
        "deleted", expr("address_id IS NOT NULL AND NOT listed")
    )
    remaining = flagged.where("NOT deleted").select(*ADDRESSES.columns)
    get_output_store(spark, out_dir).write(ADDRESSES.name, remaining)
    return flagged.selectExpr("address_id", "not_in AS not_listed", "deleted")


def booking_rekey_cascade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rekey bookings by resolving the logged id chains, and cascade the new ids to their lines.

    A rekeyed booking whose final id conflicts with another booking is flagged as a `clash`. It is
    quarantined in `<table>_clashing` with its lines and `old_id`, so booking keys stay unique.

    Statements are recorded in `applied_rekeys`, so a rerun on the output tables skips them.
    """
    db = TableStore(spark, data_dir)
    bookings = db.read(BOOKINGS)
    lines = db.read(BOOKING_LINES)
    applied = db.read_or_empty(APPLIED_REKEYS)
    rekeys = (
        get_committed_statements(db.read(CHANGE_LOG), BOOKINGS, "rekey")
        .selectExpr("seq", "booking_id AS old_id", "new_booking_id AS new_id")
        .dropna()
        .distinct()
        .join(applied, "seq", "left_anti")
    )
    ids = bookings.select("booking_id")
    id_changes = materialize(
        resolve_id_chains(rekeys).join(ids.toDF("old_id"), "old_id", "left_semi")
    )
    mapping = materialize(_flag_key_conflicts(id_changes, ids))

    tables = {APPLIED_REKEYS.name: applied.union(rekeys.select("seq"))}
    for table, df in ((BOOKINGS, bookings), (BOOKING_LINES, lines)):
        rekeyed = remap_ids(df, "booking_id", mapping)
        tables[table.name] = rekeyed.where("clash IS NOT TRUE").select(*table.columns)
        quarantine = table.extended(f"{table.name}_clashing", old_id="bigint")
        conflicts = rekeyed.where("clash").select(*quarantine.columns)
        tables[quarantine.name] = db.read_or_empty(quarantine).union(conflicts)
    get_output_store(spark, out_dir).write_all(tables)

    line_counts = lines.groupBy(col("booking_id").alias("old_id")).count()
    return mapping.join(line_counts, "old_id", "left").selectExpr(
        "old_id AS old_booking_id",
        "new_id AS new_booking_id",
        "moves",
        "coalesce(count, 0) AS line_count",
        "clash",
    )


def _flag_key_conflicts(id_changes: DataFrame, ids: DataFrame) -> DataFrame:
    """Flag id changes whose new id conflicts with another rekeyed booking or an unchanged one."""
    unchanged_ids = (
        ids.toDF("new_id")
        .join(id_changes.select("new_id").distinct(), "new_id", "left_semi")
        .join(id_changes.selectExpr("old_id AS new_id"), "new_id", "left_anti")
    )
    duplicate_ids = (
        id_changes.select("new_id")
        .union(unchanged_ids)
        .groupBy("new_id")
        .count()
        .where("count > 1")
    )
    return with_membership_flag(
        id_changes, "new_id", materialize(duplicate_ids.drop("count")), "clash"
    )


def _apply_logged_deletes(
    spark: SparkSession, data_dir: str, out_dir: str | None, tables: Sequence[Table]
) -> DeleteResult:
    """Apply the change log's committed deletes to `tables` and write every affected table."""
    db = TableStore(spark, data_dir)
    log = db.read(CHANGE_LOG)
    requests = {
        table.name: get_committed_statements(log, table, "delete") for table in tables
    }
    result = delete_with_referential_actions(
        HOSTEL_TABLES, db.read_all(HOSTEL_TABLES), requests
    )
    get_output_store(spark, out_dir).write_all(result.remaining)
    return result
