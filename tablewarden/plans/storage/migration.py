"""Jobs for migrating the hostel database and detecting drift between a source and its copy."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tablewarden.errors import VerificationError
from tablewarden.frames import Tables, row_counts
from tablewarden.functions.money import MONEY_TYPE, money_or_zero
from tablewarden.operators.changes import apply_changes
from tablewarden.operators.grants import ACCESS_CONTROL_VERBS
from tablewarden.operators.reconcile import find_mismatched_tables, diff_rows
from tablewarden.plans.changes.log import get_booking_changes, filter_committed
from tablewarden.plans.quality.findings import orphan_findings
from tablewarden.plans.reports.amounts import booking_amounts
from tablewarden.schema.hostel import BOOKING_LINES, BOOKINGS, HOSTEL_TABLES
from tablewarden.schema.logs import ACCESS_LOG, CHANGE_LOG
from tablewarden.schema.model import topological_sort
from tablewarden.sources.backup import build_table_metadata, write_backup, open_backup
from tablewarden.sources.store import (
    TableStore,
    get_output_store,
    get_separate_output_store,
)

ACCESS_RULES = replace(ACCESS_LOG, name="access_rules")


def database_migration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dump_dir: str | None = None,
) -> DataFrame:
    """Copy the hostel tables and access rules to a target database and reconcile both sides.

    The copy is staged from a full dump and read back for validation. It atomically replaces any
    existing target only if row counts, orphan counts, revenue and checksums all match. Otherwise
    it is discarded and `VerificationError` is raised. An interrupted run is safe to retry.
    """
    db = TableStore(spark, data_dir)
    target = get_separate_output_store(db, out_dir)
    backup = get_separate_output_store(db, dump_dir)
    dfs_by_table = {table: db.read(table) for table in topological_sort(HOSTEL_TABLES)}
    dfs_by_table[ACCESS_RULES] = db.read(ACCESS_LOG).where(
        col("verb").isin(*ACCESS_CONTROL_VERBS)
    )
    source_tables = {table.name: df for table, df in dfs_by_table.items()}

    write_backup(backup, dfs_by_table)
    with target.draft() as staging:
        staged_tables = staging.write_all(open_backup(backup))
        comparison = (
            _compute_control_totals(source_tables, "source_value")
            .join(_compute_control_totals(staged_tables, "target_value"), "check_name")
            .withColumn("agrees", expr("source_value = target_value"))
        )
        report = staging.write_all(
            {
                "table_declarations": build_table_metadata(spark, dfs_by_table),
                "migration_report": comparison,
            }
        )["migration_report"]
        failed_checks = [row.check_name for row in report.where("NOT agrees").collect()]
        if failed_checks := failed_checks or find_mismatched_tables(
            source_tables, staged_tables
        ):
            raise VerificationError(
                f"The copy differs in {', '.join(failed_checks)} and was discarded"
            )
    return report


def stale_copy_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Diff the stored bookings against a source with the committed change log applied.

    The row counts of both sides are written to `row_counts`.
    """
    db = TableStore(spark, data_dir)
    stale_df = db.read(BOOKINGS)
    source_df = apply_changes(
        stale_df, get_booking_changes(filter_committed(db.read(CHANGE_LOG))), BOOKINGS
    )
    get_output_store(spark, out_dir).write(
        "row_counts", row_counts({"source": source_df, "copy": stale_df})
    )
    return diff_rows(source_df, stale_df, BOOKINGS)


def _compute_control_totals(tables: Tables, name: str) -> DataFrame:
    amounts = booking_amounts(tables[BOOKING_LINES.name])
    matched_amounts = amounts.join(tables[BOOKINGS.name], "booking_id", "left_semi")
    net_total = matched_amounts.select(lit("net"), money_or_zero(F.sum("amount")))
    control_totals = (
        row_counts(tables)
        .union(orphan_findings(tables))
        .union(net_total)
        .toDF("check_name", name)
    )
    return control_totals.withColumn(name, col(name).cast(MONEY_TYPE))
