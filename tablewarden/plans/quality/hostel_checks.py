"""Validation of the hostel database against its schema and constraints, without repairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablewarden.errors import ConstraintViolationError, VerificationError
from tablewarden.frames import (
    run_concurrently,
    create_local_dataframe,
    row_counts,
    union_all,
)
from tablewarden.operators.constraints import (
    flag_orphans,
    is_orphan,
    list_violations,
    diff_schema,
    tally,
    with_violations,
)
from tablewarden.plans.quality.findings import (
    orphan_findings,
    rule_findings,
    count_unhashed_secrets,
    find_duplicate_logins,
)
from tablewarden.schema.hostel import BOOKING_LINES, BOOKINGS, HOSTEL_TABLES, STAFF
from tablewarden.schema.model import Table
from tablewarden.sources.store import TableStore, get_output_store

_CHILD_TABLES = (BOOKINGS, BOOKING_LINES)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every orphaned reference and whether a repair would set it to null or only report it."""
    tables = TableStore(spark, data_dir).read_all(HOSTEL_TABLES)

    def find_orphans(table: Table) -> DataFrame:
        reference_structs = [
            f"struct({is_orphan(fk)} AS dangles, '{fk.name}' AS reference_name,"
            f" {table.id} AS child_id, {fk.column} AS missing_id,"
            f" '{'set_null' if fk.clearable else 'listed'}' AS remedy)"
            for fk in table.foreign_keys
        ]
        return (
            flag_orphans(tables[table.name], table.foreign_keys, tables)
            .where(" OR ".join(map(is_orphan, table.foreign_keys)))
            .selectExpr(f"inline(array({', '.join(reference_structs)}))")
            .where("dangles")
            .drop("dangles")
        )

    return union_all(run_concurrently(spark, find_orphans, _CHILD_TABLES))


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphaned rows for each foreign key, including zero counts."""
    return orphan_findings(TableStore(spark, data_dir).read_all(HOSTEL_TABLES))


def broken_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each range and stay rule, using one scan per table and no joins."""
    return rule_findings(TableStore(spark, data_dir).read_all(_CHILD_TABLES))


def duplicate_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find login names shared by multiple staff members under the database's collation."""
    return find_duplicate_logins(TableStore(spark, data_dir).read(STAFF))


def hostel_constraint_violations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """List every rule and foreign key violation in bookings and booking lines.

    Valid rows are written under their table's name and invalid rows to `<table>_quarantine`. With
    `strict`, any violation raises `ConstraintViolationError` and nothing is written.
    """
    tables = TableStore(spark, data_dir).read_all(HOSTEL_TABLES)
    validated_dfs = run_concurrently(
        spark,
        lambda table: with_violations(tables[table.name], table, tables),
        _CHILD_TABLES,
    )
    outputs = {}
    for table, df in zip(_CHILD_TABLES, validated_dfs, strict=True):
        if strict and (violation := list_violations(df, table).first()):
            raise ConstraintViolationError(
                f"Error {violation.error_code}: row {violation.record_id} of {table.name}"
                f" breaks {violation.rule_name}"
            )
        outputs[table.name] = df.where("size(violations) = 0").drop("violations")
        outputs[f"{table.name}_quarantine"] = df.where("size(violations) > 0")
    written_tables = get_output_store(spark, out_dir).write_all(outputs)
    return union_all(
        list_violations(written_tables[f"{t.name}_quarantine"], t)
        for t in _CHILD_TABLES
    )


def database_acceptance_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Run all consistency checks and write the report to `check_results` and `row_counts`.

    A schema mismatch raises `VerificationError` immediately. With `strict`, a failed check also
    raises it, but only after the full report has been written.
    """
    store = TableStore(spark, data_dir)
    run_concurrently(spark, lambda table: _validate_schema(store, table), HOSTEL_TABLES)
    tables = store.read_all(HOSTEL_TABLES)
    staff = tables[STAFF.name]
    violation_counts = [
        orphan_findings(tables),
        rule_findings(tables),
        count_unhashed_secrets(staff),
        tally(find_duplicate_logins(staff), {"repeated_login": "sum(staff_count)"}),
    ]
    check_table_pairs = [
        ("unhashed_secret", STAFF.name),
        ("repeated_login", STAFF.name),
    ] + [
        (check.name, table.name)
        for table in HOSTEL_TABLES
        for check in table.foreign_keys + table.rules
    ]
    checked_tables = create_local_dataframe(
        spark, check_table_pairs, "check_name string, table_name string"
    )

    with get_output_store(spark, out_dir).draft() as draft:
        results = (
            union_all(violation_counts)
            .join(checked_tables, "check_name")
            .join(draft.write("row_counts", row_counts(tables)), "table_name")
            .selectExpr("check_name", "row_count AS rows_checked", "violations")
            .withColumn("passed", expr("violations = 0"))
        )
        report = draft.write("check_results", results)
    if strict and (
        failed_checks := report.where("NOT passed").select("check_name").collect()
    ):
        raise VerificationError(
            f"Failed checks: {', '.join(sorted(row[0] for row in failed_checks))}"
        )
    return report


def database_is_acceptable(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> bool:
    """Run the acceptance checks and return whether all of them passed."""
    return (
        database_acceptance_checks(spark, data_dir, out_dir)
        .where("NOT passed")
        .isEmpty()
    )


def _validate_schema(store: TableStore, table: Table) -> None:
    if differences := diff_schema(store.read(table.name).schema, table):
        raise VerificationError(
            f"{table.name} isn't as declared: {'; '.join(differences)}"
        )
