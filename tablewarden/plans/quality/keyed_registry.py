"""Enforcement of keys and constraints on the unconstrained registry tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr, when

from tablewarden.errors import VerificationError
from tablewarden.frames import Tables, run_concurrently, row_counts, union_all
from tablewarden.operators.constraints import (
    first_error_code_sql,
    flag_orphans,
    build_foreign_key_rules,
    verify_constraints,
)
from tablewarden.operators.dedup import (
    with_group_row_number,
    build_id_mapping,
    deduplicate_by_natural_key,
)
from tablewarden.operators.referential import remap_ids
from tablewarden.schema import codes
from tablewarden.schema.model import Table
from tablewarden.schema.registry import ADDRESSES, PERSONS, REGISTRY_TABLES
from tablewarden.sources.backup import build_table_metadata
from tablewarden.sources.layout import with_file_row
from tablewarden.sources.scratch import materialize
from tablewarden.sources.store import TableStore, get_output_store

_VERDICTS = ("stored", "merged", "quarantined")
_SOUND = "error_code IS NULL"
_REFUSED = "error_code IS NOT NULL"


def registry_keyed_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish persons and addresses with constraints enforced, and return each row's outcome.

    Rows are rejected for, in order of precedence: a missing value, an overlong string, an invalid
    email address, or a duplicate ID (the row that sorts first is kept). Addresses are then
    deduplicated to their lowest ID, and persons are remapped to match. Finally, persons whose
    address is not among the remaining addresses are rejected.

    Rejected rows are written to `<table>_unkeyed` and per-table counts to `keying_report`. Nothing
    is published unless the counts reconcile with the input and the output meets all constraints.
    """
    tables = TableStore(spark, data_dir).read_all(REGISTRY_TABLES)
    persons, addresses = run_concurrently(
        spark, partial(_validate_rows, tables), REGISTRY_TABLES
    )

    valid_addresses = addresses.where(_SOUND).select(*ADDRESSES.columns)
    unique_addresses = materialize(
        deduplicate_by_natural_key(valid_addresses, ADDRESSES.id, ADDRESSES.values)
    )
    id_mapping = materialize(
        build_id_mapping(
            valid_addresses, unique_addresses, ADDRESSES.id, ADDRESSES.values
        )
    )
    remapped_persons = remap_ids(persons.where(_SOUND), ADDRESSES.id, id_mapping)
    fk_checked_persons = flag_orphans(
        remapped_persons, PERSONS.foreign_keys, {ADDRESSES.name: unique_addresses}
    ).selectExpr(
        *PERSONS.columns,
        f"{first_error_code_sql(build_foreign_key_rules(PERSONS))} AS error_code",
    )

    with get_output_store(spark, out_dir).draft() as draft:
        written_tables = draft.write_all(
            {
                ADDRESSES.name: unique_addresses.select(*ADDRESSES.columns),
                PERSONS.name: fk_checked_persons.where(_SOUND).select(*PERSONS.columns),
                "addresses_unkeyed": addresses.where(_REFUSED),
                "persons_unkeyed": persons.union(fk_checked_persons).where(_REFUSED),
                "merged_addresses": id_mapping,
                "registry_declarations": build_table_metadata(spark, REGISTRY_TABLES),
            }
        )
        verify_constraints(written_tables, REGISTRY_TABLES)
        outcomes = _collect_row_outcomes(written_tables)
        report = draft.write("keying_report", _build_report(tables, outcomes))
        if not report.where(f"input_rows != {' + '.join(_VERDICTS)}").isEmpty():
            raise VerificationError(
                "Stored, merged and quarantined rows don't add up to the input"
            )
    return outcomes


def _validate_rows(tables: Tables, table: Table) -> DataFrame:
    """Add an `error_code` for each row's first rule violation, or otherwise for a duplicate key."""
    source_df = with_file_row(tables[table.name])
    rule_checked = source_df.withColumn(
        "error_code", expr(first_error_code_sql(table.rules))
    )
    order_by = [*map(asc_nulls_last, table.values), "file_row"]
    numbered = with_group_row_number(rule_checked.where(_SOUND), table.key, order_by)
    key_checked = numbered.withColumn(
        "error_code", when(col("row_no") > 1, codes.DUPLICATE_KEY)
    )
    return union_all([key_checked, rule_checked.where(_REFUSED)]).select(
        *table.columns, "error_code"
    )


def _collect_row_outcomes(written_tables: Tables) -> DataFrame:
    def label_rows(
        df: DataFrame, table: Table, id_column: str, outcome: str, extra_expr: str
    ) -> DataFrame:
        table_name_expr = f"'{table.name}' AS table_name"
        return df.selectExpr(
            table_name_expr,
            f"{id_column} AS record_id",
            f"'{outcome}' AS verdict",
            extra_expr,
        )

    outcomes = []
    for table in REGISTRY_TABLES:
        rejected = written_tables[f"{table.name}_unkeyed"]
        outcomes.append(
            label_rows(rejected, table, table.id, "quarantined", "error_code")
        )
        outcomes.append(
            label_rows(
                written_tables[table.name], table, table.id, "stored", "address_id"
            )
        )
    merged = label_rows(
        written_tables["merged_addresses"],
        ADDRESSES,
        "old_id",
        "merged",
        "new_id address_id",
    )
    return union_all([*outcomes, merged])


def _build_report(tables: Tables, outcomes: DataFrame) -> DataFrame:
    outcome_counts = (
        outcomes.groupBy("table_name").pivot("verdict", list(_VERDICTS)).count()
    )
    input_counts = row_counts(tables).toDF("table_name", "input_rows")
    return input_counts.join(outcome_counts, "table_name", "left").fillna(0)
