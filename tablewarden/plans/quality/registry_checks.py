"""Checks for duplicates and constraint violations in the person and address tables."""

from pyspark.sql import DataFrame, SparkSession

from tablewarden.frames import Tables, run_concurrently, union_all
from tablewarden.operators.constraints import list_violations, with_violations
from tablewarden.operators.dedup import find_duplicates
from tablewarden.schema.model import Table
from tablewarden.schema.registry import (
    ADDRESSES,
    EMAIL_FORMAT,
    PERSONS,
    REGISTRY_TABLES,
)
from tablewarden.sources.store import TableStore


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate non-null IDs in the person and address tables."""
    store = TableStore(spark, data_dir)
    return union_all(
        find_duplicates(
            store.read(table).dropna(subset=table.id), table.key
        ).selectExpr(
            f"'{table.name}' AS table_name", f"{table.id} AS record_id", "row_count"
        )
        for table in REGISTRY_TABLES
    )


def duplicate_address_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses duplicated across all columns, including the ID, and count their `copies`."""
    addresses = TableStore(spark, data_dir).read(ADDRESSES)
    return find_duplicates(addresses, ADDRESSES.columns).withColumnRenamed(
        "row_count", "copies"
    )


def contact_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed emails and postcodes that would lose a leading zero in a numeric column."""
    store = TableStore(spark, data_dir)
    malformed_emails = store.read(PERSONS).where(EMAIL_FORMAT.broken_when)
    leading_zero_postcodes = store.read(ADDRESSES).where("startswith(postcode, '0')")
    return (
        malformed_emails.selectExpr("'malformed_email'", "person_id", "email")
        .union(
            leading_zero_postcodes.selectExpr(
                "'leading_zero_postcode'", "address_id", "postcode"
            )
        )
        .toDF("finding", "record_id", "found_value")
    )


def registry_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per key or rule violation in persons and addresses, with its error code."""
    return find_registry_violations(
        TableStore(spark, data_dir).read_all(REGISTRY_TABLES)
    )


def find_registry_violations(tables: Tables) -> DataFrame:
    """Return the constraint violations in the given person and address tables."""

    def find_table_violations(table: Table) -> DataFrame:
        validated_df = with_violations(
            tables[table.name], table, tables, check_key=True
        )
        return list_violations(validated_df, table)

    return union_all(
        run_concurrently(
            tables[PERSONS.name].sparkSession, find_table_violations, REGISTRY_TABLES
        )
    )
