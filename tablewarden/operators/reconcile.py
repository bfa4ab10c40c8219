"""Reconciliation of a source table with its copy, using row-level diffs and checksums."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tablewarden.frames import Tables, union_all
from tablewarden.schema.model import Table


def diff_rows(source_df: DataFrame, copy_df: DataFrame, table: Table) -> DataFrame:
    """Return one row per key that is `missing_in_copy`, `extra_in_copy` or `changed`.

    For a changed row, `changed_columns` lists the columns that differ. Comparisons are null-safe.
    """
    values = struct(*table.values)
    joined_df = source_df.select(*table.key, values.alias("source")).join(
        copy_df.select(*table.key, values.alias("copy")), list(table.key), "full"
    )
    changed_cols_sql = ", ".join(
        f"if(source.{c} <=> copy.{c}, NULL, '{c}')" for c in table.values
    )
    return joined_df.where("NOT (source <=> copy)").selectExpr(
        *table.key,
        """CASE
            WHEN copy IS NULL THEN 'missing_in_copy'
            WHEN source IS NULL THEN 'extra_in_copy'
            ELSE 'changed' END AS difference""",
        f"if(source IS NULL OR copy IS NULL, NULL, concat_ws(',', {changed_cols_sql})) AS changed_columns",
    )


def checksum(df: DataFrame) -> str:
    """Return a SQL aggregate expression that computes a `checksum` over all values.

    The checksum ignores row order but is sensitive to duplicates. Spark's hash skips nulls, so each
    value is hashed with a null indicator to detect values that shift into an adjacent column.
    """
    hash_inputs = ", ".join(f"isnull({name}), {name}" for name in df.columns)
    return (
        f"coalesce(sum(cast(xxhash64({hash_inputs}) AS decimal(28,0))), 0) AS checksum"
    )


def compute_checksums(tables: Tables) -> DataFrame:
    """Return `table_name`, `row_count` and `checksum` for each table, scanning it once."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count", checksum(df))
        for name, df in tables.items()
    )


def find_checksum_mismatches(source_df: DataFrame, copy_df: DataFrame) -> list[str]:
    """Return the names of the tables that differ between two `compute_checksums` results."""
    occurrences = Counter(source_df.union(copy_df.select(*source_df.columns)).collect())
    return sorted({row.table_name for row, count in occurrences.items() if count == 1})


def find_mismatched_tables(source_tables: Tables, copy_tables: Tables) -> list[str]:
    """Return the names of the tables whose row count or checksum differs in the copy."""
    return find_checksum_mismatches(
        compute_checksums(source_tables), compute_checksums(copy_tables)
    )
