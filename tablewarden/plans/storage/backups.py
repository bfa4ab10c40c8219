"""Jobs for creating and restoring full and filtered backups."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from tablewarden.errors import VerificationError
from tablewarden.frames import row_counts, union_all
from tablewarden.operators.profile import content_profile
from tablewarden.operators.reconcile import (
    checksum,
    compute_checksums,
    find_checksum_mismatches,
)
from tablewarden.schema.hostel import HOSTEL_TABLES
from tablewarden.schema.model import topological_sort
from tablewarden.schema.registry import REGISTRY_TABLES
from tablewarden.sources.backup import write_backup, open_backup, read_manifest
from tablewarden.sources.scratch import materialize
from tablewarden.sources.store import TableStore, get_output_store

ALL_TABLES = (*HOSTEL_TABLES, *REGISTRY_TABLES)

_CURRENT_YEAR_FILTERS = MappingProxyType(
    {
        "guests": "created_at >= '2026-01-01 00:00:00'",
        "bookings": "arrival >= '2026-01-01 00:00:00'",
        "booking_lines": "created_at >= '2026-01-01 00:00:00'",
    }
)


def database_backup(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Back up the hostel and registry databases to `out_dir` and return the backup manifest."""
    db = TableStore(spark, data_dir)
    backup = TableStore(spark, out_dir)
    write_backup(
        backup, {table: db.read(table) for table in topological_sort(ALL_TABLES)}
    )
    return read_manifest(backup)


def database_restore(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Restore the backup in `data_dir` using only its own files, and return the row counts.

    Raises `IncompleteBackupError` before writing anything if the backup has no completion marker
    or is missing rows.
    """
    tables = open_backup(TableStore(spark, data_dir))
    return row_counts(TableStore(spark, out_dir).write_all(tables))


def database_backup_restore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test recovery: back up to `backup`, restore to `restored` and profile every column.

    Raises `VerificationError` if any restored table's checksum differs from its source's.
    """
    root = get_output_store(spark, out_dir).root
    backup_dir = (root / "backup").path
    restored_dir = (root / "restored").path
    database_backup(spark, data_dir, backup_dir)
    database_restore(spark, backup_dir, restored_dir)

    restored_tables = TableStore(spark, restored_dir).read_all(ALL_TABLES)
    profile = materialize(
        union_all(
            content_profile(df, checksum(df)).selectExpr(f"'{name}' AS table_name", "*")
            for name, df in restored_tables.items()
        )
    )
    source_checksums = compute_checksums(
        TableStore(spark, data_dir).read_all(ALL_TABLES)
    )
    if mismatched_tables := find_checksum_mismatches(
        source_checksums, profile.where("column_no = 1")
    ):
        raise VerificationError(
            f"Restored tables differ: {', '.join(mismatched_tables)}"
        )
    return profile.drop("checksum")


def filtered_dump(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    conditions: Mapping[str, str] = _CURRENT_YEAR_FILTERS,
    structure_only: Sequence[str] = ("staff",),
) -> DataFrame:
    """Dump the hostel tables and return a per-table summary of the dump.

    Tables in `conditions` are filtered by their SQL predicate, tables in `structure_only` are
    dumped schema-only, and all others are dumped in full.
    """
    if unknown_tables := {*conditions, *structure_only} - {
        table.name for table in HOSTEL_TABLES
    }:
        raise ValueError(f"Not hostel tables: {', '.join(sorted(unknown_tables))}")
    db = TableStore(spark, data_dir)
    backup = get_output_store(spark, out_dir)
    row_filters = {**conditions, **dict.fromkeys(structure_only, "false")}
    write_backup(
        backup,
        {
            table: db.read(table).where(row_filters.get(table.name, "true"))
            for table in HOSTEL_TABLES
        },
    )
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            f"{len(df.columns)} AS column_count",
            "count(*) AS row_count",
            f"min({df.columns[0]}) AS min_id",
            f"max({df.columns[0]}) AS max_id",
        )
        for name, df in open_backup(backup).items()
    )
