"""Table backups. A manifest is written last and acts as the commit marker."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tablewarden.errors import IncompleteBackupError
from tablewarden.frames import Tables, create_local_dataframe, row_counts
from tablewarden.schema.model import Table
from tablewarden.sources.store import TableStore

MANIFEST = "manifest"

_TABLE_METADATA_SCHEMA = "table_name string, columns string, declared_keys array<string>, declared_rules array<string>"
_MANIFEST_SCHEMA = (
    f"table_no int, {_TABLE_METADATA_SCHEMA}, version string, row_count bigint"
)


def build_table_metadata(spark: SparkSession, tables: Iterable[Table]) -> DataFrame:
    """Return one row per table with its schema, keys and rules, to store alongside the data."""
    return create_local_dataframe(
        spark, [_table_metadata_row(table) for table in tables], _TABLE_METADATA_SCHEMA
    ).coalesce(1)


def write_backup(backup: TableStore, tables: Mapping[Table, DataFrame]) -> None:
    """Write the tables, followed by a manifest with their definitions and row counts.

    The manifest pins the exact version of each table, so the previous backup stays intact if a
    later backup to the same folder fails partway.
    """
    dfs_by_name = {table.name: df for table, df in tables.items()}
    counts = _count_rows(dfs_by_name)
    with backup.draft() as draft:
        draft.write_all(dfs_by_name)
        entries = [
            (
                table_no,
                *_table_metadata_row(table),
                draft.folder(table.name).name,
                counts[table.name],
            )
            for table_no, table in enumerate(tables, start=1)
        ]
        draft.write(
            MANIFEST,
            create_local_dataframe(backup.spark, entries, _MANIFEST_SCHEMA).coalesce(1),
        )


def read_manifest(backup: TableStore) -> DataFrame:
    """Read the manifest of a completed backup, with one row per table."""
    if folder := backup.find(MANIFEST):
        return backup.spark.read.schema(_MANIFEST_SCHEMA).parquet(folder.path)
    raise IncompleteBackupError(f"{backup.root.path} isn't marked complete")


def open_backup(backup: TableStore) -> dict[str, DataFrame]:
    """Return a backup's tables in manifest order, after verifying their paths and row counts."""
    entries = sorted(read_manifest(backup).collect())
    tables = {}
    for entry in entries:
        folder = backup.root / entry.table_name / entry.version
        if not folder.exists():
            raise IncompleteBackupError(f"The files of {entry.table_name} are missing")
        tables[entry.table_name] = backup.spark.read.schema(entry.columns).parquet(
            folder.path
        )

    actual_counts = _count_rows(tables)
    for entry in entries:
        if actual_counts[entry.table_name] != entry.row_count:
            raise IncompleteBackupError(
                f"{entry.table_name} has {actual_counts[entry.table_name]} of {entry.row_count} rows"
            )
    return tables


def _table_metadata_row(table: Table) -> tuple[str, str, list[str], list[str]]:
    return table.name, table.ddl, table.describe_keys(), table.describe_rules()


def _count_rows(tables: Tables) -> dict[str, int]:
    return dict(row_counts(tables).collect())
