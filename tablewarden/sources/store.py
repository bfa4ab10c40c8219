"""A directory of Parquet tables that jobs use for input and output.

An externally supplied table is stored as `<name>.parquet`. A table written by a job goes to a new
directory `<name>/v<number>-<draft>-<random>`, and readers use the latest published version. Nothing
is overwritten, so a job can safely replace a table that it is reading.

All tables in a staged write (draft) are published atomically by one commit marker in
`_drafts/<draft>`. If a job fails at any point, either all of them are visible or none are. The
marker is then copied into each version directory and removed from the staging directory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablewarden.errors import MissingTableError
from tablewarden.frames import Tables, run_concurrently, create_local_dataframe
from tablewarden.schema.model import Table
from tablewarden.sources.folder import Folder, ManagedFolder
from tablewarden.sources.layout import filter_by_key_range
from tablewarden.sources.scratch import create_scratch_folder

PUBLISHED_MARKER = "_PUBLISHED"
_STAGING_DIR = "_drafts"


class TableStore:
    """Versioned tables under a root directory. Each table supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self._own_versions: dict[str, list[ManagedFolder]] = defaultdict(list)

    def find(self, name: str) -> Folder | None:
        """Return the table's current location, or None if the table does not exist."""
        if current := self._current_version(name):
            return current
        unversioned = self.root / f"{name}.parquet"
        return unversioned if unversioned.exists() else None

    def locate(self, name: str) -> Folder:
        """Return the table's current location, or raise `MissingTableError`."""
        if folder := self.find(name):
            return folder
        raise MissingTableError(f"No table {name} in {self.root.path}")

    def read(self, table: Table | str) -> DataFrame:
        """Read a `Table` with its declared schema, or a table name with its stored schema."""
        if isinstance(table, str):
            return self.spark.read.parquet(self.locate(table).path)
        df = self.read_partitioned(table)
        return df if df.columns == table.columns else df.select(*table.columns)

    def read_partitioned(self, table: Table) -> DataFrame:
        """Read a table with its declared schema plus any discovered partition columns."""
        return self.spark.read.schema(table.ddl).parquet(self.locate(table.name).path)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a declared table, or return an empty DataFrame if it does not exist yet."""
        if self.find(table.name):
            return self.read(table)
        return create_local_dataframe(self.spark, [], table.ddl)

    def read_all(self, tables: Iterable[Table]) -> dict[str, DataFrame]:
        """Read several declared tables, keyed by name."""
        return {table.name: self.read(table) for table in tables}

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table, and return a DataFrame backed by the new files."""
        with self.draft() as staged:
            return staged.write(name, df, partition_by)

    def write_all(self, tables: Tables) -> dict[str, DataFrame]:
        """Create or replace several tables and publish them atomically."""
        with self.draft() as staged:
            return staged.write_all(tables)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table, creating a versioned table if there is none yet."""
        if current := self._current_version(name):
            df.write.parquet(
                current.path, mode="append", partitionBy=list(partition_by)
            )
        elif self.find(name):
            self.write(name, self.read(name).unionByName(df), partition_by)
        else:
            self.write(name, df, partition_by)

    def append_new_keys(self, name: str, df: DataFrame, key: str) -> None:
        """Append rows whose integer key is not in the table yet. Keys must be unique in `df`."""
        if self.find(name):
            df = df.join(
                filter_by_key_range(self.read(name), df, key), key, "left_anti"
            )
        self.append(name, df)

    @contextmanager
    def draft(self) -> Iterator[StagedWrite]:
        """Stage writes that are published when the block exits, or rolled back if it raises."""
        commit_dir = ManagedFolder(self.root / _STAGING_DIR, "draft")
        staged = StagedWrite(self, commit_dir.name)
        try:
            yield staged
        except Exception:
            for version in staged.versions.values():
                version.remove()
            raise
        commit_dir.mark(PUBLISHED_MARKER)
        for name, version in staged.versions.items():
            version.mark(PUBLISHED_MARKER)
            self._own_versions[name].append(version)
        commit_dir.remove()

    def retire_own_versions(self, name: str, keep: int = 3) -> None:
        """Delete all but the latest `keep` versions this instance wrote, for long-running jobs."""
        versions = self._own_versions[name]
        while len(versions) > keep:
            versions.pop(0).remove()

    def next_version(self, name: str, draft_name: str) -> ManagedFolder:
        """Return a new version directory that sorts after every published version of the table."""
        current = self._current_version(name)
        current_number = int(current.name[1:].partition("-")[0]) if current else 0
        return ManagedFolder(
            self.root / name, f"v{current_number + 1:09d}-{draft_name}"
        )

    def _current_version(self, name: str) -> Folder | None:
        for version in reversed((self.root / name).children("v*")):
            draft_name = version.partition("-")[2].rpartition("-")[0]
            # Check staging first so the marker is not missed while it moves to the version.
            marker_dirs = (
                self.root / _STAGING_DIR / draft_name,
                self.root / name / version,
            )
            if any((folder / PUBLISHED_MARKER).exists() for folder in marker_dirs):
                return marker_dirs[-1]
        return None


class StagedWrite:
    """Table versions that can be written and validated before they become visible to readers."""

    def __init__(self, store: TableStore, name: str) -> None:
        self._store, self._name = store, name
        self.versions: dict[str, ManagedFolder] = {}

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write one table, and return a DataFrame backed by the new files."""
        path = self.folder(name).path
        df.write.parquet(path, partitionBy=list(partition_by))
        stored_df = self._store.spark.read.schema(df.schema).parquet(path)
        return stored_df.select(*df.columns) if partition_by else stored_df

    def write_all(self, tables: Tables) -> dict[str, DataFrame]:
        """Write several tables concurrently."""
        for name in tables:
            self.folder(name)
        stored = run_concurrently(
            self._store.spark, lambda item: self.write(*item), tables.items()
        )
        return dict(zip(tables, stored, strict=True))

    def folder(self, name: str) -> Folder:
        """Return the table's new version directory. Callers may write other formats to it."""
        if name not in self.versions:
            self.versions[name] = self._store.next_version(name, self._name)
        return self.versions[name]


def get_output_store(spark: SparkSession, out_dir: str | None) -> TableStore:
    """Return a job's output store. Without `out_dir`, use a temporary directory (dry run)."""
    return TableStore(spark, out_dir or create_scratch_folder(spark, "output").path)


def get_separate_output_store(source: TableStore, out_dir: str | None) -> TableStore:
    """Like `get_output_store`, but reject an output path at or under the source directory."""
    store = get_output_store(source.spark, out_dir)
    if out_dir and source.root.holds(store.root):
        raise ValueError(f"{out_dir} must not be the source or lie within it")
    return store
