"""Idempotent table sinks that tolerate duplicate and out-of-order rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewarden.frames import create_local_dataframe
from tablewarden.operators.dedup import get_last_per_key
from tablewarden.schema.model import Table
from tablewarden.sources.folder import Folder
from tablewarden.sources.store import TableStore

_MEGABYTE = 1024 * 1024

# Compact changes into the base once their read cost exceeds this fraction of the base's.
COMPACT_AT_SHARE = 0.25
COMPACT_FROM_BYTES = 128 * _MEGABYTE
# Opening a file costs about as much as reading this many bytes.
_FILE_COST_BYTES = 2 * _MEGABYTE


def append_new_records(
    out: TableStore, name: str, batch_df: DataFrame, logged_at: str
) -> None:
    """Append the rows of a batch whose `seq` is not in the table yet.

    The table is partitioned by `logged_on`, the date of the `logged_at` column. Duplicates of a row
    share that date, so deduplication scans only the batch's partitions, regardless of table size.
    """
    new_df = batch_df.distinct().withColumn("logged_on", col(logged_at).cast("date"))
    if folder := out.find(name):
        stored_df = out.spark.read.schema(new_df.schema).parquet(folder.path)
        # Safe to collect: only one row per calendar day.
        dates = [
            row.logged_on for row in new_df.select("logged_on").distinct().collect()
        ]
        existing_df = stored_df.where(col("logged_on").isin(dates))
        new_df = new_df.join(existing_df, "seq", "left_anti")
    out.append(name, new_df.hint("rebalance", "logged_on"), ["logged_on"])


def read_appended(out: TableStore, name: str, template_df: DataFrame) -> DataFrame:
    """Read a table written by `append_new_records`, using the schema of `template_df`."""
    if folder := out.find(name):
        return (
            out.spark.read.schema(template_df.schema)
            .parquet(folder.path)
            .select(*template_df.columns)
        )
    return create_local_dataframe(out.spark, [], template_df.schema.toDDL())


class MergedTable:
    """A merge-on-read table that keeps the highest `version` per key. Null sorts lowest.

    To avoid rewriting the whole table for every batch, batches are appended to `<name>_changes`.
    Readers merge the changes with the base table, which is rewritten by compaction once the changes
    are large enough. Deleted keys are kept as tombstones, so that an older change that arrives late
    can't restore them.
    """

    def __init__(self, out: TableStore, table: Table, name: str) -> None:
        self._out, self._table = out, table
        self._base = f"{name}_base"
        self._changes = f"{name}_changes"

    def create(self, snapshot_df: DataFrame) -> None:
        """Initialize the base table from a snapshot, unless it already exists."""
        if not self._out.find(self._base):
            base_df = snapshot_df.selectExpr(
                "*", "bigint(NULL) AS version", "false AS deleted"
            )
            self._out.write(self._base, base_df)

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert complete rows that include a `version` and a `deleted` flag."""
        self._out.append(
            self._changes, get_last_per_key(changes_df, self._table.key, "version")
        )
        base_dir = self._out.find(self._base)
        changes_dir = self._out.find(self._changes)
        if _estimate_read_cost(changes_dir) > max(
            COMPACT_FROM_BYTES, COMPACT_AT_SHARE * _estimate_read_cost(base_dir)
        ):
            self.compact()

    def compact(self) -> None:
        """Compact the changes into the base. If interrupted, the changes are safely reapplied."""
        merged_df = self._out.write(self._base, self._merged())
        self._out.write(self._changes, merged_df.limit(0))
        self._out.retire_own_versions(self._base)
        self._out.retire_own_versions(self._changes)

    def read(self, after: DataFrame | None = None) -> DataFrame:
        """Return non-deleted rows with their `version`, applying any extra changes in `after`."""
        return self._merged(after).where("NOT deleted").drop("deleted")

    def next_version(self) -> int:
        """Return a version higher than that of every row, including tombstones."""
        combined_df = self._read(self._changes).union(self._read(self._base))
        return combined_df.selectExpr("coalesce(max(version), 0) + 1").first()[0]

    def _merged(self, extra_changes_df: DataFrame | None = None) -> DataFrame:
        # Read the changes first, so a concurrent compaction can only cause harmless duplicates.
        changes_df = self._read(self._changes)
        base_df = self._read(self._base)
        changes_df = (
            changes_df
            if extra_changes_df is None
            else changes_df.unionByName(extra_changes_df)
        )
        key_columns = list(self._table.key)
        matched_df = base_df.where("version IS NOT NULL").join(
            changes_df, key_columns, "left_semi"
        )
        latest_df = get_last_per_key(
            matched_df.unionByName(changes_df), key_columns, "version"
        )
        return base_df.join(changes_df, key_columns, "left_anti").unionByName(latest_df)

    def _read(self, name: str) -> DataFrame:
        versioned_table = self._table.extended(
            name, version="bigint", deleted="boolean"
        )
        return self._out.read_or_empty(versioned_table)


def _estimate_read_cost(folder: Folder | None) -> int:
    if folder is None:
        return 0
    usage = folder.usage()
    return usage.bytes + usage.files * _FILE_COST_BYTES
