"""Read a table as a file stream and process it in micro-batches.

A job may publish a new version of the table at any time, rewriting all rows to new files. Each
version therefore has its own checkpoint, and a stream restarts from the beginning when it detects
a new version.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablewarden.schema.model import Table
from tablewarden.sources.folder import Folder
from tablewarden.sources.store import TableStore

_SECONDS_BETWEEN_LOOKS = 10


@dataclass(frozen=True)
class Pace:
    """Trigger settings: stop once caught up, or keep running at an interval like `30 seconds`."""

    every: str | None = None
    files_per_batch: int = 1000


CATCH_UP = Pace()


class BatchId(NamedTuple):
    """A micro-batch's source table `version` and its zero-based `number` within that version."""

    version: str
    number: int


@dataclass(frozen=True)
class Feed:
    """A table to read as a stream, with a row-wise `select` transformation to apply to it."""

    db: TableStore
    table: Table
    select: Callable[[DataFrame], DataFrame]

    def version(self) -> Folder:
        """Return the location of the table's current version."""
        return self.db.locate(self.table.name)

    def stored(self) -> DataFrame:
        """Read the current table as a static DataFrame and apply `select`."""
        return self.select(self.db.read(self.table))

    def arriving(self, version: Folder, pace: Pace) -> DataFrame:
        """Stream one version's Parquet files with the declared schema and apply `select`."""
        parent, _, name = version.path.rpartition("/")
        # The file source requires a directory or a glob. This glob also matches a single file.
        pattern = f"{parent}/{{{name}}}"
        reader = self.db.spark.readStream.schema(self.table.ddl)
        stream_df = reader.option("maxFilesPerTrigger", pace.files_per_batch).parquet(
            pattern
        )
        return self.select(stream_df)


def consume(
    feed: Feed,
    apply_batch: Callable[[DataFrame, BatchId], None],
    out: TableStore,
    name: str,
    pace: Pace,
) -> None:
    """Run a streaming query. Checkpoints are stored under `out`, so the same `out` resumes it."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}

    def run_query(version: Folder) -> None:
        query = (
            feed.arriving(version, pace)
            .writeStream.foreachBatch(
                lambda df, n: apply_batch(df, BatchId(version.name, n))
            )
            .option(
                "checkpointLocation",
                (out.root / "_progress" / name / version.name).path,
            )
            .trigger(**trigger)
            .start()
        )
        try:
            while not query.awaitTermination(_SECONDS_BETWEEN_LOOKS):
                if feed.version().path != version.path:
                    break
        finally:
            query.stop()

    last_path = None
    while (current := feed.version()).path != last_path:
        run_query(current)
        last_path = current.path
