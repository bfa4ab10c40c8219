"""Line-oriented readers and writers for directories of text files."""

from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, when

from tablewarden.frames import ROW_NUMBER_IN_PARTITION_SQL, create_local_dataframe
from tablewarden.schema.model import Table
from tablewarden.sources.delimited import SEMICOLON, Dialect, format_header
from tablewarden.sources.folder import Folder
from tablewarden.sources.scratch import materialize


def read_lines(
    spark: SparkSession,
    path: str,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Read all files under a path into rows of `file_name` (the URI), `line_text` and `line_no`.

    LF is the only line terminator, and empty lines are included. Bytes are preserved even if they
    are not valid UTF-8, except for a UTF-8 byte order mark at the start of a file.

    Large files are read in splits, and each split's line offset comes from the line counts of the
    preceding splits. Split boundaries depend on the current number of executors, so the files are
    scanned once and materialized by `materialize_fn`, which may also add columns.
    """
    lines_df = materialize_fn(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split_start",
            f"{ROW_NUMBER_IN_PARTITION_SQL} AS place",
            "value AS line_text",
        )
    )
    split_keys = ["file_name", "split_start"]
    running_total = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(*split_keys, (running_total - col("last_place")).alias("shift"))
    )
    return (
        lines_df.join(materialize(offsets_df), split_keys)
        .withColumn("line_no", expr("place + shift"))
        .drop("split_start", "place", "shift")
    )


def write_lines(
    lines_df: DataFrame,
    path: str,
    table: Table,
    dialect: Dialect = SEMICOLON,
    file_lines: int = 0,
) -> None:
    """Write `line_text` to a new directory of UTF-8 files, each starting with the table's header.

    Each task starts a new file after every `file_lines` lines. Use 0 for no limit.
    """
    header = format_header(table, dialect)
    index_sql = f"({ROW_NUMBER_IN_PARTITION_SQL} - 1)" + (
        f" % {file_lines}" if file_lines else ""
    )
    prefix = when(expr(f"{index_sql} = 0"), header + dialect.line_end).otherwise("")
    # Spark writes the first partition even if it is empty, so make it a header-only file.
    header_df = create_local_dataframe(
        lines_df.sparkSession, [(header,)], "text string"
    )
    output_df = header_df.union(lines_df.select(concat(prefix, "line_text")))
    # File rollover must align with the rows that are prefixed with a header.
    output_df.write.option("maxRecordsPerFile", file_lines).text(
        path, lineSep=dialect.line_end
    )


def write_files(files_df: DataFrame, folder: Folder) -> None:
    """Write each row's `content`, byte for byte, to its relative `path` in a shared directory.

    Spark has no binary file sink, so tasks use Arrow's file systems. Task retries are idempotent.
    """
    scheme, _, root = folder.uri.partition(":")
    root_uri = f"{scheme}:{quote(root, safe='/:@')}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                fs.create_dir(f"{base_path}/{path}".rpartition("/")[0])
                with fs.open_output_stream(
                    f"{base_path}/{path}", compression=None
                ) as file:
                    file.write(content.as_buffer())
            yield batch.select(["path"])

    files_df.select("path", "content").mapInArrow(
        write_partition, "path string"
    ).count()


def count_records(
    spark: SparkSession, path: str, table: Table, dialect: Dialect
) -> int:
    """Count the CSV records in delimited files, allowing line breaks inside quoted fields."""
    schema = ", ".join(f"{name} string" for name in table.columns)
    return spark.read.csv(
        path,
        schema,
        sep=dialect.separator,
        escape='"',
        header=True,
        multiLine=True,
        lineSep="\n",
    ).count()
