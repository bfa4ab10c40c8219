"""Parquet file layout optimization: clustering, data skipping and compaction."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tablewarden.sources.folder import Folder

TARGET_FILE_BYTES = 256 * 1024 * 1024
MAX_LISTED_KEYS = 100


def with_file_row(df: DataFrame) -> DataFrame:
    """Add `file_row`, the index of each row within its Parquet file.

    Used as the last sort key, it spreads rows with equal keys across tasks. Unlike a random salt,
    it is deterministic across task retries.
    """
    return df.selectExpr("*", "_metadata.row_index AS file_row")


def cluster_by_range(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Range-partition and sort rows so each file covers a narrow key range, for data skipping.

    End `sort_columns` with a tiebreaker column, or all rows of a hot key go to a single task.
    """
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def filter_by_key_range(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Pre-filter `df` to rows whose integer join key is within the min/max range of `other_df`.

    The bounds are pushed down as literals, so the scan skips files and row groups outside them.
    """
    min_key, max_key = other_df.selectExpr(f"min({key})", f"max({key})").first()
    return df.where(col(key).between(lit(min_key), lit(max_key)))


def filter_by_join_keys(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Filter by the exact join keys of a small `other_df`, else use `filter_by_key_range`."""
    key_values = [row[key] for row in other_df.select(key).take(MAX_LISTED_KEYS + 1)]
    if len(key_values) > MAX_LISTED_KEYS:
        return filter_by_key_range(df, other_df, key)
    return df.where(col(key).isin([value for value in key_values if value is not None]))


def repartition_for_compaction(
    df: DataFrame, key: str, stored_bytes: int, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Range-partition and sort by the unique `key` to produce files of about `file_bytes`.

    The shuffle preserves the parallelism of the upstream scan, even with few output files.
    """
    num_files = max(1, math.ceil(stored_bytes / file_bytes))
    return df.repartitionByRange(num_files, key).sortWithinPartitions(key)


def list_data_files(folder: Folder) -> DataFrame:
    """List the `path`, `length` and `modificationTime` of each data file without opening it."""
    files_df = folder.spark.read.format("binaryFile").load(
        folder.path, recursiveFileLookup=True
    )
    return files_df.select("path", "length", "modificationTime")


def compute_fingerprint(folder: Folder) -> str:
    """Return a metadata hash that changes when a data file is added, removed or rewritten."""
    digest = expr("hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))")
    return list_data_files(folder).select(digest).first()[0]
