"""Shared corpus helpers. A corpus is a DataFrame with `doc_id` (long) and `text` columns."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftrightunsigned,
    struct,
    translate,
    xxhash64,
)

from tablewarden.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be megabytes wide, and by default Parquet only checks its buffer size after 100 rows.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.statistics.truncate.length": "64",
}


def sanitized_text() -> Column:
    """Return the `text` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def word_count() -> Column:
    """Count the words in `text`, returning 0 for null."""
    return regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> Column:
    """Return a key for joining results back to input rows, even with null or duplicate ids."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def deterministic_uniform(*columns: Column | str, seed: int) -> Column:
    """Return a hash-based pseudorandom value in [0, 1), stable across runs and task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files.

    If left to garbage collection, shuffle files from every step would accumulate on executor disks.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, **_WIDE_ROW_PARQUET_OPTIONS)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
