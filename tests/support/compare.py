"""Helpers for comparing results as multisets of rows, ignoring row order."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def to_multiset(rows: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row, represented as a tuple."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert to_multiset(df) == Counter(expected)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same columns, types and rows as the SQL query's output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
