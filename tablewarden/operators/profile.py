"""Column profiling. Each profile scans its table once and returns one row per column."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

# 2^14 registers give a standard error of 0.8% from a sketch of at most 16 KB.
HLL_PRECISION_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a mergeable HyperLogLog sketch."""
    return expr(_hll_sketch_sql(column))


def exact_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `row_count`, `null_count`, `distinct_count` and `top_count` (the mode's frequency)."""
    frequencies_df = df.groupingSets([[name] for name in columns], *columns).agg(
        count("*").alias("_rows")
    )

    def build_metrics(name: str) -> list[str]:
        row_count_sql = f"coalesce(sum(_rows), 0) DIV {len(columns)}"
        non_null_filter = f"FILTER (WHERE {name} IS NOT NULL)"
        return [
            f"{row_count_sql} AS row_count",
            f"{row_count_sql} - coalesce(sum(_rows) {non_null_filter}, 0) AS null_count",
            f"count({name}) AS distinct_count",
            f"coalesce(max(_rows) {non_null_filter}, 0) AS top_count",
        ]

    return _aggregate_per_column(frequencies_df, columns, build_metrics)


def estimated_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `row_count`, `null_count` and `distinct_estimate`. Only sketches are shuffled."""

    def build_metrics(name: str) -> list[str]:
        return [
            *_row_and_null_count_exprs(name),
            f"hll_sketch_estimate({_hll_sketch_sql(name)}) AS distinct_estimate",
        ]

    return _aggregate_per_column(df, columns, build_metrics)


def content_profile(df: DataFrame, *extra_aggs: str) -> DataFrame:
    """Compute `column_no`, `row_count`, `null_count`, `text_bytes` and any extra SQL aggregates.

    `text_bytes` is the total UTF-8 size of a string column, and null for other types.
    """
    dtypes = dict(df.dtypes)

    def build_metrics(name: str) -> list[str]:
        size_sql = (
            f"coalesce(sum(octet_length({name})), 0)"
            if dtypes[name] == "string"
            else "NULL"
        )
        ordinal = df.columns.index(name) + 1
        base_metrics = [
            f"{ordinal} AS column_no",
            *_row_and_null_count_exprs(name),
            f"bigint({size_sql}) AS text_bytes",
        ]
        return [*base_metrics, *extra_aggs]

    return _aggregate_per_column(df, df.columns, build_metrics)


def _hll_sketch_sql(column: str) -> str:
    return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {HLL_PRECISION_BITS})"


def _row_and_null_count_exprs(column: str) -> list[str]:
    return ["count(*) AS row_count", f"count(*) - count({column}) AS null_count"]


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], build_metrics: Callable[[str], list[str]]
) -> DataFrame:
    structs = [
        f"struct('{name}' AS column_name, {', '.join(build_metrics(name))})"
        for name in columns
    ]
    return df.selectExpr(f"array({', '.join(structs)}) AS entries").selectExpr(
        "inline(entries)"
    )
