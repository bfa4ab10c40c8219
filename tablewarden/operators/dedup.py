"""Find duplicates and deduplicate rows by key.

These operators use aggregations rather than window functions. With map-side partial aggregation,
even a hot key covering a third of the table sends only one row per task to the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, struct
from pyspark.sql.types import StringType, StructField

from tablewarden.functions.collation import COLLATIONS
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.ordering import SortOrder, with_rank
from tablewarden.schema.model import Field
from tablewarden.sources.scratch import materialize


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest `order_by` for each key, plus any extra aggregates."""
    return _select_row_per_key(df, key, order_by, "min_by", extra_aggs)


def get_last_per_key(
    df: DataFrame, key: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest `order_by` for each key, plus any extra aggregates."""
    return _select_row_per_key(df, key, order_by, "max_by", extra_aggs)


def get_collated_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return the columns' comparison keys, applying the stored or default collation to strings."""

    def apply_collation(field: StructField) -> Column:
        if field.dataType != StringType():
            return col(field.name)
        return COLLATIONS[field.metadata.get("collation", Field.collation)](field.name)

    return [apply_collation(df.schema[name]) for name in columns]


def with_collation_group(df: DataFrame, column: str) -> DataFrame:
    """Add the row count (`equal_rows`) and smallest variant (`spelling`) of each collation group.

    Both are null where `column` is null. Collation keys are computed only for distinct values.
    """
    value_counts = df.dropna(subset=column).groupBy(column).count()
    variants = value_counts.withColumn("_key", *get_collated_columns(df, [column]))
    groups = variants.groupBy("_key").agg(
        F.sum("count").alias("equal_rows"), F.min(column).alias("spelling")
    )
    group_lookup = variants.join(groups, "_key").select(
        column, "equal_rows", "spelling"
    )
    return lookup_join(df, materialize(group_lookup), column)


def find_duplicates(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the value combinations that occur in more than one row, with their `row_count`.

    Nulls are grouped together. Strings are reported as the smallest equivalent variant.
    """
    dtypes = dict(df.dtypes)
    string_columns = [name for name in columns if dtypes[name] == "string"]
    exact_columns = [name for name in columns if name not in string_columns]
    if string_columns and exact_columns:
        # Collation is expensive, so first drop rows that are unique on the non-string columns.
        null_safe_key = struct(*exact_columns).alias("_exact")
        candidates = materialize(
            find_duplicates(df, exact_columns).select(null_safe_key)
        )
        df = lookup_join(
            df.select("*", null_safe_key), candidates, "_exact", "left_semi"
        )
    collated_keys = (
        key.alias(f"_{name}")
        for name, key in zip(string_columns, get_collated_columns(df, string_columns))
    )
    return (
        df.groupBy(*exact_columns, *collated_keys)
        .agg(
            *(F.min(name).alias(name) for name in string_columns),
            count("*").alias("row_count"),
            *extra_aggs,
        )
        .where("row_count > 1")
        .drop(*(f"_{name}" for name in string_columns))
    )


def anti_join_grouped(grouped: DataFrame, other: DataFrame, join_key: str) -> DataFrame:
    """Anti-join an aggregated DataFrame with `other`, which may contain duplicate keys.

    Uses a left join and a filter because the optimizer may push an anti join below the aggregation,
    which would shuffle every row of a hot key. Outer joins are not pushed down.
    """
    other_keys = other.select(join_key).distinct().withColumn("_present", lit(True))
    return (
        grouped.join(other_keys, join_key, "left")
        .where("_present IS NULL")
        .drop("_present")
    )


def deduplicate_by_natural_key(
    df: DataFrame, id_column: str, natural_key: Sequence[str]
) -> DataFrame:
    """Keep one complete row per natural key, adding the group size as `merged_rows`.

    The row with the lowest id is kept, with null ids last. Ties go to the smallest other values.
    """
    other_columns = [name for name in df.columns if name != id_column]
    candidate = struct(isnull(id_column).alias("_no_id"), id_column, *other_columns)
    return (
        df.groupBy(*get_collated_columns(df, natural_key))
        .agg(F.min(candidate).alias("winner"), count("*").alias("merged_rows"))
        .select(*(f"winner.{name}" for name in df.columns), "merged_rows")
    )


def build_id_mapping(
    df: DataFrame, deduplicated: DataFrame, id_column: str, natural_key: Sequence[str]
) -> DataFrame:
    """Map each id removed by deduplication (`old_id`) to the id of the retained row (`new_id`).

    `deduplicated` is the output of `deduplicate_by_natural_key` for `df`. An id that appears in
    several groups maps to the lowest of their retained ids.
    """
    removed_ids = materialize(
        anti_join_grouped(df.select(id_column).distinct(), deduplicated, id_column)
    )
    removed_rows = lookup_join(df, removed_ids, id_column, "left_semi")

    def select_with_group_key(source: DataFrame, value: Column) -> DataFrame:
        return source.select(
            value, struct(*get_collated_columns(source, natural_key)).alias("group")
        )

    # Join only a group's distinct key variants to its retained row, however many ids the group has.
    raw_key = struct(*natural_key).alias("spelling")
    variants = select_with_group_key(
        removed_rows.select(*natural_key).distinct(), raw_key
    )
    retained_ids = select_with_group_key(
        deduplicated.where("merged_rows > 1"), col(id_column).alias("new_id")
    )
    new_id_lookup = materialize(variants.join(retained_ids, "group").drop("group"))

    old_ids = removed_rows.select(col(id_column).alias("old_id"), raw_key)
    id_pairs = lookup_join(old_ids, new_id_lookup, "spelling", "inner")
    return id_pairs.groupBy("old_id").agg(F.min("new_id").alias("new_id"))


def with_group_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add `row_no`, a 1-based row number per group. Large groups are split across tasks."""
    ranked = with_rank(df, get_collated_columns(df, group_by), order_by, "_rank")
    return ranked.selectExpr(*df.columns, "pos - _rank + 1 AS row_no")


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: str,
    agg_func: str,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    agg_exprs = [
        f"{agg_func}({name}, {order_by}) AS {name}"
        for name in df.columns
        if name not in key
    ]
    return df.groupBy(*key).agg(*map(expr, agg_exprs), *extra_aggs)
