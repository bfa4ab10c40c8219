"""Distributed row numbers, ranks, running totals and lags over a whole table.

An unpartitioned window, or one partitioned by a key that holds a third of the rows, bottlenecks
on a single task. These operators range-partition the rows into slices instead, so a hot key spans
several slices. Each slice is processed independently and materialized. A summary with one row per
slice then supplies each slice with the carry-over from the preceding slices.

There are at most as many slices as shuffle partitions. This bounds the summary regardless of
table size, so it is processed in a single task and broadcast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tablewarden.frames import ROW_NUMBER_IN_PARTITION_SQL, union_all
from tablewarden.session import get_shuffle_partitions
from tablewarden.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_SLICE_COLUMN = "_slice"
_MAX_TASK_WAVES = 4

# Roughly the row count of one shuffle partition, so groups up to this size don't cause stragglers.
LARGE_GROUP_ROWS = 1_000_000
_SAMPLED_ROWS_PER_GROUP = 200


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str = "pos"
) -> DataFrame:
    """Add consecutive row numbers starting at 1. End `order_by` with a unique tiebreaker column."""
    sliced_df = _add_partition_row_numbers(df, order_by, output_col)
    offsets_df = (
        sliced_df.groupBy(_SLICE_COLUMN)
        .count()
        .select(_SLICE_COLUMN, _sum_preceding("count").alias("_before"))
    )
    return (
        sliced_df.join(broadcast(offsets_df), _SLICE_COLUMN)
        .withColumn(output_col, expr(f"_before + {output_col}"))
        .drop(_SLICE_COLUMN, "_before")
    )


def with_rank(
    df: DataFrame, keys: SortOrder, tiebreakers: SortOrder, output_col: str = "rank"
) -> DataFrame:
    """Add the rank by `keys` (shared by ties), the row number `pos` after ties, and `last_pos`.

    Keys sort ascending with nulls first; negate a numeric key for descending order. `tiebreakers`
    orders tied rows, and a row's position within its tie is `pos - rank + 1`. The output is
    already sorted.
    """
    sliced_df = _add_partition_row_numbers(df, [*keys, *tiebreakers], "pos")
    key = struct(*keys)

    # If a slice's first key equals the previous slice's last key, the tie spans the boundary and
    # the slice's leading rows inherit the rank from the start of the tie.
    last_tie_start = expr("if(_continues AND last_rank = 1, NULL, _before + last_rank)")
    summary_df = (
        sliced_df.groupBy(_SLICE_COLUMN)
        .agg(
            F.max("pos").alias("rows"),
            F.max(when(col("pos") == 1, key)).alias("first_key"),
            F.max(struct(key.alias("key"), expr("-pos AS began"))).alias("last_tie"),
        )
        .withColumns(
            {"last_key": col("last_tie.key"), "last_rank": -col("last_tie.began")}
        )
        .withColumns(
            {"_before": _sum_preceding("rows"), "key_before": _before(last("last_key"))}
        )
        .withColumn("_continues", expr("first_key <=> key_before"))
        .withColumn("_tie_rank", _before(F.max(last_tie_start)))
        .selectExpr(
            _SLICE_COLUMN,
            "_before",
            "_continues",
            "_tie_rank",
            "sum(rows) OVER () AS last_pos",
        )
    )
    tie_start = expr("if(pos > 1 AND _key <=> _key_before, NULL, pos)")
    rank_sql = f"if(_continues AND {output_col} = 1, _tie_rank, _before + {output_col})"
    return (
        sliced_df.repartitionById(
            get_shuffle_partitions(df.sparkSession), _SLICE_COLUMN
        )
        .withColumn("_key", key)
        .withColumn("_key_before", lag("_key").over(_partition_window("pos")))
        .withColumn(output_col, F.max(tie_start).over(_partition_window("pos")))
        .join(broadcast(summary_df), _SLICE_COLUMN)
        .withColumns({"pos": expr("_before + pos"), output_col: expr(rank_sql)})
        .drop(
            _SLICE_COLUMN, "_before", "_continues", "_tie_rank", "_key", "_key_before"
        )
    )


def with_running_total(
    df: DataFrame, order_by: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive running sum of `value_col`. `order_by` must have no ties."""
    combine_sql = f"coalesce(_before + {output_col}, _before, {output_col})"
    return _with_running_aggregate(
        df, order_by, F.sum, value_col, output_col, combine_sql
    )


def with_running_max(
    df: DataFrame, order_by: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive running maximum of `value_col`. `order_by` must have no ties."""
    return _with_running_aggregate(
        df, order_by, F.max, value_col, output_col, f"greatest(_before, {output_col})"
    )


def with_previous_value(
    df: DataFrame,
    group_col: str,
    order_by: SortOrder,
    value: Column,
    output_col: str,
    *,
    keys_from: DataFrame | None = None,
    group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add the last non-null `value` from the preceding rows of the same group, or null if none.

    For a value that is never null, such as a struct, this is a lag. Over a union of two tables it
    is an as-of join. `order_by` must have no ties within a group, and group keys use binary
    comparison.

    Only groups larger than about `group_rows` rows are sliced. The rest need one shuffle and
    aren't materialized. `keys_from` is a cheaper DataFrame to sample for large groups.
    """
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_value = last(value, ignorenulls=True).over(preceding_window)
    large_group_hashes = _find_large_group_hashes(
        df if keys_from is None else keys_from, group_col, group_rows
    )
    if not large_group_hashes:
        return df.withColumn(output_col, previous_value)
    is_large = xxhash64(group_col).isin(large_group_hashes)
    large_groups_df = _with_previous_value_sliced(
        df.where(is_large), group_col, order_by, value, output_col
    )
    return (
        df.where(~is_large)
        .withColumn(output_col, previous_value)
        .unionByName(large_groups_df)
    )


def as_of_join(
    df: DataFrame, history_df: DataFrame, key: str, order_col: str, value_col: str
) -> DataFrame:
    """Add the latest non-null `value_col` in `history_df` for the key before each row, or null."""
    combined_df = union_all(
        [
            df.withColumn("_asks", lit(True)),
            history_df.select(key, order_col, value_col),
        ]
    )
    filled_df = with_previous_value(
        combined_df, key, [order_col, desc("_asks")], col(value_col), "_found"
    )
    return filled_df.where("_asks").select(*df.columns, col("_found").alias(value_col))


def tile(position_col: str, row_count: Column, num_tiles: int) -> Column:
    """Compute NTILE from a row's position and the row count. Earlier tiles get the remainder."""

    def int_div(dividend: Column, divisor: Column) -> Column:
        return call_function("div", dividend, divisor)

    index = col(position_col) - 1
    size = int_div(row_count, lit(num_tiles))
    remainder = row_count % num_tiles
    in_larger_tile = index < remainder * (size + 1)
    tile_index = when(in_larger_tile, int_div(index, size + 1)).otherwise(
        int_div(index - remainder, size)
    )
    return (tile_index + 1).cast("int")


def top(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top `n` rows, numbered by `pos`. Each task keeps only its local top `n`."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("pos"), "*")


def _find_large_group_hashes(
    df: DataFrame, group_col: str, group_rows: int
) -> list[int]:
    """Return the key hashes of large groups in a sample. Sampling errors only affect speed."""
    sample_threshold = min(_SAMPLED_ROWS_PER_GROUP, group_rows)
    sample_df = df.select(xxhash64(group_col).alias("key_hash")).sample(
        sample_threshold / group_rows, seed=0
    )
    large_groups_df = (
        sample_df.groupBy("key_hash").count().where(f"count > {sample_threshold}")
    )
    return [row.key_hash for row in large_groups_df.collect()]


def _with_previous_value_sliced(
    df: DataFrame, group_col: str, order_by: SortOrder, value: Column, output_col: str
) -> DataFrame:
    slice_window = _partition_window(group_col, *order_by)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    tagged_value = when(
        value.isNotNull(), struct(col(group_col).alias("owner"), value.alias("value"))
    )
    previous_in_slice = last(tagged_value, ignorenulls=True).over(preceding_window)
    sliced_df = materialize(
        _range_partition(df, [group_col, *order_by]).withColumns(
            {"_seen": previous_in_slice, "_is_last": _is_last(slice_window)}
        )
    )
    carry_over = _before(last(coalesce(tagged_value, "_seen"), ignorenulls=True))
    summary_df = sliced_df.where("_is_last").select(
        _SLICE_COLUMN, carry_over.alias("_before")
    )
    latest_sql = "coalesce(_seen, _before)"
    return (
        sliced_df.join(broadcast(summary_df), _SLICE_COLUMN)
        .withColumn(
            output_col,
            expr(f"if({latest_sql}.owner <=> {group_col}, {latest_sql}.value, NULL)"),
        )
        .drop(_SLICE_COLUMN, "_before", "_seen", "_is_last")
    )


def _with_running_aggregate(
    df: DataFrame,
    order_by: SortOrder,
    agg_func: Callable[[str], Column],
    value_col: str,
    output_col: str,
    combine_sql: str,
) -> DataFrame:
    """Aggregate within each slice, then combine with `_before`, the preceding slices' aggregate."""
    slice_window = _partition_window(*order_by)
    running_agg = agg_func(value_col).over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sliced_df = materialize(
        _range_partition(df, order_by).withColumns(
            {output_col: running_agg, "_is_last": _is_last(slice_window)}
        )
    )
    summary_df = sliced_df.where("_is_last").select(
        _SLICE_COLUMN, _before(agg_func(output_col)).alias("_before")
    )
    return (
        sliced_df.join(broadcast(summary_df), _SLICE_COLUMN)
        .withColumn(output_col, expr(combine_sql))
        .drop(_SLICE_COLUMN, "_before", "_is_last")
    )


def _add_partition_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            f"spark_partition_id() AS {_SLICE_COLUMN}",
            f"{ROW_NUMBER_IN_PARTITION_SQL} AS {output_col}",
        )
    )


def _partition_window(*order_by: Column | str) -> WindowSpec:
    return Window.partitionBy(_SLICE_COLUMN).orderBy(*order_by)


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition the rows and tag each with its slice ID, for use in per-slice windows.

    Range boundaries are sampled and differ between runs, so the result must be materialized before
    it is read more than once.
    """
    spark = df.sparkSession
    tagged_df = df.repartitionByRange(*order_by).withColumn(
        _SLICE_COLUMN, spark_partition_id()
    )
    num_partitions = get_shuffle_partitions(spark)
    # Hash partitioning assigns several slices to some tasks. This evens out over many task waves,
    # but leaves cores idle when there are only a few, so in that case use one task per slice.
    if num_partitions <= _MAX_TASK_WAVES * spark.sparkContext.defaultParallelism:
        return tagged_df.repartitionById(num_partitions, _SLICE_COLUMN)
    return tagged_df


def _is_last(window: WindowSpec) -> Column:
    return lead(_SLICE_COLUMN).over(window).isNull()


def _before(agg_expr: Column) -> Column:
    """Apply an aggregate over the summary rows of all preceding slices."""
    return agg_expr.over(
        Window.orderBy(_SLICE_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_preceding(column: str) -> Column:
    return coalesce(_before(F.sum(column)), lit(0))
