"""Tests that distributed window operators match Spark's windows, even when ties span partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, ntile, rank, row_number

from tablewarden.frames import create_local_dataframe
from tablewarden.operators.chains import resolve_id_chains
from tablewarden.operators.ordering import (
    tile,
    with_row_number,
    with_previous_value,
    with_rank,
    with_running_total,
)
from tests.support.compare import assert_rows_equal, to_multiset

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    """Return rows whose keys are 25% null and 50% 5, so both tie groups span several partitions."""
    key_expr = "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN id % 23 ELSE 5 END AS key"
    return spark.range(400).selectExpr(
        "id", key_expr, "if(id % 97 = 2, id, NULL) AS rare"
    )


def test_row_number_matches_window_function(rows):
    order_by = [desc("key"), "id"]
    expected_df = rows.withColumn("pos", row_number().over(Window.orderBy(*order_by)))
    assert to_multiset(with_row_number(rows, order_by)) == to_multiset(expected_df)


@pytest.mark.parametrize("partitions_per_core", [1, 5])
def test_ties_share_a_rank_across_partitions(
    spark, rows, settings, partitions_per_core
):
    num_partitions = partitions_per_core * spark.sparkContext.defaultParallelism
    settings({"spark.sql.shuffle.partitions": str(max(num_partitions, 4))})
    expected_df = rows.select(
        "id",
        rank().over(Window.orderBy("key")),
        row_number().over(Window.orderBy("key", "id")),
    )
    assert to_multiset(
        with_rank(rows, ["key"], ["id"]).select("id", "rank", "pos")
    ) == to_multiset(expected_df)


def test_running_total_carries_across_all_null_partitions(rows):
    expected_df = rows.withColumn("total", F.sum("rare").over(Window.orderBy("id")))
    assert to_multiset(
        with_running_total(rows, ["id"], "rare", "total")
    ) == to_multiset(expected_df)


def test_previous_value_crosses_partitions_but_not_groups(rows):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumn(
        "seen", last("rare", ignorenulls=True).over(preceding_window)
    )
    assert to_multiset(
        with_previous_value(rows, "key", ["id"], col("rare"), "seen")
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("group_rows", [1, 50])
def test_previous_value_splits_large_groups_across_partitions(rows, group_rows):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumn(
        "seen", last("rare", ignorenulls=True).over(preceding_window)
    )

    actual_df = with_previous_value(
        rows, "key", ["id"], col("rare"), "seen", group_rows=group_rows
    )

    assert to_multiset(actual_df) == to_multiset(expected_df)
    assert len(actual_df.inputFiles()) > 2


def test_previous_value_skips_materialization_for_small_groups(rows):
    assert (
        with_previous_value(rows, "key", ["id"], col("rare"), "seen").inputFiles() == []
    )


@pytest.mark.parametrize("tiles", [1, 3, 5])
def test_tile_matches_ntile_for_any_row_count(spark, tiles):
    positions_df = spark.range(1, 14).selectExpr(
        "id AS total", "explode(sequence(1, id)) AS pos"
    )
    comparison_df = positions_df.select(
        tile("pos", col("total"), tiles).alias("ours"),
        ntile(tiles).over(Window.partitionBy("total").orderBy("pos")).alias("theirs"),
    )
    assert comparison_df.where("ours != theirs").isEmpty()


def test_resolve_id_chains_handles_long_chains_cycles_and_merges(spark):
    cyclic_changes = [(seq, 1 + seq % 2, 2 - seq % 2) for seq in range(12)]
    other_changes = [(20, 1, 9), (21, 5, 5), (-1, 9, 8)]
    id_changes_df = create_local_dataframe(
        spark, cyclic_changes + other_changes, "seq long, old_id long, new_id long"
    )
    assert_rows_equal(
        resolve_id_chains(id_changes_df), [(1, 9, 13), (2, 9, 12), (5, 5, 1), (9, 8, 1)]
    )
