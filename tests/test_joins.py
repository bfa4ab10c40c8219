"""Tests that salted lookup joins match plain joins and spread hot keys, even for identical rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tablewarden.operators.joins import lookup_join
from tests.support.compare import to_multiset

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with three hot join keys: one matched, one unmatched, and null."""
    key_expr = "CASE id % 4 WHEN 0 THEN 6 WHEN 1 THEN -1 WHEN 2 THEN id END AS key"
    return spark.range(0, 2800, 1, 7).selectExpr(key_expr)


@pytest.fixture
def keyed(spark):
    return spark.range(0, 900, 3).selectExpr("int(nullif(id, 0)) AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, keyed, how):
    renamed_df = keyed.toDF("other", "value")
    assert to_multiset(lookup_join(rows, keyed, "key", how)) == to_multiset(
        rows.join(keyed, "key", how)
    )
    assert to_multiset(
        lookup_join(rows, renamed_df, "key", how, to="other")
    ) == to_multiset(rows.join(renamed_df, expr("key = other"), how))


def test_lookup_join_handles_empty_input(rows, keyed):
    assert lookup_join(rows.where("key < -1"), keyed, "key").isEmpty()


def test_hot_keys_are_spread_across_partitions(rows, keyed):
    key_partitions_df = (
        lookup_join(rows, keyed, "key").select("key", spark_partition_id()).distinct()
    )
    spread_keys_df = key_partitions_df.groupBy("key").count().where("count > 2")
    assert {row.key for row in spread_keys_df.collect()} == {6, -1, None}


def test_key_below_one_percent_is_salted_with_many_shuffle_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "500"})
    skewed_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "if(id % 1000 < 9, -1, id) AS key"
    )
    lookup_df = spark.range(-1, 10).selectExpr("id AS key")

    partition_sizes_df = (
        lookup_join(skewed_df, lookup_df, "key").groupBy(spark_partition_id()).count()
    )

    mean_partition_size = 200_000 / 500
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 2 * mean_partition_size
