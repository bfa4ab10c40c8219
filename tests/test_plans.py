"""Tests for physical query plans: pruning, predicate pushdown, shuffles and skew handling."""

import re
from random import Random

import pytest

from tablewarden.plans.changes.recovery import booking_point_in_time_recovery
from tablewarden.plans.names.registers import guest_register_unicode
from tablewarden.plans.quality.repair import bookings_orphan_repair
from tablewarden.plans.reports import catalog, rankings, revenue
from tablewarden.plans.reports.sql import BOOKING_REVENUE
from tablewarden.plans.storage.upkeep import (
    bookings_arrival_layout,
    person_with_address,
)
from tablewarden.sources.layout import repartition_for_compaction
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, to_multiset


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that captures a DataFrame's physical plan (the final AQE plan once run)."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_revenue_report_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(revenue.booking_revenue(spark, sample_dir))
    assert not re.search("service_text|street|Python|Cartesian|NestedLoop", plan)


def test_month_filter_pushes_range_predicates_to_both_scans(spark, sample_dir, plan_of):
    plan = plan_of(revenue.month_detail(spark, sample_dir))
    assert "LessThanOrEqual(arrival,2026-06-30T23:59:59.999999)" in plan
    assert "GreaterThanOrEqual(booking_id," in plan


def test_point_lookup_pushes_id_predicates_to_both_scans(spark, database, plan_of):
    data_dir = database(persons=[{"person_id": 4, "address_id": 9}])
    plan = plan_of(person_with_address(spark, data_dir, person_id=4))
    assert "EqualTo(person_id,4)" in plan
    assert "EqualTo(address_id,9)" in plan


@pytest.mark.parametrize(
    "job", [bookings_orphan_repair, booking_point_in_time_recovery]
)
def test_small_change_avoids_shuffle_when_parent_table_is_large(
    spark, database, settings, plan_of, job
):
    ids = Random(0).sample(range(10**12), 20_000)
    data_dir = database(
        guests=[(key,) for key in ids], bookings=[(key, key) for key in [*ids, -1]]
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})

    plan = plan_of(job(spark, data_dir))

    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_hot_guest_key_is_salted_when_guests_exceed_broadcast_threshold(
    spark, sample_dir, settings, plan_of
):
    assert "_salt" not in plan_of(revenue.booking_revenue(spark, sample_dir))
    settings({"spark.sql.autoBroadcastJoinThreshold": "2k"})

    report_df = revenue.booking_revenue(spark, sample_dir)

    assert re.search(r"hashpartitioning\(guest_id\S+ _salt", plan_of(report_df))
    assert_matches_sql(report_df, BOOKING_REVENUE, sample_dir)


@pytest.mark.usefixtures("many_partitions")
def test_skewed_surname_is_ranked_across_many_partitions(spark, database):
    guests = [
        (key, None, None, "Müller" if key % 4 else str(key)) for key in range(700)
    ]

    register_df = guest_register_unicode(spark, database(guests=guests))

    rows_per_file_df = (
        spark.read.parquet(*register_df.inputFiles())
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(row["count"] for row in rows_per_file_df.collect()) < len(guests) / 4


def test_month_filter_prunes_partitions_in_python_and_sql(spark, database, plan_of):
    data_dir = database(**generate_edge_case_tables())
    expected = to_multiset(revenue.month_detail(spark, data_dir))
    bookings_arrival_layout(spark, data_dir, data_dir)
    catalog.publish_reports(spark, data_dir)

    for report_df in (
        revenue.month_detail(spark, data_dir),
        spark.sql("FROM month_detail(2026, 6)"),
    ):
        plan = plan_of(report_df)
        assert re.search(r"PartitionFilters: \[[^]]*arrival_month[^]]*2026-06", plan)
        assert to_multiset(report_df) == expected
    assert re.search(r"partial_sum.*\n.*BroadcastHashJoin.*LeftSemi", plan)


def test_single_file_compaction_preserves_scan_parallelism(spark, plan_of):
    plan = plan_of(
        repartition_for_compaction(spark.range(0, 80, 1, 8), "id", stored_bytes=1)
    )
    assert "Exchange" in plan
    assert "Coalesce" not in plan


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("job", [rankings.revenue_tiers, rankings.cumulative_revenue])
def test_rankings_are_sorted_without_a_second_range_shuffle(
    spark, sample_dir, plan_of, job
):
    report_df = job(spark, sample_dir)
    sort_keys = [(row.revenue_rank, row.booking_id) for row in report_df.collect()]
    assert sort_keys == sorted(sort_keys)
    assert "rangepartitioning" not in plan_of(report_df)
