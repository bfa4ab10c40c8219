"""Tests for report values (against a small hand-computed dataset), sort order and estimates."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from tablewarden.plans.quality.keys import LOOKUP_COLUMNS, key_cardinality_estimate
from tablewarden.plans.reports import catalog, outlook, rankings, revenue
from tablewarden.plans.reports.sql import REVENUE_TIERS
from tablewarden.plans.sql_parts import AMOUNT, money_sql
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.tables import make_booking_line, read_table, write_database

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(scope="module")
def june(tmp_path_factory):
    """Write four bookings with seven lines. A 0.1% discount makes one booking total 253.275."""
    stays = [(1, 1, 4), (2, 3, 5), (3, 10, 13), (4, 15, 17)]
    charges = [
        (1, 1, 3, "22", "0"),
        (1, 5, 3, "9.5", "0"),
        (2, 1, 2, "22", "0"),
        (3, 3, 3, "75", "0.1"),
        (3, 5, 3, "9.5", "0"),
        (4, 3, 2, "75", "0"),
        (4, 8, 2, "18", "0"),
    ]
    tables = {
        "countries": [(1, "Norvia")],
        "services": [
            (service_id, f"Service {service_id}") for service_id in range(1, 9)
        ],
        "guests": [
            (guest_id, None, "Guest", str(guest_id)) for guest_id in range(1, 5)
        ],
        "bookings": [
            (
                booking_id,
                booking_id,
                datetime(2026, 6, arrival_day, 14),
                datetime(2026, 6, departure_day, 11),
                1,
            )
            for booking_id, arrival_day, departure_day in stays
        ],
        "booking_lines": [
            make_booking_line(
                line_id,
                booking,
                price,
                service_id=service,
                quantity=units,
                discount_pct=Decimal(pct),
            )
            for line_id, (booking, service, units, price, pct) in enumerate(charges)
        ],
    }
    return write_database(tmp_path_factory.mktemp("june"), tables)


def format_rows(df, *columns):
    return [" ".join(str(row[name]) for name in columns) for row in df.collect()]


def test_revenue_is_rounded_once_per_booking(spark, june):
    report = revenue.booking_revenue(spark, june)
    assert format_rows(report, "guest", "nights", "net") == [
        "Guest 3 3 253.28",
        "Guest 4 2 186.00",
        "Guest 1 3 94.50",
        "Guest 2 2 44.00",
    ]


def test_top_services_counts_lines_and_units(spark, june):
    report = format_rows(
        revenue.top_services(spark, june), "service_id", "line_count", "units", "net"
    )
    assert report == ["3 2 5 374.78", "1 2 5 110.00", "5 2 6 57.00", "8 1 2 36.00"]


def test_mean_stay_is_averaged_over_booking_lines(spark, june):
    assert_rows_equal(
        revenue.revenue_summary(spark, june),
        [(4, 4, Decimal("577.78"), Decimal("2.6"))],
    )


def test_remainder_is_assigned_to_first_tier(spark, june):
    report = format_rows(rankings.revenue_tiers(spark, june), "booking_id", "tier")
    assert report == ["3 1", "4 1", "1 2", "2 3"]


def test_running_total_accumulates_in_arrival_order(spark, june):
    report = format_rows(
        rankings.cumulative_revenue(spark, june), "booking_id", "running_net"
    )
    assert report == ["3 391.78", "4 577.78", "1 94.50", "2 138.50"]


def test_gap_uses_the_unrounded_mean(spark, june):
    report = format_rows(
        rankings.above_average_bookings(spark, june), "booking_id", "gap"
    )
    assert report == ["3 108.84", "4 41.56"]


def test_reports_filter_by_month_and_period_parameters(spark, june):
    start = datetime(2026, 6, 3, 14)
    end = datetime(2026, 6, 10, 14)
    assert revenue.month_detail(spark, june, year=2026, month=12).isEmpty()
    report = revenue.period_revenue(spark, june, start=start, end=end)
    assert format_rows(report, "booking_id") == ["2", "3"]


def test_republishing_replaces_sql_functions(spark, june, empty_dir):
    query = "SELECT booking_net(1), booking_net(-1), (SELECT count(*) FROM month_detail(2026, 6))"
    catalog.publish_reports(spark, empty_dir)
    assert tuple(spark.sql(query).first()) == (0, 0, 0)
    catalog.publish_reports(spark, june)
    assert tuple(spark.sql(query).first()) == (Decimal("94.50"), 0, 4)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (revenue.booking_overview, "arrival", False),
        (revenue.booking_revenue, "net", True),
        (revenue.month_detail, "net", True),
        (revenue.period_revenue, "arrival", False),
        (revenue.booking_net, "net", True),
        (revenue.top_services, "net", True),
        (revenue.monthly_revenue, "arrival_month", False),
        (rankings.revenue_tiers, "revenue_rank", False),
        (rankings.above_average_with_country, "net", True),
    ],
)
def test_report_is_sorted(spark, awkward_dir, report, column, descending):
    values = report(spark, awkward_dir).toArrow()[column].to_pylist()
    sort_keys = [(value is not None, value) for value in values]
    assert sort_keys == sorted(sort_keys, reverse=descending)


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_tier_bounds_split_bookings_into_tertiles(request, spark, data):
    data_dir = request.getfixturevalue(data)
    net_amounts = run_sql(REVENUE_TIERS, data_dir)["net"].to_pylist()

    bounds = rankings.revenue_tier_bounds_estimate(spark, data_dir).collect()

    assert [(row.tier, row.booking_count) for row in bounds] == [
        (1, len(net_amounts)),
        (2, len(net_amounts)),
    ]
    for tier, _, bound in bounds:
        assert bound in (net_amounts or [None])
        assert (
            sum(net > bound for net in net_amounts) <= len(net_amounts) * tier / 3 + 1
        )
        assert (
            sum(net >= bound for net in net_amounts) >= len(net_amounts) * tier / 3 - 1
        )


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_guest_estimates_are_within_tolerance_for_every_period(request, spark, data):
    data_dir = request.getfixturevalue(data)
    guests_by_period = defaultdict(list, all=[])
    for booking in read_table(data_dir, "bookings"):
        if arrival := booking["arrival"]:
            for period in (arrival.isoformat()[:7], arrival.isoformat()[:4], "all"):
                guests_by_period[period].append(booking["guest_id"])

    estimates = outlook.monthly_guests_estimate(spark, data_dir).collect()

    assert sorted(row.period_name for row in estimates) == sorted(guests_by_period)
    for period, booking_count, estimate in estimates:
        assert booking_count == len(guests_by_period[period])
        assert estimate == pytest.approx(
            len(set(guests_by_period[period]) - {None}), rel=0.03
        )


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_cardinality_estimates_are_within_tolerance_for_every_column(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)

    estimates = key_cardinality_estimate(spark, data_dir).collect()

    assert len(estimates) == sum(map(len, LOOKUP_COLUMNS.values()))
    for table, column, row_count, null_count, estimate in estimates:
        values = [row[column] for row in read_table(data_dir, table)]
        assert (row_count, null_count) == (len(values), values.count(None))
        assert estimate == pytest.approx(len(set(values) - {None}), rel=0.03)


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_forecast_matches_numpy_least_squares_fit(request, spark, data):
    data_dir = request.getfixturevalue(data)
    history = run_sql(
        f"""SELECT country_id, (year(arrival) - 2023) * 12 + month(arrival) - 1 AS step,
            {AMOUNT}::DOUBLE AS amount, {money_sql(AMOUNT)} AS net
        FROM bookings JOIN booking_lines USING (booking_id) GROUP BY ALL""",
        data_dir,
    )
    monthly_totals = defaultdict(lambda: {"amount": 0, "net": 0})
    monthly_totals.update(
        {(row["country_id"], row["step"]): row for row in history.to_pylist()}
    )
    design_matrix = np.column_stack([np.tile(np.eye(12), (4, 1)), np.arange(48)])

    forecasts = outlook.monthly_revenue_forecast(spark, data_dir).collect()

    assert len({row[:2] for row in forecasts}) == 12 * len(
        read_table(data_dir, "countries")
    )
    for country, month, forecast, actual in forecasts:
        step = 35 + int(month.removeprefix("2026-"))
        observed = np.array(
            [monthly_totals[country, past_step]["amount"] for past_step in range(36)]
        )
        expected = (
            design_matrix[step] @ np.linalg.lstsq(design_matrix[:36], observed)[0]
        )
        assert forecast == pytest.approx(
            expected, abs=0.001 + 1e-12 * np.abs(observed).max()
        )
        assert actual == monthly_totals[country, step]["net"]


def test_forecast_predicts_trend_and_seasonality_in_holdout_year(spark, database):
    months = range(48)
    data_dir = database(
        countries=[(1, "Norvia")],
        bookings=[
            (n, None, datetime(2023 + n // 12, n % 12 + 1, 5), None, 1) for n in months
        ],
        booking_lines=[
            make_booking_line(n, n, str(100 + 3 * n + (n % 12) ** 2)) for n in months
        ],
    )
    for row in outlook.monthly_revenue_forecast(spark, data_dir).collect():
        assert row.forecast == pytest.approx(float(row.actual_net))
