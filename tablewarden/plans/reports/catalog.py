"""Register the reports as temporary views and SQL functions."""

from pyspark.sql import DataFrame, SparkSession

from tablewarden.functions.money import MONEY_TYPE
from tablewarden.plans.reports import revenue
from tablewarden.plans.reports.amounts import (
    booking_amounts,
    bookings_by_month,
    guest_names,
)
from tablewarden.schema.hostel import BOOKING_LINES, BOOKINGS, COUNTRIES
from tablewarden.sources.store import TableStore

_MONTH_START = "make_timestamp_ntz(in_year, in_month, 1, 0, 0, 0)"
_IN_MONTH = f"arrival >= {_MONTH_START} AND arrival < {_MONTH_START} + INTERVAL 1 MONTH"
_MONTH_BOOKINGS = f"""(
    SELECT * FROM bookings_by_month
    WHERE {_IN_MONTH} AND arrival_month = format_string('%04d-%02d', in_year, in_month))"""

_ROUTINE_DEFINITIONS = (
    # If the month's bookings can be broadcast, Spark pushes the semi join below the aggregation.
    f"""month_detail(in_year INT, in_month INT) RETURNS TABLE RETURN
        SELECT booking_id, guest, country_name, arrival, departure,
            datediff(departure, arrival) AS nights, cast(round(amount, 2) AS {MONEY_TYPE}) AS net
        FROM {_MONTH_BOOKINGS}
        JOIN (FROM booking_amounts SEMI JOIN {_MONTH_BOOKINGS} USING (booking_id)) USING (booking_id)
        JOIN guest_names USING (guest_id)
        JOIN country_names USING (country_id)""",
    "revenue_summary() RETURNS TABLE RETURN SELECT * FROM revenue_totals",
    """booking_net(in_booking_id BIGINT) RETURNS DECIMAL(38,2) RETURN coalesce(
        (SELECT round(sum(amount), 2) FROM booking_amounts WHERE booking_id = in_booking_id), 0)""",
)

# Maps each published report to a query that selects `net` for each of its rows.
_REPORT_QUERIES = {
    "booking_overview": "SELECT cast(NULL AS DECIMAL(38,2)) AS net FROM booking_overview",
    "booking_revenue": "SELECT net FROM booking_revenue",
    "top_services": "SELECT net FROM top_services",
    "month_detail": "SELECT net FROM month_detail({year}, {month})",
    "revenue_summary": "SELECT net FROM revenue_summary()",
    "booking_net": "SELECT booking_net(booking_id) AS net FROM {bookings}",
}


def publish_reports(spark: SparkSession, data_dir: str) -> None:
    """Register the reports in the Spark session, replacing any existing definitions.

    The views are `booking_overview`, `booking_revenue` and `top_services`. `month_detail(year,
    month)` and `revenue_summary()` are table-valued functions, and `booking_net(id)` is a scalar
    function. All are inlined into the calling query, so calling `booking_net` on many rows is
    planned as a single join.
    """
    db = TableStore(spark, data_dir)
    views = {
        "booking_overview": revenue.booking_overview(spark, data_dir),
        "booking_revenue": revenue.booking_revenue(spark, data_dir),
        "top_services": revenue.top_services(spark, data_dir),
        "revenue_totals": revenue.revenue_summary(spark, data_dir),
        "booking_amounts": booking_amounts(db.read(BOOKING_LINES)),
        "bookings_by_month": bookings_by_month(db),
        "guest_names": guest_names(db),
        "country_names": db.read(COUNTRIES),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for routine in _ROUTINE_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {routine}")


def report_catalog_publish(
    spark: SparkSession, data_dir: str, *, year: int = 2026, month: int = 6
) -> DataFrame:
    """Publish the reports, then query each by name and return its row count and net total."""
    publish_reports(spark, data_dir)
    query = " UNION ALL ".join(
        f"SELECT '{name}' AS report_name, count(*) AS row_count, sum(net) AS net_total"
        f" FROM ({report_query})"
        for name, report_query in _REPORT_QUERIES.items()
    )
    bookings = TableStore(spark, data_dir).read(BOOKINGS)
    return spark.sql(query, year=year, month=month, bookings=bookings)
