"""DuckDB reference queries for validating the Spark revenue reports."""

from tablewarden.plans.sql_parts import (
    AMOUNT,
    GUEST_NAME,
    ARRIVAL_MONTH,
    NIGHTS,
    money_sql,
    unicode_key,
)

_NET = money_sql(AMOUNT)
_NET_OR_ZERO = money_sql(f"coalesce({AMOUNT}, 0)")
_BOOKINGS_WITH_LINES = "bookings JOIN booking_lines USING (booking_id)"
_BOOKINGS_WITH_GUEST = f"{_BOOKINGS_WITH_LINES} JOIN guests USING (guest_id)"
_BOOKINGS_WITH_COUNTRY = f"{_BOOKINGS_WITH_GUEST} JOIN countries USING (country_id)"
_STAY_COLUMNS = f"booking_id, {GUEST_NAME} AS guest, country_name, arrival, departure, {NIGHTS} AS nights"

BOOKING_OVERVIEW = f"""
    SELECT {_STAY_COLUMNS}, count(line_id) AS line_count
    FROM bookings
    LEFT JOIN booking_lines USING (booking_id)
    LEFT JOIN guests USING (guest_id)
    LEFT JOIN countries USING (country_id)
    GROUP BY ALL"""

BOOKING_REVENUE = (
    f"SELECT {_STAY_COLUMNS}, {_NET} AS net FROM {_BOOKINGS_WITH_COUNTRY} GROUP BY ALL"
)

MONTH_DETAIL = f"""
    SELECT * FROM ({BOOKING_REVENUE}) WHERE year(arrival) = 2026 AND month(arrival) = 6"""

PERIOD_REVENUE = f"""
    SELECT booking_id, first_name, last_name, country_name, arrival, departure, {_NET} AS net
    FROM {_BOOKINGS_WITH_COUNTRY}
    WHERE arrival BETWEEN TIMESTAMP '2026-01-01' AND TIMESTAMP '2026-12-31'
    GROUP BY ALL"""

BOOKING_NET = f"""
    SELECT booking_id, {GUEST_NAME} AS guest, {_NET_OR_ZERO} AS net
    FROM bookings JOIN guests USING (guest_id) LEFT JOIN booking_lines USING (booking_id)
    GROUP BY ALL"""

TOP_SERVICES = f"""
    SELECT service_id, min(coalesce(service_name, service_text)) AS service_label,
        count(*) AS line_count, sum(quantity)::BIGINT AS units, {_NET} AS net
    FROM booking_lines LEFT JOIN services USING (service_id)
    GROUP BY service_id, {unicode_key("coalesce(service_name, service_text)")}"""

REVENUE_SUMMARY = f"""
    SELECT count(DISTINCT booking_id) AS booking_count, count(DISTINCT guest_id) AS guest_count,
        {_NET} AS net,
        ((sign(sum(nights)) * ((abs(sum(nights)) * 20 + count(nights)) // (2 * count(nights))))
            ::DECIMAL(18,0) * 0.1)::DECIMAL(12,1) AS mean_nights
    FROM (SELECT *, {NIGHTS} AS nights FROM {_BOOKINGS_WITH_LINES})"""

MONTHLY_REVENUE = f"""
    SELECT {ARRIVAL_MONTH} AS arrival_month, count(DISTINCT booking_id) AS booking_count, {_NET} AS net
    FROM {_BOOKINGS_WITH_LINES} GROUP BY ALL"""

TOP_GUESTS = f"""
    SELECT row_number() OVER (ORDER BY net DESC, guest_id, country_name)::INTEGER AS pos, *
    FROM (
        SELECT guest_id, min({GUEST_NAME}) AS guest, min(country_name) AS country_name,
            count(DISTINCT booking_id) AS stays, {_NET} AS net
        FROM {_BOOKINGS_WITH_COUNTRY} GROUP BY guest_id, {unicode_key("country_name")})
    QUALIFY pos <= 5"""

REVENUE_COVERAGE = f"""
    WITH sorted AS (
        SELECT l.*, CASE
            WHEN l.booking_id IS NULL THEN 'no_booking'
            WHEN b.booking_id IS NULL THEN 'unknown_booking'
            WHEN g.guest_id IS NULL THEN 'no_guest'
            WHEN c.country_id IS NULL THEN 'no_country'
            ELSE 'reported' END AS category
        FROM booking_lines l
        LEFT JOIN bookings b ON b.booking_id = l.booking_id
        LEFT JOIN guests g ON g.guest_id = b.guest_id
        LEFT JOIN countries c ON c.country_id = b.country_id)
    SELECT category, count(line_id) AS line_count, count(DISTINCT booking_id) AS booking_count,
        {_NET_OR_ZERO} AS net
    FROM unnest(['no_booking', 'unknown_booking', 'no_guest', 'no_country', 'reported']) t(category)
    LEFT JOIN sorted USING (category)
    GROUP BY category"""

REVENUE_TIERS = f"""
    SELECT booking_id, min({GUEST_NAME}) AS guest, {_NET} AS net,
        rank() OVER (ORDER BY {AMOUNT} DESC) AS revenue_rank,
        ntile(3) OVER (ORDER BY {AMOUNT} DESC, booking_id)::INTEGER AS tier
    FROM {_BOOKINGS_WITH_GUEST} GROUP BY booking_id"""

CUMULATIVE_REVENUE = f"""
    SELECT booking_id, min({GUEST_NAME}) AS guest, arrival, {_NET} AS net,
        rank() OVER (ORDER BY {AMOUNT} DESC) AS revenue_rank,
        {money_sql(f"sum({AMOUNT}) OVER (ORDER BY arrival NULLS FIRST)")} AS running_net
    FROM {_BOOKINGS_WITH_GUEST} GROUP BY booking_id, arrival"""


def _build_above_average_query(columns: str, source: str) -> str:
    return f"""
        WITH nets AS (SELECT {columns}, {_NET} AS net FROM {source} GROUP BY ALL),
        compared AS (
            SELECT *, count(*) OVER () AS n,
                (net * 100)::HUGEINT * count(*) OVER ()
                    - sum((net * 100)::HUGEINT) OVER () AS excess
            FROM nets)
        SELECT * EXCLUDE (n, excess),
            (((2 * excess + n) // (2 * n))::DECIMAL(36,0) * 0.01)::DECIMAL(38,2) AS gap
        FROM compared WHERE excess > 0"""


ABOVE_AVERAGE_BOOKINGS = _build_above_average_query(
    f"booking_id, {GUEST_NAME} AS guest", _BOOKINGS_WITH_GUEST
)

ABOVE_AVERAGE_WITH_COUNTRY = _build_above_average_query(
    f"booking_id, {GUEST_NAME} AS guest, country_name", _BOOKINGS_WITH_COUNTRY
)

COSTLY_LINES_SORTED = """
    SELECT row_number() OVER (ORDER BY price DESC, line_id) AS pos, *
    FROM booking_lines WHERE price > 100"""

REPORT_CATALOG_PUBLISH = f"""
    SELECT 'booking_overview' AS report_name, count(*) AS row_count,
        NULL::DECIMAL(38,2) AS net_total
    FROM bookings
    UNION ALL SELECT 'booking_revenue', count(*), sum(net) FROM ({BOOKING_REVENUE})
    UNION ALL SELECT 'month_detail', count(*), sum(net) FROM ({MONTH_DETAIL})
    UNION ALL SELECT 'top_services', count(*), sum(net) FROM ({TOP_SERVICES})
    UNION ALL SELECT 'revenue_summary', count(*), sum(net) FROM ({REVENUE_SUMMARY})
    UNION ALL SELECT 'booking_net', count(*), sum(net) FROM (
        SELECT {_NET_OR_ZERO} AS net
        FROM bookings LEFT JOIN booking_lines USING (booking_id) GROUP BY booking_id)"""
