"""DuckDB reference queries for the expected output of each stream once it has caught up."""

from tablewarden.plans.changes.sql import PASSWORD_CHANGES
from tablewarden.plans.sql_parts import (
    AMOUNT,
    ARRIVAL_MONTH,
    loaded,
    money_sql,
    roll_forward_sql,
)
from tablewarden.schema.hostel import BOOKINGS

STREAM_BOOKING_VALIDATION = """
    SELECT DISTINCT seq, booking_id, arrival, departure,
        if(departure <= arrival, 'rejected', 'accepted') AS verdict,
        if(departure <= arrival, 1644, NULL) AS error_code
    FROM change_log WHERE target_table = 'bookings' AND op IN ('insert', 'update')"""

STREAM_SECRET_AUDIT = PASSWORD_CHANGES

STREAM_BOOKING_REPLICA = f"""
    SELECT * EXCLUDE (txn_id) FROM {roll_forward_sql("outcome = 'commit'")}"""

STREAM_BOOKING_FILES_LOAD = f"""
    SELECT booking_id, g.guest_id, arrival, departure, c.country_id, raw_id
    FROM {loaded(BOOKINGS)} b
    LEFT JOIN guests g ON g.guest_id = b.guest_id
    LEFT JOIN countries c ON c.country_id = b.country_id"""

STREAM_MONTHLY_REVENUE = f"""
    SELECT {ARRIVAL_MONTH} AS arrival_month, count(*) AS line_count, {money_sql(AMOUNT)} AS net
    FROM booking_lines JOIN bookings USING (booking_id) GROUP BY arrival_month"""

STREAM_LINE_CORRECTIONS = f"""
    WITH latest AS (
        SELECT * FROM desk_log
        WHERE target_table = 'booking_lines' AND outcome = 'commit' AND line_id IS NOT NULL
          AND (op = 'delete' OR op IN ('insert', 'update')
               AND quantity >= 0 AND price >= 0 AND discount_pct BETWEEN 0 AND 100)
        QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY seq DESC) = 1)
    SELECT booking_id, count(*) AS line_count, {money_sql(AMOUNT)} AS net
    FROM (FROM booking_lines ANTI JOIN latest USING (line_id)
          UNION ALL BY NAME FROM latest WHERE op != 'delete')
    WHERE booking_id IS NOT NULL GROUP BY ALL"""
