"""DuckDB reference queries that compute the storage jobs' expected results from source tables."""

from tablewarden.plans.quality.sql import ORPHAN_COUNTS
from tablewarden.plans.sql_parts import (
    AMOUNT,
    ARRIVAL_MONTH,
    money_sql,
    roll_forward_sql,
)
from tablewarden.schema.hostel import BOOKINGS, HOSTEL_TABLES
from tablewarden.schema.registry import REGISTRY_TABLES

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {table.name}"
    for table in (*HOSTEL_TABLES, *REGISTRY_TABLES)
)

DATABASE_BACKUP_RESTORE = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, {position} AS column_no,
        count(*) AS row_count, count(*) - count({field.name}) AS null_count,
        if({field.type == "string"}, coalesce(sum(strlen({field.name}::VARCHAR)), 0), NULL)::BIGINT
            AS text_bytes
    FROM {table.name}"""
    for table in (*HOSTEL_TABLES, *REGISTRY_TABLES)
    for position, field in enumerate(table.fields, start=1)
)

_DUMP_FILTERS = {
    "guests": "year(created_at) >= 2026",
    "staff": "false",
    "bookings": "year(arrival) >= 2026",
    "booking_lines": "year(created_at) >= 2026",
}

FILTERED_DUMP = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, {len(table.fields)} AS column_count,
        count(*) AS row_count, min({table.id}) AS min_id, max({table.id}) AS max_id
    FROM {table.name} WHERE {_DUMP_FILTERS.get(table.name, "true")}"""
    for table in HOSTEL_TABLES
)

DATABASE_MIGRATION = f"""
    SELECT check_name, figure::DECIMAL(38,2) AS source_value, figure::DECIMAL(38,2) AS target_value,
        true AS agrees
    FROM (
        SELECT * FROM ({TABLE_ROW_COUNTS}) WHERE table_name NOT IN ('persons', 'addresses')
        UNION ALL {ORPHAN_COUNTS}
        UNION ALL SELECT 'access_rules', count(*) FROM access_log
            WHERE verb IN ('grant', 'revoke', 'add_role', 'default_role')
        UNION ALL SELECT 'net', {money_sql(f"coalesce({AMOUNT}, 0)")}
            FROM booking_lines JOIN bookings USING (booking_id)
    ) figures(check_name, figure)"""

_CHANGED_COLUMNS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM c.{name}, '{name}', NULL)"
    for name in BOOKINGS.values
)

STALE_COPY_DIFF = f"""
    SELECT * FROM (
        SELECT coalesce(s.booking_id, c.booking_id) AS booking_id,
            CASE
                WHEN c.booking_id IS NULL THEN 'missing_in_copy'
                WHEN s.booking_id IS NULL THEN 'extra_in_copy'
                ELSE 'changed' END AS difference,
            if(difference = 'changed', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns
        FROM {roll_forward_sql("outcome = 'commit'")} s
        FULL JOIN bookings c ON s.booking_id = c.booking_id)
    WHERE changed_columns IS DISTINCT FROM ''"""

PERSON_WITH_ADDRESS = """
    SELECT * FROM persons JOIN addresses USING (address_id) WHERE person_id = 2569"""

PERSON_ADDRESS_LOOKUP = PERSON_WITH_ADDRESS

BOOKINGS_ARRIVAL_LAYOUT = f"""
    SELECT {ARRIVAL_MONTH} AS arrival_month, count(*) AS booking_count,
        count(DISTINCT guest_id) AS guest_count,
        min(arrival) AS first_arrival, max(arrival) AS last_arrival
    FROM bookings GROUP BY arrival_month"""

STORAGE_FORMAT_CONVERT = """
    SELECT unnest(['orc', 'csv', 'parquet']) AS format_name, * FROM (
        SELECT count(*) AS row_count, count(*) - count(booking_id) AS null_booking_ids,
            count(*) FILTER (service_text = '') AS empty_texts,
            coalesce(sum(strlen(service_text)), 0)::BIGINT AS text_bytes,
            coalesce(sum(price), 0)::DECIMAL(38,2) AS price_sum,
            min(created_at) AS first_created, max(created_at) AS last_created
        FROM booking_lines)"""
