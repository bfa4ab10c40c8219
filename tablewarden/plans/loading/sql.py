"""DuckDB reference queries for validating the Spark loading jobs."""

from tablewarden.plans.reports.sql import BOOKING_REVENUE
from tablewarden.plans.sql_parts import dangles, loaded, parsed
from tablewarden.schema.hostel import (
    BOOKING_LINES,
    BOOKINGS,
    COUNTRIES,
    GUESTS,
    HOSTEL_TABLES,
)
from tablewarden.schema.model import Table
from tablewarden.schema.registry import ADDRESSES, PERSONS


def _build_import_ctes(*tables: Table) -> str:
    """Build a WITH clause whose CTEs shadow the stored tables with the imported rows."""
    return "WITH " + ", ".join(f"{table.name} AS {loaded(table)}" for table in tables)


_REPAIR_CONDITIONS = {
    "staff": "strlen(secret_value) < 64 AND trim(secret_value, ' ') <> ''",
    "bookings": f"{dangles('guest_id', 'guests')} OR {dangles('country_id', 'countries')}",
    "booking_lines": dangles("service_id", "services"),
}
_ORPHAN_CONDITIONS = {
    "booking_lines": (
        f"{dangles('booking_id', 'bookings')} OR staff_id <> 0 AND {dangles('staff_id', 'staff')}"
    )
}

BOOKING_FILES_IMPORT = _build_import_ctes(*HOSTEL_TABLES) + " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, count(*) AS lines_read, count(reason) AS malformed,
        count(*) - count(reason) - (SELECT count(*) FROM {table.name}) AS repeated,
        (SELECT count(*) FROM {table.name}) AS loaded,
        (SELECT count(*) FROM {table.name} WHERE {_REPAIR_CONDITIONS.get(table.name, "false")}) AS repaired,
        (SELECT count(*) FROM {table.name} WHERE {_ORPHAN_CONDITIONS.get(table.name, "false")}) AS dangling
    FROM {parsed(table)}""" for table in HOSTEL_TABLES)

BOOKING_FILES_TO_REVENUE = f"{_build_import_ctes(COUNTRIES, GUESTS, BOOKINGS, BOOKING_LINES)} {BOOKING_REVENUE}"

IMPORT_REJECTS = " UNION ALL ".join(
    f"""
    SELECT raw_id, file_name, line_no, target_table,
        coalesce(p.reason, 'repeated_key') AS reason, column_name
    FROM {parsed(table)} p
    QUALIFY p.reason IS NOT NULL OR raw_id > min(raw_id) OVER (PARTITION BY p.reason, {table.id})"""
    for table in HOSTEL_TABLES
)

LINE_FILES_LOAD = f"""
    SELECT {", ".join(BOOKING_LINES.columns)} FROM {parsed(BOOKING_LINES)} WHERE reason IS NULL"""

REGISTRY_FILES_IMPORT = f"""
    SELECT 'persons' AS table_name, {", ".join(PERSONS.columns)} FROM {parsed(PERSONS, ",")}
    WHERE reason IS NULL
      AND greatest(length(first_name), length(last_name), length(email), 0) <= 255
    UNION ALL BY NAME
    SELECT 'addresses' AS table_name, {", ".join(ADDRESSES.columns)} FROM {parsed(ADDRESSES, ",")}
    WHERE reason IS NULL AND greatest(length(street), length(city), 0) <= 255
      AND greatest(length(house_no), length(postcode), length(state_code), 0) <= 10"""

_DECODE_LATIN_1 = """array_to_string(
    [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(line_bytes), '..')], '')"""

LEGACY_GUESTS_TRANSCODE = f"""
    SELECT {", ".join(GUESTS.columns)}
    FROM {parsed(GUESTS, text=_DECODE_LATIN_1, target="legacy_guests")} WHERE reason IS NULL"""

GUESTS_CSV_EXPORT = r"""
    SELECT guest_id, array_to_string([
        coalesce('"' || replace(text, '"', '""') || '"', '\N') FOR text IN [
            guest_id::VARCHAR, title, first_name, last_name, street, postcode, city, salutation,
            phone, strftime(created_at, '%Y-%m-%d %H:%M:%S'), lang]], ';') AS line_text
    FROM guests"""
