"""DuckDB SQL equivalents of the data quality checks and repairs, used to verify the Spark jobs."""

from tablewarden.plans.sql_parts import dangles, unicode_key

_LOGIN_KEY = unicode_key("login_name")
_IS_UNHASHED = "(secret_value IS NULL OR strlen(secret_value) < 64)"
_IS_PLAINTEXT = (
    "coalesce(strlen(secret_value) < 64 AND trim(secret_value, ' ') <> '', false)"
)
_IS_INVALID_EMAIL = r"NOT regexp_matches(email, '(?s)@.*\.')"
_ADDRESS_TEXT_COLUMNS = ("street", "house_no", "postcode", "city", "state_code")
_ADDRESS_KEY = ", ".join(map(unicode_key, _ADDRESS_TEXT_COLUMNS))
_ADDRESS_ORDER = ", ".join(
    f"{name} NULLS LAST" for name in ("address_id", *_ADDRESS_TEXT_COLUMNS)
)

# Constraint name -> (child table, child primary key, foreign key column, parent table).
_FOREIGN_KEYS = {
    "booking_guest": ("bookings", "booking_id", "guest_id", "guests"),
    "booking_country": ("bookings", "booking_id", "country_id", "countries"),
    "line_booking": ("booking_lines", "line_id", "booking_id", "bookings"),
    "line_staff": ("booking_lines", "line_id", "staff_id", "staff"),
    "line_service": ("booking_lines", "line_id", "service_id", "services"),
}
_LINE_RULES = {
    "negative_price": "price < 0",
    "negative_quantity": "quantity < 0",
    "bad_discount": "discount_pct NOT BETWEEN 0 AND 100",
}

_ORPHAN_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS table_name, '{name}' AS reference_name, {key} AS child_id,
        {column} AS missing_id
    FROM {child} WHERE {dangles(column, parent)}"""
    for name, (child, key, column, parent) in _FOREIGN_KEYS.items()
)

ORPHAN_REFERENCES = f"""
    SELECT reference_name, child_id, missing_id,
        if(reference_name IN ('line_booking', 'line_staff'), 'listed', 'set_null') AS remedy
    FROM ({_ORPHAN_ROWS}) WHERE NOT (reference_name = 'line_staff' AND missing_id = 0)"""

ORPHAN_COUNTS = f"""
    SELECT check_name, count(child_id) AS violations
    FROM unnest({list(_FOREIGN_KEYS)}) names(check_name)
    LEFT JOIN ({ORPHAN_REFERENCES}) ON reference_name = check_name
    GROUP BY check_name"""

_LINE_RULE_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS violations FROM booking_lines WHERE {predicate}"
    for name, predicate in _LINE_RULES.items()
)

BROKEN_RULE_COUNTS = f"""
    {_LINE_RULE_COUNTS}
    UNION ALL SELECT 'stay_order', count(*) FROM bookings WHERE departure <= arrival"""

DUPLICATE_LOGINS = f"""
    SELECT min(staff_id) AS first_staff_id, min(login_name) AS login_name, count(*) AS staff_count
    FROM staff GROUP BY {_LOGIN_KEY} HAVING count(*) > 1"""

DATABASE_ACCEPTANCE_CHECKS = f"""
    SELECT check_name,
        CASE
            WHEN check_name IN ('unhashed_secret', 'repeated_login')
                THEN (SELECT count(*) FROM staff)
            WHEN check_name IN ('booking_guest', 'booking_country', 'stay_order')
                THEN (SELECT count(*) FROM bookings)
            ELSE (SELECT count(*) FROM booking_lines) END AS rows_checked,
        violations::BIGINT AS violations, violations = 0 AS passed
    FROM (
        {ORPHAN_COUNTS}
        UNION ALL {BROKEN_RULE_COUNTS}
        UNION ALL SELECT 'unhashed_secret', count(*) FROM staff WHERE {_IS_UNHASHED}
        UNION ALL SELECT 'repeated_login', coalesce(sum(staff_count), 0)
            FROM ({DUPLICATE_LOGINS}))"""

BOOKING_TABLES_CLEANUP = f"""
    SELECT check_name, violations AS found_before,
        if(check_name IN ('booking_guest', 'booking_country', 'line_service'), 0, violations)
            AS found_after
    FROM (
        {ORPHAN_COUNTS}
        UNION ALL {_LINE_RULE_COUNTS}
        UNION ALL SELECT 'repeated_login', count(*) FROM ({DUPLICATE_LOGINS}))
    UNION ALL
    SELECT 'unhashed_secret', count(*), count(*) FILTER (NOT {_IS_PLAINTEXT})
    FROM staff WHERE {_IS_UNHASHED}"""

HOSTEL_CONSTRAINT_VIOLATIONS = f"""
    SELECT table_name, child_id AS record_id, reference_name AS rule_name, 1452 AS error_code
    FROM ({_ORPHAN_ROWS})
    UNION ALL
    SELECT 'bookings', booking_id, 'stay_order', 1644 FROM bookings WHERE departure <= arrival
    """ + " ".join(
    f"UNION ALL SELECT 'booking_lines', line_id, '{name}', 4025 FROM booking_lines WHERE {predicate}"
    for name, predicate in _LINE_RULES.items()
)

BOOKINGS_ORPHAN_REPAIR = """
    SELECT booking_id, g.guest_id, arrival, departure, c.country_id,
        (b.guest_id IS DISTINCT FROM g.guest_id)::INTEGER
            + (b.country_id IS DISTINCT FROM c.country_id)::INTEGER AS cleared
    FROM bookings b
    LEFT JOIN guests g ON g.guest_id = b.guest_id
    LEFT JOIN countries c ON c.country_id = b.country_id"""

STAFF_SECRET_HASHING = f"""
    SELECT *, {_IS_UNHASHED} AS still_unhashed FROM (
        SELECT staff_id, if({_IS_PLAINTEXT}, sha256(secret_value), secret_value) AS secret_value,
            {_IS_PLAINTEXT} AS hashed_now
        FROM staff)"""

DUPLICATE_IDS = """
    SELECT 'persons' AS table_name, person_id AS record_id, count(*) AS row_count
    FROM persons GROUP BY person_id HAVING count(person_id) > 1
    UNION ALL
    SELECT 'addresses', address_id, count(*)
    FROM addresses GROUP BY address_id HAVING count(address_id) > 1"""

DUPLICATE_ADDRESS_ROWS = f"""
    SELECT address_id, {", ".join(f"min({name}) AS {name}" for name in _ADDRESS_TEXT_COLUMNS)},
        count(*) AS copies
    FROM addresses GROUP BY address_id, {_ADDRESS_KEY} HAVING count(*) > 1"""

ADDRESS_SURVIVORS = f"""
    SELECT *, count(*) OVER (PARTITION BY {_ADDRESS_KEY}) AS merged_rows FROM addresses
    QUALIFY row_number() OVER (PARTITION BY {_ADDRESS_KEY} ORDER BY {_ADDRESS_ORDER}) = 1"""

ADDRESS_KEEP_FIRST = f"""
    SELECT *, row_no = 1 AS kept FROM (
        SELECT *, row_number() OVER (
            PARTITION BY {", ".join(map(unicode_key, _ADDRESS_TEXT_COLUMNS[:3]))}
            ORDER BY {_ADDRESS_ORDER}) AS row_no
        FROM addresses)"""

REGISTRY_CLEANUP = f"""
    WITH grouped AS (
        SELECT address_id, min(address_id) OVER (PARTITION BY {_ADDRESS_KEY}) AS survivor_id
        FROM addresses),
    targets AS (
        SELECT address_id,
            if(bool_or(address_id = survivor_id), address_id, min(survivor_id)) AS target_id
        FROM grouped GROUP BY address_id)
    SELECT person_id, first_name, last_name, email, coalesce(target_id, p.address_id) AS address_id,
        coalesce(target_id <> p.address_id, false) AS remapped,
        p.address_id IS NOT NULL AND target_id IS NULL AS orphan
    FROM persons p LEFT JOIN targets USING (address_id)"""

CONTACT_FORMAT_AUDIT = f"""
    SELECT 'malformed_email' AS finding, person_id AS record_id, email AS found_value
    FROM persons WHERE {_IS_INVALID_EMAIL}
    UNION ALL
    SELECT 'leading_zero_postcode', address_id, postcode FROM addresses WHERE postcode LIKE '0%'"""


def _build_violations_query(table: str, key: str, *rules: tuple[str, int, str]) -> str:
    is_duplicate_key = (
        f"{key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"
    )
    return " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, {key} AS record_id, '{name}' AS rule_name,
            {code} AS error_code
        FROM {table} WHERE {predicate}"""
        for name, code, predicate in (
            ("null_id", 1048, f"{key} IS NULL"),
            ("repeated_id", 1062, is_duplicate_key),
            *rules,
        )
    )


_PERSON_VIOLATIONS = _build_violations_query(
    "persons",
    "person_id",
    (
        "too_long",
        1406,
        "greatest(length(first_name), length(last_name), length(email)) > 255",
    ),
    ("null_email", 1048, "email IS NULL"),
    ("bad_email", 4025, _IS_INVALID_EMAIL),
    ("unknown_address", 1452, dangles("address_id", "addresses")),
)
_ADDRESS_TOO_LONG = """
    greatest(length(street), length(city)) > 255
    OR greatest(length(house_no), length(postcode), length(state_code)) > 10"""
_ADDRESS_VIOLATIONS = _build_violations_query(
    "addresses",
    "address_id",
    ("too_long", 1406, _ADDRESS_TOO_LONG),
    ("null_postcode", 1048, "postcode IS NULL"),
)

REGISTRY_CONSTRAINT_VIOLATIONS = f"{_PERSON_VIOLATIONS} UNION ALL {_ADDRESS_VIOLATIONS}"

COMPOSITE_KEY_CHECK = """
    SELECT l_orderkey, l_linenumber, count(*) AS row_count,
        if(l_orderkey IS NULL OR l_linenumber IS NULL, 1048, 1062) AS error_code,
        error_code = 1062 AS breaks_unique
    FROM lineitem GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1 OR error_code = 1048"""

KEY_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        (SELECT coalesce(max(n), 0)
            FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_count,
        distinct_count / nullif(row_count, 0) AS selectivity
    FROM {table}"""
    for table, columns in {
        "bookings": ("booking_id", "guest_id", "country_id", "arrival"),
        "booking_lines": ("line_id", "booking_id", "service_id", "staff_id"),
    }.items()
    for column in columns
)

REGISTRY_KEYED_PUBLISH = f"""
    WITH ruled_addresses AS (
        SELECT *, CASE
            WHEN address_id IS NULL OR postcode IS NULL THEN 1048
            WHEN greatest(length(house_no), length(postcode), length(state_code)) > 10
              OR greatest(length(street), length(city)) > 255 THEN 1406 END AS fault
        FROM addresses),
    keyed_addresses AS (
        SELECT *, coalesce(fault, if(1 < row_number() OVER (
            PARTITION BY address_id, fault ORDER BY {_ADDRESS_ORDER}), 1062, NULL)) AS code
        FROM ruled_addresses),
    placed AS (
        SELECT address_id, code,
            if(code IS NULL, min(address_id) OVER (PARTITION BY code, {_ADDRESS_KEY}), NULL) AS kept
        FROM keyed_addresses),
    ruled_persons AS (
        SELECT *, CASE
            WHEN person_id IS NULL OR email IS NULL THEN 1048
            WHEN greatest(length(first_name), length(last_name), length(email)) > 255 THEN 1406
            WHEN {_IS_INVALID_EMAIL} THEN 4025 END AS fault
        FROM persons),
    keyed_persons AS (
        SELECT person_id, kept, CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN 1 < row_number() OVER (PARTITION BY person_id, fault
                ORDER BY first_name, last_name, email, address_id) THEN 1062
            WHEN address_id IS NOT NULL AND kept IS NULL THEN 1452 END AS code
        FROM ruled_persons
        LEFT JOIN (SELECT address_id, kept FROM placed WHERE code IS NULL) USING (address_id))
    SELECT 'addresses' AS table_name, address_id AS record_id,
        if(code IS NULL, if(kept = address_id, 'stored', 'merged'), 'quarantined') AS verdict,
        code AS error_code, kept AS address_id
    FROM placed
    UNION ALL SELECT 'persons', person_id, if(code IS NULL, 'stored', 'quarantined'), code,
        if(code IS NULL, kept, NULL)
    FROM keyed_persons"""
