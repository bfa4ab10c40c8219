"""DuckDB reference queries used to verify the Spark table change jobs."""

from tablewarden.plans.sql_parts import (
    AMOUNT,
    ARRIVAL_MONTH,
    dangles,
    loaded,
    committed_statements_sql,
    money_sql,
    parsed,
    phonebook_key,
    roll_forward_sql,
    unicode_key,
)
from tablewarden.schema.hostel import GUESTS
from tablewarden.schema.registry import PERSONS

SERVICE_CATALOG_SEED = """
    SELECT *, false AS inserted FROM services
    UNION ALL
    SELECT *, true
    FROM (VALUES (1, 'Night stay'), (2, 'Morning meal'), (900, 'Sundries'), (901, NULL))
        seed(service_id, service_name)
    ANTI JOIN services USING (service_id)"""

STAFF_INSERT_DEFAULTS = f"""
    SELECT *, false AS inserted FROM staff
    UNION ALL
    SELECT staff_id, login_name, new_secret, NULL, NULL, 1::TINYINT, logged_at, DATE '1000-01-01',
        1::TINYINT, true
    FROM {committed_statements_sql("staff", "insert")}
    WHERE login_name IS NOT NULL AND {dangles("staff_id", "staff")}
    QUALIFY seq = min(seq) OVER (PARTITION BY staff_id)"""

BOOKING_AUTO_NUMBERING = f"""
    SELECT seq,
        (SELECT greatest(max(booking_id), 1086) FROM bookings) + row_number() OVER (ORDER BY seq)
            AS booking_id,
        guest_id, arrival, departure, country_id
    FROM {committed_statements_sql("bookings", "insert")} entered WHERE entered.booking_id IS NULL"""

GUESTS_INSERT_IGNORE = f"""
    SELECT *, false AS inserted FROM guests
    UNION ALL
    SELECT * EXCLUDE (raw_id), true FROM {loaded(GUESTS)} ANTI JOIN guests USING (guest_id)"""

GUESTS_UPSERT = f"""
    WITH last AS (
        SELECT guest_id, arg_max([street, postcode, city, phone], raw_id) AS sent
        FROM {parsed(GUESTS)} WHERE reason IS NULL GROUP BY guest_id),
    merged AS (
        SELECT *, coalesce(sent, [street, postcode, city, phone]) AS contact
        FROM ({GUESTS_INSERT_IGNORE}) LEFT JOIN last USING (guest_id))
    SELECT guest_id, title, first_name, last_name, contact[1] AS street, contact[2] AS postcode,
        contact[3] AS city, salutation, contact[4] AS phone, created_at, lang,
        CASE
            WHEN inserted THEN 'inserted'
            WHEN contact IS DISTINCT FROM [m.street, m.postcode, m.city, m.phone] THEN 'updated'
            ELSE 'unchanged' END AS effect
    FROM merged m"""

PERSONS_CHECKED_INSERT = rf"""
    WITH judged AS (
        SELECT raw_id, person_id,
            CASE
                WHEN person_id IS NULL OR email IS NULL THEN 1048
                WHEN greatest(length(first_name), length(last_name), length(email)) > 255 THEN 1406
                WHEN NOT regexp_matches(email, '@.*\.') THEN 4025
                WHEN person_id IN (SELECT person_id FROM persons) THEN 1062 END AS early_code,
            {dangles("address_id", "addresses")} AS homeless
        FROM {parsed(PERSONS, ",")} WHERE reason IS NULL),
    coded AS (
        SELECT *, coalesce(early_code, CASE
            WHEN raw_id > min(raw_id) FILTER (early_code IS NULL AND NOT homeless)
                OVER (PARTITION BY person_id) THEN 1062
            WHEN homeless THEN 1452 END) AS error_code
        FROM judged)
    SELECT raw_id, person_id, error_code IS NULL AS accepted, error_code FROM coded"""

DEPARTURE_BULK_UPDATE = """
    SELECT booking_id, arrival,
        if(was_matched, arrival + INTERVAL 3 DAY, departure) AS departure,
        was_matched, was_matched AND arrival IS NOT NULL AS was_changed
    FROM (
        SELECT *, (departure IS NULL OR departure <= arrival) IS TRUE AS was_matched
        FROM bookings)"""

STAFF_DEACTIVATION_STAMP = """
    SELECT staff_id, if(stamped, DATE '2026-06-15', deactivated_on) AS deactivated_on,
        if(stamped, TIMESTAMP '2026-06-15 12:00:00', updated_at) AS updated_at, stamped
    FROM (
        SELECT *, (is_active = 0 AND (deactivated_on IS NULL OR deactivated_on = DATE '1000-01-01'))
            IS TRUE AS stamped
        FROM staff)"""

STAFF_UPDATE_TOUCH = f"""
    WITH states AS (
        SELECT staff_id, NULL AS seq, [login_name, secret_value] AS state, updated_at FROM staff
        UNION ALL
        SELECT staff_id, seq, [login_name, new_secret], logged_at FROM {committed_statements_sql("staff", "update")}
        SEMI JOIN staff USING (staff_id) WHERE login_name IS NOT NULL),
    steps AS (
        SELECT *, row_number() OVER history AS step,
            state IS DISTINCT FROM lag(state) OVER history AS is_new
        FROM states WINDOW history AS (PARTITION BY staff_id ORDER BY seq NULLS FIRST))
    SELECT staff_id, arg_max(state, step)[1] AS login_name, arg_max(state, step)[2] AS secret_value,
        arg_max(updated_at, step) FILTER (is_new) AS updated_at,
        count(*) - 1 AS matched_count, count(*) FILTER (is_new) - 1 AS changed_count
    FROM steps GROUP BY staff_id"""

DISCOUNT_COLUMN_NARROWING = """
    SELECT line_id,
        if(abs(l.discount_pct) < 100, l.discount_pct, NULL)::DECIMAL(4,2) AS discount_pct,
        CASE
            WHEN abs(l.discount_pct) >= 100 THEN 'does_not_fit'
            WHEN l.discount_pct < 0 THEN 'breaks_check'
            ELSE 'ok' END AS verdict
    FROM booking_lines l"""

BOOKING_DELETE_CASCADE = f"""
    WITH gone AS (
        SELECT * FROM bookings SEMI JOIN {committed_statements_sql("bookings", "delete")} USING (booking_id))
    SELECT 'bookings' AS table_name, booking_id AS record_id, booking_id FROM gone
    UNION ALL
    SELECT 'booking_lines', line_id, booking_id FROM booking_lines JOIN gone USING (booking_id)"""

PARENT_DELETE_SET_NULL = " UNION ALL ".join(
    f"""
    SELECT '{fk_name}' AS reference_name, {key} AS child_id, {column} AS old_id FROM {child}
    SEMI JOIN {parent} USING ({column}) SEMI JOIN {committed_statements_sql(parent, "delete")} USING ({column})"""
    for fk_name, child, key, column, parent in (
        ("booking_guest", "bookings", "booking_id", "guest_id", "guests"),
        ("booking_country", "bookings", "booking_id", "country_id", "countries"),
        ("line_service", "booking_lines", "line_id", "service_id", "services"),
    )
)

STAFF_DELETE_RESTRICT = f"""
    SELECT staff_id, count(line_id) AS line_count,
        CASE
            WHEN staff_id NOT IN (SELECT staff_id FROM staff) THEN 'unknown'
            WHEN count(line_id) > 0 THEN 'blocked'
            ELSE 'deleted' END AS verdict
    FROM (SELECT DISTINCT staff_id FROM {committed_statements_sql("staff", "delete")} WHERE staff_id IS NOT NULL)
    LEFT JOIN booking_lines USING (staff_id)
    GROUP BY staff_id"""

UNUSED_ADDRESSES_DELETE = f"""
    SELECT address_id, address_id NOT IN (SELECT address_id FROM persons) AS not_listed,
        {dangles("address_id", "persons")} AS deleted
    FROM addresses"""

BOOKING_REKEY_CASCADE = f"""
    WITH RECURSIVE rekeys AS (
        SELECT * FROM {committed_statements_sql("bookings", "rekey")} WHERE new_booking_id IS NOT NULL),
    walks(old_booking_id, at_id, after_seq, moves) AS (
        SELECT booking_id, booking_id, NULL::BIGINT, 0::BIGINT FROM bookings
        UNION ALL
        SELECT old_booking_id, arg_min(new_booking_id, seq), min(seq), moves + 1
        FROM walks JOIN rekeys ON booking_id = at_id AND (after_seq IS NULL OR seq > after_seq)
        GROUP BY old_booking_id, moves),
    ends AS (
        SELECT old_booking_id, arg_max(at_id, moves) AS new_booking_id, max(moves) AS moves
        FROM walks GROUP BY old_booking_id)
    SELECT *, (SELECT count(*) FROM booking_lines WHERE booking_id = old_booking_id) AS line_count,
        count(*) OVER (PARTITION BY new_booking_id) > 1 AS clash
    FROM ends QUALIFY moves > 0"""

_RECOVERED_BOOKINGS = roll_forward_sql(
    "outcome = 'commit' AND logged_at < TIMESTAMP '2026-06-08 14:00:00'"
)

BOOKING_POINT_IN_TIME_RECOVERY = f"SELECT * EXCLUDE (txn_id) FROM {_RECOVERED_BOOKINGS}"

RECOVERY_REVENUE_IMPACT = f"""
    SELECT {ARRIVAL_MONTH} AS arrival_month,
        {money_sql(f"coalesce({AMOUNT} FILTER (NOT recovered), 0)")} AS backup_net,
        {money_sql(f"coalesce({AMOUNT} FILTER (recovered), 0)")} AS recovered_net,
        recovered_net - backup_net AS difference
    FROM (
        SELECT booking_id, arrival, false AS recovered FROM bookings
        UNION ALL SELECT booking_id, arrival, true FROM {_RECOVERED_BOOKINGS})
    JOIN booking_lines USING (booking_id)
    GROUP BY arrival_month"""

_REJECTED_TRANSACTIONS = f"""
    SELECT txn_id FROM change_log
    WHERE outcome IS DISTINCT FROM 'commit'
       OR target_table = 'bookings' AND op IN ('insert', 'update') AND (
            departure <= arrival
            OR {dangles("guest_id", "guests")} OR {dangles("country_id", "countries")})"""

COMMITTED_TRANSACTIONS_APPLY = f"""
    SELECT * EXCLUDE (last_seq) FROM {roll_forward_sql(f"txn_id NOT IN ({_REJECTED_TRANSACTIONS})")}"""

_AUDIT_ENTRY_COLUMNS = """
    'staff' AS table_name, staff_id AS record_id, 'PASSWORD_CHANGED' AS action_name,
    NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value, logged_at AS changed_at"""

PASSWORD_CHANGES = f"""
    SELECT seq, {_AUDIT_ENTRY_COLUMNS} FROM {committed_statements_sql("staff", "update")}
    WHERE staff_id IS NOT NULL AND old_secret IS DISTINCT FROM new_secret"""

RECENT_AUDIT_ENTRIES = f"""
    SELECT row_number() OVER (ORDER BY changed_at DESC, seq DESC)::INTEGER AS pos, *
    FROM ({PASSWORD_CHANGES}) QUALIFY pos <= 10"""

SECRET_AUDIT_FROM_SNAPSHOTS = f"""
    SELECT row_number() OVER (ORDER BY staff_id) AS log_id, {_AUDIT_ENTRY_COLUMNS}
    FROM staff JOIN (
        SELECT * FROM {committed_statements_sql("staff", "update")}
        QUALIFY seq = max(seq) OVER (PARTITION BY staff_id)
    ) USING (staff_id)
    WHERE secret_value IS DISTINCT FROM new_secret"""

ACCOUNT_UPSERT = """
    SELECT account_id, holder, balance, count(*) OVER (PARTITION BY account_id) AS statement_count
    FROM (SELECT DISTINCT * FROM account_entries WHERE op = 'upsert' AND outcome = 'commit')
    QUALIFY seq = max(seq) OVER (PARTITION BY account_id)"""

ACCOUNT_TRANSFER_BATCH = f"""
    WITH accounts AS (SELECT account_id, balance AS opening_balance FROM ({ACCOUNT_UPSERT})),
    valid AS (
        SELECT DISTINCT seq, t.account_id, payee_id, amount, payer.opening_balance
        FROM account_entries t
        JOIN accounts payer ON payer.account_id = t.account_id
        JOIN accounts payee ON payee.account_id = t.payee_id
        WHERE op = 'transfer' AND outcome = 'commit' AND amount > 0 AND t.account_id <> payee_id
          AND payer.opening_balance IS NOT NULL AND payee.opening_balance IS NOT NULL),
    tried AS (
        SELECT account_id, payee_id, if(opening_balance >= amount, amount, 0) AS moved,
            count(*) OVER (PARTITION BY account_id) - 1 AS later
        FROM valid QUALIFY seq = min(seq) OVER (PARTITION BY account_id)),
    credits AS (SELECT payee_id AS account_id, sum(moved) AS credit FROM tried GROUP BY payee_id)
    SELECT account_id, opening_balance, coalesce(moved, 0)::DECIMAL(38,2) AS paid,
        coalesce(credit, 0)::DECIMAL(38,2) AS received,
        opening_balance - paid + received AS closing_balance, coalesce(later, 0) AS deferred_count
    FROM accounts LEFT JOIN tried USING (account_id) LEFT JOIN credits USING (account_id)"""

TEXT_COLUMNS_ALTER = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS record_id, error_code, new_value,
        if(new_value IS NULL, NULL, count(*) OVER (PARTITION BY {collation_key("new_value")})) equal_rows
    FROM (
        SELECT {key},
            if({column} IS NULL, {null_code}, if(length({column}) > {max_length}, 1406, NULL))
                AS error_code,
            if(error_code IS NULL, {column}, NULL) AS new_value
        FROM {table})"""
    for table, key, column, max_length, null_code, collation_key in (
        ("addresses", "address_id", "postcode", 10, "1048", unicode_key),
        ("persons", "person_id", "email", 255, "1048", unicode_key),
        ("guests", "guest_id", "last_name", 50, "NULL", phonebook_key),
    )
)
