"""DuckDB reference queries used to validate the Spark access jobs."""

from tablewarden.plans.access.privileges import DATABASES
from tablewarden.schema.hostel import STAFF

_CATALOG_VALUES = ", ".join(
    f"('{database}', '{table.name}', '{column}')"
    for database, tables in DATABASES.items()
    for table in tables
    for column in table.columns
)

_PRIVILEGE_CTES = """
    WITH spelled AS (
        SELECT * REPLACE (unnest(
            if(privilege = 'ALL', ['SELECT', 'INSERT', 'UPDATE', 'DELETE', 'DROP'], [privilege])
        ) AS privilege)
        FROM access_log
        WHERE verb IN ('grant', 'revoke') AND privilege || db_name || object_name IS NOT NULL),
    scoped AS (
        SELECT *, NULL AS column_name FROM spelled WHERE coalesce(len(column_names), 0) = 0
        UNION ALL
        SELECT * FROM (SELECT *, unnest(column_names) AS listed FROM spelled)
        WHERE listed IS NOT NULL),
    standing AS (
        SELECT principal AS grantee, privilege, db_name, object_name, column_name
        FROM scoped GROUP BY ALL HAVING arg_max(verb, seq) = 'grant'),
    active AS (
        SELECT principal, role_name FROM (
            SELECT * FROM access_log WHERE verb = 'default_role'
            QUALIFY seq = max(seq) OVER (PARTITION BY principal))
        SEMI JOIN (SELECT * FROM access_log WHERE verb = 'add_role') USING (principal, role_name)),
    held AS (
        SELECT grantee AS principal, *, false AS via_role FROM standing
        UNION ALL
        SELECT principal, standing.*, true FROM active JOIN standing ON role_name = grantee),
    requests AS (SELECT * FROM access_log WHERE verb = 'request')"""

_SCOPE_CONDITION = (
    "h.db_name IN ('*', r.db_name) AND h.object_name IN ('*', r.object_name)"
)
_GRANT_JOIN_CONDITION = f"""
    h.principal = r.principal AND h.privilege = r.privilege AND {_SCOPE_CONDITION}
    AND r.db_name || r.object_name IS NOT NULL"""

GRANTED_PRIVILEGES = f"""{_PRIVILEGE_CTES}
    SELECT grantee AS principal, privilege, db_name, object_name,
        string_agg(column_name, ', ' ORDER BY column_name) AS column_list
    FROM standing GROUP BY grantee, privilege, db_name, object_name, column_name IS NULL"""

EFFECTIVE_PRIVILEGES = f"""{_PRIVILEGE_CTES}
    SELECT principal, r.db_name, r.object_name, r.column_name, privilege,
        bool_and(via_role) AS via_role
    FROM held h JOIN (VALUES {_CATALOG_VALUES}) r(db_name, object_name, column_name)
        ON {_SCOPE_CONDITION} AND coalesce(h.column_name, r.column_name) = r.column_name
    WHERE privilege <> 'DROP'
    GROUP BY ALL"""

_VERDICT_QUERY = """
    SELECT seq, principal,
        CASE
            WHEN granted IS NULL THEN 'table_denied'
            WHEN whole OR len(column_names) > 0
                AND len(column_names) = len([c FOR c IN column_names IF list_contains(granted, c)])
                THEN 'allowed'
            ELSE 'column_denied' END AS verdict,
        CASE verdict WHEN 'table_denied' THEN 1142 WHEN 'column_denied' THEN 1143 END AS error_code
    FROM requests LEFT JOIN (
        SELECT seq, bool_or(column_name IS NULL) AS whole, list(column_name) AS granted
        FROM matched GROUP BY seq
    ) USING (seq)"""

ACCESS_REQUEST_AUDIT = f"""{_PRIVILEGE_CTES},
    matched AS (SELECT seq, column_name FROM requests r JOIN held h ON {_GRANT_JOIN_CONDITION})
    {_VERDICT_QUERY}"""

ACCESS_REQUEST_AUDIT_AT_TIME = f"""{_PRIVILEGE_CTES},
    chosen AS (
        SELECT r.* REPLACE (d.role_name AS role_name) FROM requests r
        ASOF JOIN (SELECT * FROM access_log WHERE verb = 'default_role') d
            ON d.principal = r.principal AND r.seq > d.seq),
    acting AS (
        SELECT * FROM requests
        UNION ALL
        SELECT * REPLACE (role_name AS principal) FROM chosen c WHERE EXISTS (
            SELECT 1 FROM access_log a
            WHERE a.verb = 'add_role' AND a.principal = c.principal AND a.role_name = c.role_name
              AND a.seq < c.seq)),
    matched AS (
        SELECT r.seq, column_name FROM acting r JOIN scoped h ON {_GRANT_JOIN_CONDITION} AND h.seq < r.seq
        GROUP BY r.seq, h.principal, h.db_name, h.object_name, column_name
        HAVING arg_max(h.verb, h.seq) = 'grant')
    {_VERDICT_QUERY}"""

UNUSED_GRANTS = f"""{_PRIVILEGE_CTES}
    SELECT grantee AS principal, privilege, db_name, object_name, column_name FROM standing
    EXCEPT
    SELECT grantee, h.privilege, h.db_name, h.object_name, column_name
    FROM requests r JOIN held h ON {_GRANT_JOIN_CONDITION}
    WHERE column_name IS NULL OR list_contains(column_names, column_name)"""

_MASKED_COLUMNS = ", ".join(
    f"CASE WHEN whole OR list_contains(granted, '{name}') THEN {name} END AS {name}"
    for name in STAFF.columns
)

STAFF_ROLE_EXTRACT = f"""{_PRIVILEGE_CTES},
    readers AS (
        SELECT grantee, bool_or(column_name IS NULL) AS whole, list(column_name) AS granted
        FROM standing
        WHERE grantee IN ('front_desk', 'management') AND privilege = 'SELECT'
          AND db_name IN ('*', 'hostel') AND object_name IN ('*', 'staff')
        GROUP BY grantee)
    SELECT grantee AS role_name, {_MASKED_COLUMNS}
    FROM readers JOIN staff ON whole OR list_has_any(granted, {STAFF.columns})"""

VIEW_ROUTINE_PRIVILEGES = """
    WITH history AS (SELECT 1 AS log, * FROM access_log UNION ALL SELECT 2, * FROM access_events),
    reports(report, needed) AS (VALUES
        ('booking_overview', 'SELECT'), ('booking_revenue', 'SELECT'), ('top_services', 'SELECT'),
        ('month_detail', 'EXECUTE'), ('revenue_summary', 'EXECUTE'), ('booking_net', 'EXECUTE')),
    scoped AS (
        SELECT *, unnest(
            if(len(column_names) > 0, [c FOR c IN column_names IF c IS NOT NULL], [NULL])
        ) AS column_name
        FROM history JOIN reports ON privilege IN ('ALL', needed) AND object_name IN ('*', report)
        WHERE verb IN ('grant', 'revoke') AND db_name IN ('*', 'hostel')),
    standing AS (
        SELECT principal, report, column_name, needed FROM scoped
        WHERE column_name IS NULL OR needed = 'SELECT'
        QUALIFY verb = 'grant' AND 1 = row_number() OVER (
            PARTITION BY principal, report, db_name, object_name, column_name
            ORDER BY log DESC, seq DESC)),
    chosen AS (
        SELECT principal, role_name FROM history WHERE verb = 'default_role'
        QUALIFY row_number() OVER (PARTITION BY principal ORDER BY log DESC, seq DESC) = 1),
    active AS (
        FROM chosen SEMI JOIN (FROM history WHERE verb = 'add_role') USING (principal, role_name)),
    held AS (
        SELECT *, false AS via_role FROM standing
        UNION ALL SELECT active.principal, report, column_name, needed, true
        FROM active JOIN standing ON standing.principal = role_name)
    SELECT principal, report AS object_name, column_name, needed AS privilege,
        bool_and(via_role) AS via_role
    FROM held GROUP BY 1, 2, 3, 4
    QUALIFY column_name IS NULL
        OR NOT bool_or(column_name IS NULL) OVER (PARTITION BY principal, report)"""
