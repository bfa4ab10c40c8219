"""DuckDB reference queries for validating the Spark name jobs."""

from tablewarden.plans.sql_parts import phonebook_key, unicode_key

_UNICODE_KEY = unicode_key("last_name")
_GENERAL_KEY = unicode_key("replace(lower(last_name), 'ß', 's')")
_PHONEBOOK_KEY = phonebook_key("last_name")


def _build_register_query(sort_key: str) -> str:
    return f"""
        SELECT guest_id, last_name, first_name,
            rank() OVER (ORDER BY {sort_key} NULLS FIRST) AS name_rank,
            row_number() OVER (ORDER BY {sort_key} NULLS FIRST, guest_id) AS pos
        FROM guests"""


GUEST_REGISTER_UNICODE = _build_register_query(_UNICODE_KEY)

GUEST_REGISTER_PHONEBOOK = _build_register_query(_PHONEBOOK_KEY)

STAFF_ROSTER = f"""
    SELECT staff_id, login_name, first_name, last_name, deactivated_on, is_active,
        row_number() OVER (ORDER BY is_active DESC NULLS LAST, login_key, staff_id) AS pos,
        CASE WHEN is_active = 1 THEN
            row_number() OVER (PARTITION BY is_active ORDER BY login_key, staff_id)
        END AS active_pos
    FROM (SELECT *, {unicode_key("login_name")} AS login_key FROM staff)"""

SURNAME_COLLATION_COUNTS = f"""
    SELECT DISTINCT last_name,
        count(*) OVER (PARTITION BY last_name) AS binary_matches,
        count(*) OVER (PARTITION BY icu_sort_key(last_name, 'en')) AS case_sensitive_matches,
        count(*) OVER (PARTITION BY {_UNICODE_KEY}) AS unicode_matches,
        count(*) OVER (PARTITION BY {_GENERAL_KEY}) AS general_matches,
        count(*) OVER (PARTITION BY {_PHONEBOOK_KEY}) AS phonebook_matches
    FROM guests WHERE last_name IS NOT NULL"""

COLLATION_CHANGE_MERGES = f"""
    SELECT min(guest_id) AS first_guest_id, min(last_name) AS last_name,
        count(DISTINCT {_GENERAL_KEY}) AS old_names, count(*) AS guest_count
    FROM guests WHERE last_name IS NOT NULL
    GROUP BY {_PHONEBOOK_KEY} HAVING old_names > 1"""

GUEST_NAME_SEARCH = """
    SELECT guest_id, first_name, last_name, city, lang FROM guests
    WHERE lower(strip_accents(last_name)) LIKE '%ol_%'
      AND rtrim(lower(strip_accents(lang)), ' ') IN ('de', 'fr')"""

COLUMN_REGEXP_SEARCH = r"""
    SELECT 'postcode' AS search_name, address_id AS record_id, postcode AS found_value
    FROM addresses WHERE regexp_matches(postcode, '^0', 'i')
    UNION ALL SELECT 'street', address_id, street
    FROM addresses WHERE regexp_matches(street, '^(öl|br|schn).*(weg|straße)', 'i')
    UNION ALL SELECT 'email', person_id, email
    FROM persons WHERE regexp_matches(email, '[0-9]{2}@post\.', 'i')"""
