"""DuckDB SQL fragments shared by the reference queries of several jobs.

The queries favor readability over performance and share no logic with the Spark code.
"""

from tablewarden.schema.model import Field, Table

# The exact, unrounded net amount of a group of lines.
AMOUNT = "sum(quantity::DECIMAL(20,0) * price * (100 - discount_pct) * 0.01)"
GUEST_NAME = "first_name || ' ' || last_name"
NIGHTS = "(departure::DATE - arrival::DATE)::INTEGER"
ARRIVAL_MONTH = "strftime(arrival, '%Y-%m')"


def money_sql(amount: str) -> str:
    """Return SQL that rounds an amount to cents."""
    return f"round({amount}, 2)::DECIMAL(38,2)"


def unicode_key(text: str) -> str:
    """Return SQL for the primary-strength collation key of `text`.

    This is the hex-encoded ICU sort key, truncated at the first level separator.
    """
    return f"regexp_extract(icu_sort_key(rtrim({text}, ' '), 'en'), '^((?:..)*?)01', 1)"


def phonebook_key(text: str) -> str:
    """Return SQL for the primary-strength collation key of `text` with umlauts expanded."""
    normalized = f"lower(nfc_normalize({text}))"
    for umlaut, replacement in (("ä", "ae"), ("ö", "oe"), ("ü", "ue")):
        normalized = f"replace({normalized}, '{umlaut}', '{replacement}')"
    return unicode_key(normalized)


def committed_statements_sql(table: str, op: str) -> str:
    """Return a subquery for the deduplicated, committed `op` statements on a table."""
    return f"""(
        SELECT DISTINCT * FROM change_log
        WHERE target_table = '{table}' AND op = '{op}' AND outcome = 'commit')"""


def roll_forward_sql(condition: str) -> str:
    """Return a subquery for bookings after applying the change log rows matching `condition`.

    Each row includes the `last_seq` and `txn_id` of its latest change, or nulls if unchanged.
    """
    return f"""(
        WITH deciding AS (
            SELECT * FROM change_log
            WHERE target_table = 'bookings' AND op IN ('insert', 'update', 'delete')
              AND booking_id IS NOT NULL AND {condition}
            QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY seq DESC) = 1)
        SELECT booking_id, guest_id, arrival, departure, country_id, seq AS last_seq, txn_id
        FROM deciding WHERE op <> 'delete'
        UNION ALL
        SELECT *, NULL, NULL FROM bookings ANTI JOIN deciding USING (booking_id))"""


def dangles(column: str, parent: str) -> str:
    """Return a predicate for non-null foreign keys missing from the parent's same-named column."""
    parent_keys = f"SELECT p.{column} FROM {parent} p WHERE p.{column} IS NOT NULL"
    return f"({column} IS NOT NULL AND {column} NOT IN ({parent_keys}))"


def parsed(
    table: Table, separator: str = ";", text: str = "line_text", target: str = ""
) -> str:
    """Return a subquery that parses a table's raw import lines into typed columns.

    Parse and validation errors are reported in `reason` and `column_name`.
    """
    field_pattern = rf'("([^"\r\n]|"")*"|[^"{separator}\r\n]*)'
    field_exprs = [
        (field, f"texts[{index}]") for index, field in enumerate(table.fields, start=1)
    ]
    bad_value_checks = ", ".join(
        f"if({raw} IS NOT NULL AND {f.name} IS NULL, '{f.name}', NULL)"
        for f, raw in field_exprs
    )
    null_checks = ", ".join(
        f"if({f.required} AND {f.name} IS NULL, '{f.name}', NULL)"
        for f, _ in field_exprs
    )
    return rf"""(
        WITH bodies AS (
            SELECT raw_id, file_name, line_no, target_table,
                regexp_replace({text}, '\r$', '') AS body
            FROM import_lines WHERE target_table = '{target or table.name}' AND line_no <> 1),
        split AS (
            SELECT *, list_transform(
                regexp_extract_all(body || '{separator}', '{field_pattern}{separator}', 1),
                lambda raw: CASE
                    WHEN raw IN ('', '\N', '"\N"') THEN NULL
                    WHEN raw LIKE '"%' THEN replace(regexp_extract(raw, '^"(.*)"$', 1), '""', '"')
                    ELSE raw END) AS texts
            FROM bodies),
        typed AS (SELECT *, {", ".join(_cast_field_sql(*field_expr) for field_expr in field_exprs)} FROM split)
        SELECT * EXCLUDE (body, texts),
            CASE
                WHEN regexp_full_match(body, '{field_pattern}({separator}{field_pattern})*') IS NOT TRUE
                    THEN 'unreadable'
                WHEN len(texts) <> {len(field_exprs)} THEN 'field_count'
                WHEN coalesce({bad_value_checks}) IS NOT NULL THEN 'bad_value'
                WHEN coalesce({null_checks}) IS NOT NULL THEN 'null_value' END AS reason,
            CASE reason
                WHEN 'bad_value' THEN coalesce({bad_value_checks})
                WHEN 'null_value' THEN coalesce({null_checks}) END AS column_name
        FROM typed)"""


def loaded(table: Table) -> str:
    """Return a subquery for the first valid import row per ID of a hostel table, with `raw_id`."""
    return f"""(
        SELECT {", ".join(table.columns)}, raw_id FROM {parsed(table)} WHERE reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY {table.id} ORDER BY raw_id) = 1)"""


def _cast_field_sql(field: Field, text: str) -> str:
    if field.type == "string":
        return f"{text} AS {field.name}"
    if field.type in ("date", "timestamp_ntz"):
        # A valid, correctly formatted date round-trips to the same string.
        cast_expr = f"try_cast({text} AS {field.type.removesuffix('_ntz')})"
        expected_length = 10 if field.type == "date" else 19
        is_valid = (
            f"{cast_expr}::VARCHAR = {text} AND length({text}) = {expected_length}"
        )
    else:
        cast_expr = f"try_cast({text} AS {field.type})"
        fraction_pattern = r"(\.\d\d?)?" if field.type.startswith("decimal") else ""
        is_valid = rf"regexp_full_match({text}, '-?\d+{fraction_pattern}')"
    return f"CASE WHEN {is_valid} THEN {cast_expr} END AS {field.name}"
